"""URL rules: lookups with colliding digests, the longest rule, and odd URLs."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from custpulse.llm import url_filter
from custpulse.llm.url_filter import RuleFile, page_verdicts, rule_file_bytes, url_host, url_path, url_verdict


def mapped(tmp_path, rules, words=()):
    (tmp_path / "rules").write_bytes(rule_file_bytes(rules, words))
    return RuleFile(str(tmp_path / "rules"))


def by_scanning(rules, host, path):
    """The deciding rule by trying all of them."""
    fits = []
    for rule, verdict in dict(rules).items():
        site, _, start = rule.partition("/")
        if (host == site or host.endswith("." + site)) and path.startswith("/" + start):
            fits.append((len(rule), len(site), rule, verdict))
    return max(fits, default=(0, 0, None, None))[2:]


@pytest.mark.parametrize("digest", [None, len, lambda key: 7])
def test_rules_equal_a_scan_of_all_rules(tmp_path, monkeypatch, digest):
    """Also where many or all keys share a digest."""
    if digest:
        monkeypatch.setattr(url_filter, "_digest", digest)
    draw = random.Random(5)
    hosts = [".".join(draw.choices(["a", "b", "cc", "net"], k=draw.randint(1, 4))) for _ in range(200)]
    paths = ["", "/", *["/" + "/".join(draw.choices(["x", "yy", "é"], k=draw.randint(1, 3))) for _ in range(198)]]
    rules = [(f"{h}/{p[1:draw.randint(1, 4)]}", draw.choice(["allow", "block"])) for h, p in zip(hosts[:40], paths[-40:])]
    draw.shuffle(paths)
    found, verdicts = mapped(tmp_path, rules).judge(hosts, paths)
    for host, path, rule, verdict in zip(hosts, paths, found, verdicts):
        expected = by_scanning(rules, host, path)
        assert (rule, verdict) == (expected if expected[0] else (None, "allow"))
    assert len(set(found)) > 5


def test_words_of_the_host_block_without_a_rule(tmp_path):
    rules = mapped(tmp_path, [("casino.org/", "allow")], ["casino"])
    hosts = ["my-casino.com", "casinos.com", "www.casino.org", "casino", ""]
    assert rules.judge(hosts, ["/"] * 5)[1] == ["block", "allow", "allow", "block", "allow"]
    assert mapped(tmp_path, []).judge(["a.b"], ["/"]) == ([None], ["allow"])


def test_a_rule_needs_a_host_and_a_slash():
    for rule in ["example.com", "/de"]:
        with pytest.raises(ValueError):
            rule_file_bytes([(rule, "block")])


def test_odd_urls_beside_clashing_columns(spark):
    urls = [None, "", "no scheme/de/", "HTTP://Example.COM/De/?x://y", "x://a.net", "x://a.net/", "x://a.net/", "\n://b.org/fr/#/",
            "x://É.net?/", "x://example.com/de/" + "long" * 100_000]
    rows = spark.createDataFrame([(u, "mine", i) for i, u in enumerate(urls)], "url string, rule string, host int")
    judged = rows.withColumn("judged", url_verdict(spark, url_host(F.col("url")), url_path(F.col("url")),
                                                   url_filter.SITE_RULES)).orderBy("host").collect()
    assert [tuple(r.judged) for r in judged] == [
        (None, "allow")] * 5 + [("net/", "block")] * 2 + [("org/fr/", "allow"), (None, "allow"), ("example.com/de/", "block")]
    parts = rows.select(url_host(F.col("url")), url_path(F.col("url"))).collect()
    assert [tuple(p) for p in parts[:5]] == [("", ""), ("", ""), ("", ""), ("example.com", "/De/"), ("a.net", "")]


def test_pages_of_a_table(spark, tmp_path):
    schema = "page_id bigint, url string, verdict string"
    spark.createDataFrame([(1, "http://x.net/a", "old"), (1, "http://x.net/a", "old"), (None, "http://free-bets.com/", None)],
                          schema).write.parquet(f"{tmp_path}/some/pages.parquet")
    assert sorted(map(tuple, page_verdicts(spark, f"{tmp_path}/some").collect()), key=str) == [
        (1, "x.net", "/a", "net/", "block")] * 2 + [(None, "free-bets.com", "/", None, "block")]
    assert page_verdicts(spark, f"{tmp_path}/some").count() == 3
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/none/pages.parquet")
    assert page_verdicts(spark, f"{tmp_path}/none").count() == 0
