"""Judging URLs by a list of sites and host words, kept as a sorted array of digests.

A list may have millions of entries, so no task holds it as objects.  The list is one
file: the sorted 64-bit digests of its keys, their verdicts and the keys' full text.
Every executor fetches the file once and maps it into memory.  A batch of URLs looks up
all its keys by one binary search over the digests, and compares the full text wherever
a digest is found, so two keys with equal digests are never mistaken for each other.

Keys are of three kinds: a site rule (``example.com/de/``), the host of a site rule
(``example.com``), which tells whether its rules are worth looking up, and a word that
hosts of unwanted sites contain (``=casino``).
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from custpulse.config import work_dir

ALLOW, BLOCK, HOST, WORD = 1, 2, 3, 4
VERDICTS = {ALLOW: "allow", BLOCK: "block"}

SITE_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]

# Words in the names of hosts that serve gambling, drugs, adult content, adverts or spam.
UNWANTED_WORDS = ["ads", "adserver", "adult", "bet", "bets", "betting", "casino", "loans", "pills", "poker", "porn",
                  "sex", "slots", "spam", "tracker", "viagra", "xxx"]


def _digest(key: bytes) -> int:
    return xxhash.xxh64_intdigest(key)


def rule_file_bytes(rules: Iterable[tuple[str, str]], words: Iterable[str] = ()) -> bytes:
    """The file for site rules (rule, "allow" or "block") and unwanted host words.

    A rule is a host and the beginning of a path, such as ``example.com/de/``; the host
    ends at the first slash.  Of rules given twice the last one counts.
    """
    codes = {name: code for code, name in VERDICTS.items()}
    values, lengths = {}, set()
    for rule, verdict in rules:
        host, slash, path = rule.partition("/")
        if not host or not slash:
            raise ValueError(f"a site rule needs a host and a slash: {rule!r}")
        values[rule.encode()] = codes[verdict]
        values[host.encode()] = HOST
        lengths.add(len(path) + 1)
    values.update((f"={word}".encode(), WORD) for word in words)
    keys = sorted(values, key=_digest)
    ends = np.cumsum([0, *map(len, keys)])
    return b"".join([
        np.array([len(keys), len(lengths)], "<u8").tobytes(), np.array([_digest(k) for k in keys], "<u8").tobytes(),
        ends.astype("<u8").tobytes(), np.array(sorted(lengths), "<u8").tobytes(),
        bytes(values[k] for k in keys), *keys])


class RuleFile:
    """A mapped rule file: nothing but the pages that are looked at is read."""

    def __init__(self, path: str):
        data = np.memmap(path, np.uint8, "r")
        self.count, lengths = (int(x) for x in data[:16].view("<u8"))
        at = 16

        def part(size: int) -> np.ndarray:
            nonlocal at
            at += size
            return data[at - size:at]

        self.digests = part(8 * self.count).view("<u8")
        self.ends = part(8 * self.count + 8).view("<u8")
        self.path_lengths = part(8 * lengths).view("<u8").tolist()
        self.values = part(self.count)
        self.texts = data[at:]

    def find(self, keys: list[bytes]) -> np.ndarray:
        """The value of each key, 0 where the file has no such key."""
        digests = np.fromiter(map(_digest, keys), np.uint64, len(keys))
        places = np.searchsorted(self.digests, digests)
        found = np.zeros(len(keys), np.uint8)
        left = np.arange(len(keys))
        while True:
            left = left[places[left] < self.count]
            left = left[self.digests[places[left]] == digests[left]]
            if not len(left):
                return found
            other = []
            for i in left.tolist():
                place = places[i]
                if self.texts[self.ends[place]:self.ends[place + 1]].tobytes() == keys[i]:
                    found[i] = self.values[place]
                else:
                    other.append(i)
            # The next key may have the same digest.
            left = np.array(other, np.int64)
            places[left] += 1

    def judge(self, hosts: list[str], paths: list[str]) -> tuple[list[str | None], list[str]]:
        """The rule that decides each URL (None: no rule) and its verdict."""
        distinct = list(dict.fromkeys(hosts))
        sites = [[host[m:] for m in [0, *(d.end() for d in re.finditer(r"\.", host))]] for host in distinct]
        words = [re.findall(r"[^\W\d_]+", host) for host in distinct]
        known = iter(self.find([s.encode() for group in sites for s in group]).tolist())
        ruled = {host: [s for s in group if next(known) == HOST] for host, group in zip(distinct, sites)}
        unwanted = iter(self.find([f"={w}".encode() for group in words for w in group]).tolist())
        default = {host: "block" if any([next(unwanted) == WORD for _ in group]) else "allow"
                   for host, group in zip(distinct, words)}

        fits = [[site + path[:n] for site in ruled[host] for n in self.path_lengths if n <= len(path)]
                for host, path in zip(hosts, paths)]
        values = iter(self.find([rule.encode() for group in fits for rule in group]).tolist())
        rules, verdicts = [], []
        for host, group in zip(hosts, fits):
            # Of equally long rules the one with the longer host comes first.
            best = max(((len(rule), rule.index("/"), rule, value) for rule in group if (value := next(values)) in VERDICTS),
                       default=None)
            rules.append(best and best[2])
            verdicts.append(VERDICTS[best[3]] if best else default[host])
        return rules, verdicts


@lru_cache(maxsize=2)
def _opened(name: str) -> RuleFile:
    return RuleFile(SparkFiles.get(name))


def share_rule_file(spark: SparkSession, data: bytes) -> str:
    """Store the file in the shared folder and have every executor fetch it; returns its name."""
    context = spark.sparkContext
    # Spark knows shared files by their name, so each one needs a new name.
    path = context._jvm.org.apache.hadoop.fs.Path(f"{work_dir(spark, 'url-rules')}.bin")
    fs = path.getFileSystem(context._jsc.hadoopConfiguration())
    out = fs.create(path)
    out.write(data)
    out.close()
    context.addFile(fs.makeQualified(path).toString())
    return path.getName()


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next slash, question mark or hash, A-Z in lower case."""
    host = F.regexp_extract(url, "^(?s:.*?)://([^/?#]*+)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, "^(?s:.*?)://[^/?#]*+([^?#]*+)", 1), F.lit(""))


def url_verdict(spark: SparkSession, host: Column, path: Column, rules: Iterable[tuple[str, str]],
                words: Iterable[str] = ()) -> Column:
    """A struct of the rule that decides a URL (null: none) and its verdict, allow or block.

    A rule fits its host and all hosts below it, if the path begins as the rule's does.  The
    longest rule that fits decides.  Without one, a URL is blocked if a word of its host is
    unwanted.  A URL without a host has no rule and is allowed.
    """
    name = share_rule_file(spark, rule_file_bytes(rules, words))

    @F.arrow_udf("rule string, verdict string")
    def judge(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for hosts, paths in batches:
            rule, verdict = _opened(name).judge(hosts.to_pylist(), paths.to_pylist())
            yield pa.StructArray.from_arrays([pa.array(rule, pa.string()), pa.array(verdict, pa.string())],
                                             ["rule", "verdict"])

    return judge(host, path)


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page with its URL's host, path, deciding rule and verdict.

    Pages are judged one by one: repeated rows each have their verdict, a null URL counts
    as one without host, URLs may have any length, and an empty table gives no rows.
    """
    pages = spark.read.parquet(f"{tables_dir.rstrip('/')}/pages.parquet").select(
        "page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    judged = url_verdict(spark, F.col("host"), F.col("path"), SITE_RULES, UNWANTED_WORDS)
    return pages.withColumn("judged", judged).select("page_id", "host", "path", "judged.rule", "judged.verdict")
