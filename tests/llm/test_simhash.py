"""SimHash groups against a comparison of all pairs."""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from custpulse.llm import simhash


def components(marks, radius):
    """Label of each row by comparing every pair."""
    label = np.arange(len(marks))
    for i in range(len(marks)):
        for j in range(i):
            if bin(int(marks[i]) ^ int(marks[j])).count("1") <= radius and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label[label == high] = low
    return label


@pytest.mark.parametrize("radius", [0, 1, 3, 5])
def test_close_pairs_connect_what_all_pairs_connect(radius):
    rng = np.random.default_rng(radius)
    base = rng.integers(0, 2 ** 63, 12, dtype=np.uint64)
    marks = np.array([b ^ np.uint64(sum(1 << int(k) for k in rng.choice(64, rng.integers(0, 7), replace=False)))
                      for b in base for _ in range(14)])
    found = np.arange(len(marks))
    links = simhash.close_pairs(marks.view("i8"), np.zeros(len(marks), np.int64), radius)
    for a, b in links:
        assert int(marks[a] ^ marks[b]).bit_count() <= radius
        low, high = sorted((found[a], found[b]))
        found[found == high] = low
    assert found.tolist() == components(marks, radius).tolist()
    assert len(links) < len(marks)


def test_links_of_split_buckets(spark):
    rng = np.random.default_rng(5)
    marks = {int(0x0123456789ABCDEF ^ sum(1 << int(k) for k in rng.choice(63, rng.integers(0, 9), replace=False)))
             for _ in range(160)}
    rows = spark.createDataFrame([(m,) for m in marks], "fingerprint bigint")
    ordered = sorted(marks)
    expected = components(ordered, 3)
    place = {m: k for k, m in enumerate(ordered)}
    found = np.arange(len(ordered))
    for a, b in simhash.fingerprint_links(rows, 3, block_rows=16).collect():
        assert (a ^ b).bit_count() <= 3
        low, high = sorted((found[place[a]], found[place[b]]))
        found[found == high] = low
    assert found.tolist() == expected.tolist()


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), seed=42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_of_odd_rows(spark):
    long = " ".join(f"word{k % 997}" for k in range(70_000))
    rows = [(7, "One two THREE four"), (3, "one two three\tfour"), (7, "One two THREE four"), (None, "one two three four"),
            (5, None), (4, ""), (9, " \n"), (8, "É é"), (10, "é é"), (11, long), (12, long + " end"), (None, "alone here now")]
    docs = spark.createDataFrame([(i, t, "kept", 1) for i, t in rows], "doc_id bigint, text string, bucket string, fingerprint int")
    found = simhash.near_duplicates(docs)
    assert found.columns == ["doc_id", "bucket", "fingerprint", "component", "component_id"]
    by_mark = defaultdict(list)
    for i, t in rows:
        by_mark[plain_fingerprint(t)].append(i)
    marks = list(by_mark)
    label = components(marks, 3)
    first = defaultdict(list)
    for m, l in zip(marks, label):
        first[l] += [i for i in by_mark[m] if i is not None]
    expected = [(i, plain_fingerprint(t), min(first[label[marks.index(plain_fingerprint(t))]], default=None)) for i, t in rows]
    got = [(r.doc_id, r.fingerprint % 2 ** 64, r.component_id) for r in found.collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_no_rows(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
