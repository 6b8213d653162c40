"""Near-duplicate search over the whole review tables against a brute-force pair scan."""

from __future__ import annotations

import itertools
import re

import pytest

from custpulse import jobs
from custpulse.operators.reviews import dedupe_movie_review

WS = "[ \t\n\x0b\f\r]"


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_recall_and_exactness(spark, data_root, tables):
    d = f"{data_root}/{tables}"
    sets = {}
    for r in dedupe_movie_review(spark.read.parquet(f"{d}/movie_review.parquet")).collect():
        s = r["review_str"]
        if s is None or re.fullmatch(WS + "+", s):
            continue
        ws = {t for t in re.split(WS, re.sub(WS + "+$", "", s.lower())) if t}
        if len(ws) >= 5:
            sets[r["review_id"]] = frozenset(ws)
    truth = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        small, large = sorted((len(sets[a]), len(sets[b])))
        if small < 0.8 * large:
            continue  # Jaccard cannot reach 0.8
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= 0.8:
            truth[(a, b)] = j
    got = {(r[0], r[1]): r[2] for r in jobs.near_duplicate_reviews(spark, d).collect()}
    for pair, j in got.items():
        assert pair in truth and abs(truth[pair] - j) < 1e-12
    assert got.keys() == truth.keys()
