"""Word-level review reports against a plain-Python computation on the sf0.01 reviews."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from custpulse import jobs
from custpulse.functions.text import english_stop_words

WS = "[ \t\n\x0b\f\r]"


def tokens(s):
    if s is None:
        return None
    if re.fullmatch(WS + "+", s):
        return []
    return re.split(WS, re.sub(WS + "+$", "", s.lower()))


@pytest.fixture(scope="module")
def texts(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.01/movie_review.parquet").select("cid", "review_str").collect()
    return [(r[0], r[1]) for r in rows]


def vocab(s, stop):
    t = tokens(s)
    return [w for w in (t or []) if w and w not in stop]


def ranked(counter, k):
    out = {}
    for word, c in counter.items():
        rank = 1 + sum(1 for v in counter.values() if v > c)
        if rank <= k:
            out[word] = (c, rank)
    return out


def test_word_frequencies(spark, data_root, texts):
    stop = set(english_stop_words())
    occ, rev = Counter(), Counter()
    for _, s in texts:
        ws = vocab(s, stop)
        occ.update(ws)
        rev.update(set(ws))
    n = sum(1 for _, s in texts if s is not None)
    got = {r["word"]: r for r in jobs.review_word_frequencies(spark, f"{data_root}/sf0.01").collect()}
    assert set(got) == set(occ)
    for w, r in got.items():
        assert (r["occurrences"], r["reviews"]) == (occ[w], rev[w])
        assert abs(r["idf"] - math.log((n + 1) / (rev[w] + 1))) < 1e-12


def test_top_words_by_label(spark, data_root, texts):
    stop = set(english_stop_words())
    by_label = {"1": Counter(), "0": Counter()}
    for _, s in texts:
        label = "1" if "good" in (tokens(s) or []) else "0"
        by_label[label].update(vocab(s, stop))
    got = {(r["positive_review"], r["word"]): (r["occurrences"], r["rank"])
           for r in jobs.top_review_words_by_label(spark, f"{data_root}/sf0.01").collect()}
    want = {(lbl, w): v for lbl, c in by_label.items() for w, v in ranked(c, 20).items()}
    assert got == want


def test_bigrams(spark, data_root, texts):
    stop = set(english_stop_words())
    occ, rev = Counter(), Counter()
    for _, s in texts:
        ws = vocab(s, stop)
        bs = [f"{a} {b}" for a, b in zip(ws, ws[1:])]
        occ.update(bs)
        rev.update(set(bs))
    got = {r["bigram"]: (r["occurrences"], r["reviews"], r["rank"])
           for r in jobs.review_bigram_counts(spark, f"{data_root}/sf0.01").collect()}
    want = {b: (c, rev[b], rank) for b, (c, rank) in ranked(occ, 100).items()}
    assert got == want


def test_keyword_counts(spark, data_root, texts):
    stop = set(english_stop_words())
    got = {r["keyword"]: (r["review_count"], r["customer_count"])
           for r in jobs.keyword_review_counts(spark, f"{data_root}/sf0.01").collect()}
    for kw in ["good", "great", "bad", "boring", "excellent", "awful"]:
        hits = [(c, s) for c, s in texts if kw in vocab(s, stop)]
        assert got[kw] == (len(hits), len({c for c, _ in hits if c is not None}))
