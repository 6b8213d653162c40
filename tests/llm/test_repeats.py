"""Removal of repeated strings against a look at every string."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from custpulse.llm.repeats import without_repeats


def plain(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[k:k + length] for d in data for k in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for k in range(len(d) - length + 1):
            if seen[d[k:k + length]] > 1:
                gone[k:k + length] = b"\1" * length
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out.append((len(d), sum(gone), spans, bytes(c for c, g in zip(d, gone) if not g)))
    return out


@pytest.mark.parametrize("length", [64, 100])
def test_equals_comparison_of_all_strings(spark, length):
    rng = random.Random(length)
    some = lambda n: "".join(rng.choice("ab é") for _ in range(n))
    shared, line = some(300), some(length)
    texts = [some(80) + shared + some(90), shared[:length - 1], shared[10:10 + length], "x" + line, line + "y" * (3 * length), line[1:],
             "ab" * length, "z" * (length + 1), "z" * length, None, "", some(500), *([some(250)] * 2)]
    texts += [texts[0][:k] + "#" + texts[0][k:] for k in (5, 100, 200, 333)]
    texts += ["".join(rng.choice([line[:40], shared[:70], some(9)]) for _ in range(30)) for _ in range(8)]
    ids = [None if k == 3 else k // 2 for k in range(len(texts))]
    docs = spark.createDataFrame([(i, t, k) for k, (i, t) in enumerate(zip(ids, texts))], "doc_id bigint, text string, spans int")
    got = {r.spans: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.text)) for r in without_repeats(docs, length).collect()}
    assert [got[k] for k in range(len(texts))] == plain(texts, length)


def test_no_rows(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
