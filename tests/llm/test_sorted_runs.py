"""The merge of front-coded runs against a plain sort."""

from __future__ import annotations

import random

from custpulse.llm import sorted_runs


def test_front_coding_is_reversible():
    strings = sorted({b"aaaa", b"aaab", b"abcd", b"\0\0\0\0", b"\0\0\0\1", b"\xff\0\0\0"})
    shared, rest = sorted_runs.front_coded(strings)
    assert [s for s, _ in sorted_runs.decoded(shared, rest, 4)] == strings
    assert len(rest) < sum(map(len, strings))


def test_merge_gives_the_order_and_the_shared_prefixes():
    rng = random.Random(1)
    for _ in range(200):
        runs = [sorted({bytes(rng.choice(b"ab\0") for _ in range(6)) for _ in range(rng.randint(1, 12))})
                for _ in range(rng.randint(1, 7))]
        waiting = [iter(run) for run in runs]
        out = [(next(waiting[run]), same) for run, same in
               sorted_runs.merged([sorted_runs.decoded(*sorted_runs.front_coded(run), 6) for run in runs], 6)]
        assert [s for s, _ in out] == sorted(s for run in runs for s in run)
        for (before, _), (string, same) in zip(out, out[1:]):
            assert same == next((k for k in range(6) if before[k] != string[k]), 6)


def test_no_runs():
    assert list(sorted_runs.merged([], 6)) == []


def test_repeats_across_runs_pieces_and_ranges(spark, monkeypatch):
    monkeypatch.setattr(sorted_runs, "_RANGE_STRINGS", 300)
    rng = random.Random(2)
    texts = [bytes(rng.choice(b"ab") for _ in range(400)) for _ in range(6)]
    rows = spark.createDataFrame([(k, bytearray(t), [(-3, 200), (150, 900)]) for k, t in enumerate(texts)],
                                 "text_key bigint, text binary, places array<struct<first: int, last: int>>").repartition(4)
    strings = [(t[at:at + 12], k, at) for k, t in enumerate(texts) for at in range(len(t) - 11)]
    seen = {}
    for string, *owner in strings:
        seen.setdefault(string, []).append(tuple(owner))
    expected = sorted(owner for owners in seen.values() if len(owners) > 1 for owner in owners)
    assert sorted(map(tuple, sorted_runs.repeated_strings(rows, 12).collect())) == expected
