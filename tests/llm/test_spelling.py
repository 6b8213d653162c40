"""Spelling variants against a comparison of every word with every other."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from custpulse.llm.spelling import letter_runs, number_nodes, spelling_forms


def are_near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def by_comparing_all(words, min_length, min_count):
    counts = {w: n for w, n in Counter(words).items() if w is not None and len(w) >= min_length and n >= min_count}
    rows, forms = {}, {}
    for w, n in counts.items():
        near = [v for v in counts if are_near(v, w)]
        best = min(near, key=lambda v: (-counts[v], v), default=None)
        if best is not None and counts[best] >= 2 * n:
            forms[w] = best
        rows[w] = len(near)

    def root(w):
        return root(forms[w]) if w in forms else w
    return sorted((w, forms.get(w), root(w), counts[w], near, counts.get(forms.get(w))) for w, near in rows.items())


def found(spark, words, **limits):
    rows = spark.createDataFrame([(w, i, "x") for i, w in enumerate(words)], "word string, n int, form string")
    return sorted(map(tuple, spelling_forms(rows, **limits).select("word", "form", "root", "n", "n_near", "form_n").collect()))


def test_forms_equal_a_comparison_of_all_words(spark):
    draw = random.Random(3)
    words = ["".join(draw.choices("aabé𝒳", k=draw.randint(1, 6))) for _ in range(400)]
    words = [w for w in words for _ in range(int(draw.paretovariate(0.7)) % 50)]
    expected = by_comparing_all(words, 2, 2)
    assert found(spark, words, min_length=2, min_count=2) == expected
    assert sum(r[1] is not None for r in expected) > 30 and any(r[1] not in (None, r[2]) for r in expected)


def test_ties_go_to_the_first_word_and_chains_end_at_the_root(spark):
    words = ["letter"] * 24 + ["lettre"] * 3 + ["leter"] * 6 + ["lete"] * 3 + ["later"] * 6 + ["lster"] * 3 + ["rare"] * 2
    rows = {r[0]: r[1:] for r in found(spark, words + [None, ""], min_length=4)}
    assert rows["lete"] == ("leter", "letter", 3, 1, 6)
    assert rows["lster"] == ("later", "later", 3, 2, 6)
    assert rows["leter"] == ("letter", "letter", 6, 4, 24)
    assert "rare" not in rows and rows["lettre"][:2] == (None, "lettre")


def test_no_words_and_a_very_long_one(spark):
    assert found(spark, []) == []
    long = "long" * 5_000
    assert {r[2] for r in found(spark, [long] * 8 + [long[1:]] * 3)} == {long}


def test_equal_beginnings_have_equal_numbers_across_ranges(spark):
    words = sorted({f"{i:b}" for i in range(700)})
    rows = number_nodes(spark.createDataFrame([(w,) for w in words], "w string"), "w", "nodes").collect()
    numbers = {}
    for r in rows:
        assert len(r.nodes) == len(r.w) + 1
        for i, node in enumerate(r.nodes):
            assert numbers.setdefault(r.w[:i], node) == node
    assert len(set(numbers.values())) == len(numbers)


def test_runs_of_letters(spark):
    text = "ÉTÉ cafés, x2Yz don't ÿßÀ Āb"
    row = spark.createDataFrame([(text,), (None,), ("",)], "t string").select(
        letter_runs(F.col("t")), letter_runs(F.col("t"), 4)).collect()
    assert [tuple(r) for r in row] == [(["ÉtÉ", "cafés", "x", "yz", "don", "t", "ÿßÀ", "b"], ["cafés"]), (None, None), ([], [])]
