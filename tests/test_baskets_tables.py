"""Basket queries over the whole sf0.01 purchases against plain-Python counting."""

from __future__ import annotations

import itertools
import math
from collections import Counter

import pytest

from custpulse import jobs


@pytest.fixture(scope="module")
def baskets(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.01/user_purchase.parquet").select(
        "invoice_number", "stock_code", "quantity").collect()
    b = {}
    for inv, code, q in rows:
        if inv is None or code is None or q is None or q <= 0:
            continue
        b.setdefault(inv, set()).add(code.strip(" ").upper())
    return list(b.values())


def test_pairs_rules_and_components(spark, data_root, baskets):
    tables = f"{data_root}/sf0.01"
    n = len(baskets)
    m = max(5, math.ceil(0.001 * n))
    pairs = Counter(p for s in baskets for p in itertools.combinations(sorted(s), 2))
    frequent = {p: c for p, c in pairs.items() if c >= m}
    got = {(r[0], r[1]): r[2] for r in jobs.stock_code_pairs(spark, tables).collect()}
    assert got == frequent

    items = Counter(i for s in baskets for i in s)
    want_rules = {}
    for (a, b), c in frequent.items():
        for x, y in ((a, b), (b, a)):
            if c / items[x] >= 0.1:
                want_rules[(x, y)] = (c, c / n, c / items[x], (c / items[x]) / (items[y] / n))
    got_rules = {(r[0], r[1]): (r[2], r[3], r[4], r[5]) for r in jobs.association_rules(spark, tables).collect()}
    assert set(got_rules) == set(want_rules)
    for k, v in want_rules.items():
        assert got_rules[k][0] == v[0] and all(abs(a - b) < 1e-9 for a, b in zip(got_rules[k][1:], v[1:]))

    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in frequent:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for x in parent:
        members.setdefault(find(x), []).append(x)
    want = {x: min(group) for group in members.values() for x in group}
    got_c = {r[0]: r[1] for r in jobs.product_co_purchase_components(spark, tables).collect()}
    assert got_c == want


def test_frequent_itemsets(spark, data_root, baskets):
    need = math.ceil(0.02 * len(baskets))
    counts = Counter()
    level = [frozenset([i]) for i in {i for s in baskets for i in s}]
    found = {}
    size = 1
    while level:
        counts = Counter()
        for s in baskets:
            for cand in level:
                if cand <= s:
                    counts[cand] += 1
        keep = {c: v for c, v in counts.items() if v >= need}
        found.update(keep)
        size += 1
        nxt = {a | b for a in keep for b in keep if len(a | b) == size}
        level = [c for c in nxt if all(frozenset(x) in keep for x in itertools.combinations(c, size - 1))]
    want = {tuple(sorted(k)): v for k, v in found.items()}
    got = {tuple(r[0]): r[2] for r in jobs.frequent_itemsets(spark, f"{data_root}/sf0.01").collect()}
    assert got == want
