"""Basket mining checked against brute force on small made-up baskets."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from custpulse.operators import baskets
from custpulse.operators.baskets import basket_pairs

COLS = ("invoice_number string, stock_code string, detail string, quantity int, "
        "invoice_date timestamp_ntz, unit_price decimal(8,3), customer_id int, country string")


def purchases(spark, seed=3, invoices=400):
    rng = random.Random(seed)
    products = [f"P{i}" for i in range(12)]
    rows = []
    for inv in range(invoices):
        k = rng.randint(1, 5)
        pool = products[: rng.randint(5, 12)]
        for p in rng.sample(pool, k):
            rows.append((f"{inv}", f" {p.lower()} " if rng.random() < 0.2 else p, "x",
                         rng.choice([1, 2, 3, -1]), dt.datetime(2021, 1, 1), None, 1, "uk"))
    rows.append(("999", None, "x", 1, None, None, None, None))
    return spark.createDataFrame(rows, COLS)


def brute_baskets(df):
    b = {}
    for r in df.collect():
        if r["invoice_number"] is None or r["stock_code"] is None or not (r["quantity"] or 0) > 0:
            continue
        b.setdefault(r["invoice_number"], set()).add(r["stock_code"].strip().upper())
    return list(b.values())


def test_pairs_and_rules_match_brute_force(spark):
    df = purchases(spark)
    bs = brute_baskets(df)
    n = len(bs)
    m = max(5, math.ceil(0.001 * n))
    pair_counts = Counter(p for s in bs for p in itertools.combinations(sorted(s), 2))
    expected = {p: c for p, c in pair_counts.items() if c >= m}
    got = {(r["product_a"], r["product_b"]): r["invoices"] for r in baskets.stock_code_pairs(df).collect()}
    assert got == expected
    item = Counter(i for s in bs for i in s)
    rules = {(r["antecedent"], r["consequent"]): r for r in baskets.association_rules(df).collect()}
    want = set()
    for (a, b), c in expected.items():
        for x, y in ((a, b), (b, a)):
            if c / item[x] >= 0.1:
                want.add((x, y))
                r = rules[(x, y)]
                assert r["both"] == c and abs(r["support"] - c / n) < 1e-12
                assert abs(r["lift"] - (c / item[x]) / (item[y] / n)) < 1e-9
    assert set(rules) == want


def test_frequent_itemsets_match_brute_force(spark):
    df = purchases(spark, seed=5)
    bs = brute_baskets(df)
    need = math.ceil(0.02 * len(bs))
    universe = sorted(set().union(*bs))
    expected = {}
    for size in range(1, len(universe) + 1):
        found = False
        for combo in itertools.combinations(universe, size):
            c = sum(1 for s in bs if set(combo) <= s)
            if c >= need:
                expected[combo] = c
                found = True
        if not found:
            break
    got = {tuple(r["items"]): r["invoices"] for r in baskets.frequent_itemsets(df).collect()}
    assert got == expected


def test_connected_components(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("d", "e"), ("f", "e"), ("c", "g"), ("x", "y")],
                                  "src string, dst string")
    got = {r["node"]: r["label"] for r in baskets.connected_components(edges).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "g": "a", "d": "d", "e": "d", "f": "d", "x": "x", "y": "x"}


def test_a_huge_basket_is_paired_by_many_tasks(spark):
    items = spark.range(3000).selectExpr("'big' AS invoice_number", "lpad(id, 5, '0') AS product").unionByName(
        spark.createDataFrame([("small", "a"), ("small", "b")], "invoice_number string, product string"))
    pairs = basket_pairs(items, block_products=300).withColumn("task", F.spark_partition_id()).groupBy("invoice_number", "task").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("product_a", "product_b").alias("different"))
    shuffled = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    for name, value in shuffled.items():
        spark.conf.set(name, value)
    try:
        rows = pairs.collect()
    finally:
        for name in shuffled:
            spark.conf.unset(name)
    big = [r for r in rows if r["invoice_number"] == "big"]
    assert sum(r["n"] for r in rows) == 3000 * 2999 // 2 + 1 and all(r["n"] == r["different"] for r in rows)
    assert len(big) == 8 and max(r["n"] for r in big) < 3000 * 2999 // 2 / 3


@pytest.mark.parametrize("table_pairs", [0, 1 << 20])
def test_pairs_are_counted_once_a_task_or_portion(monkeypatch, table_pairs):
    monkeypatch.setattr(baskets, "TABLE_PAIRS", table_pairs)
    monkeypatch.setattr(baskets, "PORTION_PAIRS", 1000)
    rng = random.Random(8)
    alone = [rng.sample(range(40), rng.randint(1, 20)) for _ in range(300)]
    blocks = [(b, []) for b in alone] + [([3, 39, 5], [1, 7])]
    batches = [pa.record_batch([pa.array([r[k] for r in blocks[at:at + 90]], pa.list_(pa.int32())) for k in (0, 1)], ["left", "right"])
               for at in range(0, len(blocks), 90)]
    want = Counter(p for b in alone for p in itertools.combinations(sorted(b), 2))
    want.update([(1, 3), (1, 39), (1, 5), (3, 7), (7, 39), (5, 7)])
    counted = [r for batch in baskets._count_pairs(40)(iter(batches)) for r in batch.to_pylist()]
    if table_pairs:
        assert len(counted) == len({a for a, _ in want})
    assert sum(sum(r["n"]) for r in counted) == sum(want.values())
    rows = pa.RecordBatch.from_pylist(sorted(counted, key=lambda r: r["first"]), pa.schema(
        [("first", pa.int32()), ("others", pa.list_(pa.int32())), ("n", pa.list_(pa.int32()))]))
    got = {tuple(r.values())[:2]: r["invoices"] for batch in baskets._add_counts(40, 30)(iter([rows])) for r in batch.to_pylist()}
    assert got == {pair: n for pair, n in want.items() if n >= 30}


def test_lines_are_shuffled_once_to_form_baskets(spark):
    plan = baskets.baskets(purchases(spark))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_large_and_small_baskets_are_paired_together(spark, monkeypatch):
    monkeypatch.setattr(baskets, "BLOCK_PRODUCTS", 4)
    df = purchases(spark, seed=6)
    want = Counter(p for s in brute_baskets(df) for p in itertools.combinations(sorted(s), 2))
    got = {(r["product_a"], r["product_b"]): r["invoices"] for r in baskets.stock_code_pairs(df).collect()}
    assert got == {pair: n for pair, n in want.items() if n >= 5}


def test_rules_count_baskets_without_frequent_products(spark):
    # Made-up baskets: two products always go together, and other baskets hold one rare product each.
    rows = [(f"{n}", p, "x", 1, None, None, None, None) for n in range(6) for p in ("A", "a ", "B")]
    rows += [(f"rare {n}", f"R{n}", "x", 1, None, None, None, None) for n in range(6)]
    got = {tuple(r) for r in baskets.association_rules(spark.createDataFrame(rows, COLS)).collect()}
    assert got == {("A", "B", 6, 0.5, 1.0, 2.0), ("B", "A", 6, 0.5, 1.0, 2.0)}


def test_lines_are_gathered_by_invoice_before_they_are_shuffled(spark):
    lines = [pa.RecordBatch.from_pydict({"invoice_number": ["i", "j", "i"], "product": ["A", "B", p]}) for p in "ABCA"]
    sets = [row for batch in baskets._gathered(iter(lines)) for row in batch.to_pylist()]
    assert {row["invoice_number"]: sorted(row["items"]) for row in sets} == {"i": ["A", "B", "C"], "j": ["B"]}
    assert len(sets) == 2
    assert list(baskets._gathered(iter([lines[0].slice(0, 0)]))) == []
    plan = baskets.baskets(purchases(spark))._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Exchange") < plan.index("MapInArrow")
    got = sorted(sorted(r["items"]) for r in baskets.baskets(purchases(spark)).collect())
    assert got == sorted(map(sorted, brute_baskets(purchases(spark))))
