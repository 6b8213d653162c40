"""The ordered scan equals window functions, also when one key spans many partitions."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from custpulse.operators.sequences import ordered_scan


def test_scan_matches_windows_with_a_hot_key(spark):
    rng = random.Random(1)
    rows = []
    for i in range(3000):
        k = 1 if rng.random() < 0.5 else rng.randint(2, 40)
        k = None if rng.random() < 0.02 else k
        rows.append((k, dt.datetime(2021, 1, 1) + dt.timedelta(minutes=rng.randint(0, 100000)),
                     f"i{i}", rng.randint(-5, 50), rng.choice([1, 2, 3])))
    df = spark.createDataFrame(rows, "k int, t timestamp_ntz, inv string, v int, price int")
    out = ordered_scan(df, ["k"], ["t", "inv"], sum_cols=["v"], lag_cols=["inv", "t"],
                       change_cols=["price"], partitions=7)
    w = Window.partitionBy("k").orderBy("t", "inv")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    changed = F.when(F.lag("price").over(w).eqNullSafe(F.col("price")), 0).otherwise(1)
    ref = (df.withColumn("_c", changed)
           .select("inv", F.sum("v").over(upto).alias("rv"), F.lag("inv").over(w).alias("pinv"),
                   F.lag("t").over(w).alias("pt"), F.sum("_c").over(upto).alias("ch")))
    got = sorted(tuple(r) for r in out.select("inv", "run_v", "prev_inv", "prev_t", "run_changes").collect())
    want = sorted(tuple(r) for r in ref.collect())
    assert got == want


def test_descending_order_gives_dense_rank(spark):
    data = [("a", 5), ("a", 5), ("a", 3), ("a", 9), ("b", 1), (None, 2), (None, 2), (None, 1)]
    df = spark.createDataFrame([(c, v, i) for i, (c, v) in enumerate(data)], "c string, v int, id int")
    out = ordered_scan(df, ["c"], [F.col("v").desc(), F.col("id")], change_cols=["v"], partitions=3)
    got = sorted((r["id"], r["run_changes"]) for r in out.collect())
    assert got == [(0, 2), (1, 2), (2, 3), (3, 1), (4, 1), (5, 1), (6, 1), (7, 2)]


def test_gap_runs_match_a_window_sessionization(spark):
    rng = random.Random(3)
    t0 = dt.datetime(2021, 1, 1)
    rows = []
    for i in range(2500):
        k = 7 if rng.random() < 0.6 else rng.randint(1, 30)
        rows.append((k, t0 + dt.timedelta(minutes=rng.choice([0, 10, 30, 31, 45]) * rng.randint(0, 400)), i))
    # exact 30-minute steps for one key: a gap of exactly 30 minutes stays in the session
    rows += [(99, t0 + dt.timedelta(minutes=30 * j), 10000 + j) for j in range(50)]
    df = spark.createDataFrame(rows, "k int, t timestamp_ntz, id int")
    out = ordered_scan(df, ["k"], ["t", "id"], gap=("t", dt.timedelta(minutes=30)), partitions=6)
    w = Window.partitionBy("k").orderBy("t", "id")
    gap = F.timestamp_diff("SECOND", F.lag("t").over(w), F.col("t"))
    start = F.when(gap.isNull() | (gap > 1800), 1).otherwise(0)
    ref = df.withColumn("_s", start).select(
        "id", F.sum("_s").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("n"))
    got = dict((r["id"], r["run_changes"]) for r in out.collect())
    assert got == dict((r["id"], r["n"]) for r in ref.collect())
    assert {got[10000 + j] for j in range(50)} == {1}


def test_a_key_with_most_rows_is_spread_over_many_tasks(spark):
    rows = [(1 if i % 10 else i, i, 1) for i in range(5000)]  # key 1 holds 90% of the rows
    df = spark.createDataFrame(rows, "k int, t int, v int")
    out = ordered_scan(df, ["k"], ["t"], sum_cols=["v"], partitions=8)
    spread = (out.where("k = 1").select(F.spark_partition_id().alias("p")).distinct().count())
    assert spread >= 6
    last = out.where("k = 1").agg(F.max("run_v")).first()[0]
    assert last == sum(1 for r in rows if r[0] == 1)


def test_results_hold_after_coalesce_and_union(spark):
    """One customer holds most rows; what follows the scan must not change its values."""
    rows = [(1 if i % 5 else i, i, i % 7, i // 3) for i in range(4000)]
    df = spark.createDataFrame(rows, "k int, t int, v int, price int")
    out = ordered_scan(df, ["k"], ["t"], sum_cols=["v"], lag_cols=["t"], change_cols=["price"], partitions=9)
    w = Window.partitionBy("k").orderBy("t")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    start = F.when(F.lag("price").over(w).eqNullSafe(F.col("price")), 0).otherwise(1)
    want = sorted(tuple(r) for r in df.withColumn("s", start).select(
        "k", "t", "v", "price", F.sum("v").over(upto), F.sum("s").over(upto), F.lag("t").over(w)).collect())
    assert sorted(tuple(r) for r in out.coalesce(1).collect()) == want
    assert sorted(tuple(r) for r in out.limit(0).union(out).collect()) == want


def test_an_empty_table_has_no_rows(spark):
    df = spark.createDataFrame([], "k int, t int, v int")
    assert ordered_scan(df, ["k"], ["t"], sum_cols=["v"], lag_cols=["t"]).collect() == []
