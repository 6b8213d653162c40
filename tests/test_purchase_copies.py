"""Counting copies of purchase rows holds few rows at once."""

from __future__ import annotations

from custpulse.operators import quality


def test_rows_are_counted_behind_the_shuffle_only(spark, data_root):
    copies = quality.dedupe_user_purchase(spark.read.parquet(f"{data_root}/sf0.001/user_purchase.parquet"))
    above, exchange, below = copies._jdf.queryExecution().executedPlan().toString().partition("Exchange hashpartitioning")
    assert exchange and "Aggregate" in above and "Aggregate" not in below


def test_more_rows_are_counted_in_more_tasks(spark, data_root, monkeypatch):
    purchases = spark.read.parquet(f"{data_root}/sf0.001/user_purchase.parquet")
    monkeypatch.setattr(quality, "TASK_ROWS", 100)
    copies = quality.dedupe_user_purchase(purchases)
    rows = purchases.count()
    assert copies.rdd.getNumPartitions() == -(-rows // 100)
    assert copies.agg({"copies": "sum"}).first()[0] == rows
