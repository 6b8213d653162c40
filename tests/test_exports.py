"""Exports read back equal to the purchases table, as multisets, on the odd-rows table set."""

from __future__ import annotations

import json
import os
from collections import Counter

from custpulse.plans.sinks import export_purchases_json, export_purchases_parquet
from custpulse.schemas import PURCHASE_COLUMNS


def multiset(df):
    return Counter(tuple(r) for r in df.select(*PURCHASE_COLUMNS).collect())


def test_json_export_round_trips_and_keeps_nulls(spark, data_root, tmp_path):
    purchases = spark.read.parquet(f"{data_root}/odd/user_purchase.parquet")
    out = str(tmp_path / "json")
    back = export_purchases_json(purchases, out)
    assert multiset(back) == multiset(purchases)
    # Rerunning replaces the export instead of adding to it.
    assert export_purchases_json(purchases, out).count() == purchases.count()
    part = next(f for f in sorted(os.listdir(out)) if f.startswith("part-"))
    assert not part.endswith(".gz")
    with open(os.path.join(out, part), encoding="utf-8") as fh:
        first = json.loads(fh.readline())
    assert set(first) == set(PURCHASE_COLUMNS)
    if first["invoice_date"] is not None:
        assert len(first["invoice_date"]) == len("2021-01-01T00:00:00.000000")


def test_parquet_export_round_trips(spark, data_root, tmp_path):
    purchases = spark.read.parquet(f"{data_root}/odd/user_purchase.parquet")
    out = str(tmp_path / "pq")
    back = export_purchases_parquet(purchases, out)
    assert back.schema.simpleString() == purchases.select(*PURCHASE_COLUMNS).schema.simpleString()
    assert multiset(back) == multiset(purchases)
    assert export_purchases_parquet(purchases, out).count() == purchases.count()
