"""Prediction of repeat purchases: ranking on the given customers, and no look at the future."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from custpulse.operators.models import repeat_purchase_prediction
from custpulse.schemas import USER_PURCHASE


def ranking(rows, score):
    """The share of (bought again, didn't) pairs that a score puts in the right order."""
    again = [score(r) for r in rows if r.bought_again]
    others = [score(r) for r in rows if not r.bought_again]
    return sum((a > b) + 0.5 * (a == b) for a in again for b in others) / len(again) / len(others)


def test_prediction_ranks_customers_and_ignores_later_rows(spark, data_root):
    purchases = spark.read.parquet(f"{data_root}/sf0.01/user_purchase.parquet")
    rows = repeat_purchase_prediction(purchases).collect()
    before = purchases.where("invoice_date < '2021-09-29' AND quantity > 0 AND customer_id IS NOT NULL")
    invoices = dict(before.groupBy("customer_id").agg(F.count_distinct("invoice_number")).collect())
    assert {r.customer_id for r in rows} == set(invoices)
    assert ranking(rows, lambda r: r.probability) > ranking(rows, lambda r: invoices[r.customer_id]) - 0.1
    assert abs(sum(r.probability for r in rows) - sum(r.bought_again for r in rows)) < 0.15 * len(rows)
    known = {r.customer_id: r.probability for r in repeat_purchase_prediction(purchases.where("invoice_date < '2021-09-29'")).collect()}
    assert known == pytest.approx({r.customer_id: r.probability for r in rows}, abs=1e-6)


def test_prediction_without_a_past_to_learn_from(spark):
    def bought(customer, day):
        return ("1", "A", None, 1, day, None, customer, None)

    rows = [bought(1, dt.datetime(2021, 9, 28)), bought(1, dt.datetime(2021, 10, 28, 23)), bought(2, dt.datetime(2021, 9, 28)),
            bought(2, dt.datetime(2021, 10, 29)), bought(3, dt.datetime(2021, 9, 29)), bought(None, dt.datetime(2021, 9, 1))]
    found = repeat_purchase_prediction(spark.createDataFrame(rows, USER_PURCHASE)).collect()
    assert sorted(map(tuple, found)) == [(1, 0.5, True), (2, 0.5, False)]
    assert repeat_purchase_prediction(spark.createDataFrame([], USER_PURCHASE)).count() == 0
