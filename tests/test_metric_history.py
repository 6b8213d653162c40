"""Snapshots of past days: amounts computed by hand, and one run against single days."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from custpulse.plans.flows import backfill_metric_snapshots, publish_user_behavior_metric
from custpulse.schemas import MOVIE_REVIEW, USER_BEHAVIOR_METRIC, USER_PURCHASE


def october(day):
    return dt.date(2021, 10, day)


def bought(customer, quantity, price, day, hour=23):
    return ("1", "A", None, quantity, day and dt.datetime(2021, 10, day, hour, 59), price and Decimal(price), customer, None)


PURCHASES = [bought(1, 2, "1.250", 2), bought(1, 2, "1.250", 2), bought(1, -1, "0.500", 4), bought(1, 9, "9.000", None),
             bought(1, 5, "5.000", 7), bought(2, None, "1.000", 1), bought(3, 1, "1.000", 1), bought(None, 1, "1.000", 1)]
REVIEWS = [(1, "so good", 1, october(3)), (1, "bad", 2, october(4)), (1, "good", 3, october(7)), (2, None, 4, october(1)),
           (None, "good", 5, october(1)), (4, "good", 6, october(1))]

# Customer 1 spends 5.00 by the 3rd and 4.50 by the 4th; customer 2's only line has no quantity.
EXPECTED = sorted([(1, Decimal("5"), 1, 1, october(3)), (1, Decimal("4.5"), 1, 2, october(4)), (1, Decimal("4.5"), 1, 2, october(5)),
                   *[(2, Decimal(0), 0, 1, october(d)) for d in range(2, 6)]])


@pytest.fixture
def tables(spark):
    return spark.createDataFrame(PURCHASES, USER_PURCHASE), spark.createDataFrame(REVIEWS, MOVIE_REVIEW)


def warehouse(spark, name):
    """A table with a wrong snapshot inside the range of days and twice the same one outside."""
    spark.sql(f"CREATE DATABASE {name}")
    spark.sql(f"CREATE TABLE {name}.user_behavior_metric (customer_id BIGINT, amount_spent DECIMAL(38,9), review_score BIGINT, "
              "review_count BIGINT, insert_date DATE) USING parquet PARTITIONED BY (insert_date)")
    old = [(9, Decimal(9), 9, 9, october(d)) for d in (1, 1, 2, 5, 6)]
    spark.createDataFrame(old, USER_BEHAVIOR_METRIC).write.insertInto(f"{name}.user_behavior_metric")
    return name


KEPT = [(9, Decimal(9), 9, 9, october(d)) for d in (1, 1, 6)]


def test_history_replaces_only_its_days(spark, tables, tmp_path):
    name = warehouse(spark, "history_once")
    for _ in range(2):
        out = backfill_metric_snapshots(spark, *tables, name, october(2), october(5), str(tmp_path))
        assert sorted(map(tuple, out.collect())) == sorted(EXPECTED + KEPT)
    out = backfill_metric_snapshots(spark, *(t.limit(0) for t in tables), name, october(2), october(5), str(tmp_path))
    assert sorted(map(tuple, out.collect())) == KEPT


def test_single_days_in_any_order_give_the_same(spark, tables, tmp_path):
    name = warehouse(spark, "history_days")
    for day in (4, 2, 5, 3):
        out = backfill_metric_snapshots(spark, *tables, name, october(day), october(day), str(tmp_path))
    assert sorted(map(tuple, out.collect())) == sorted(EXPECTED + KEPT)


def test_the_metric_of_one_day_by_hand(spark, tables, tmp_path):
    out = publish_user_behavior_metric(spark, *tables, "metric_by_hand", "2021-10-29", str(tmp_path))
    assert sorted(map(tuple, out.collect())) == [(1, Decimal("110.5"), 2, 3, october(29)), (2, Decimal(0), 0, 1, october(29))]
