"""Publishing the metric and replacing the purchases table: validate first,
replace only what the run owns, reruns change nothing."""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal

import pytest

from custpulse.plans import flows
from custpulse.plans.warehouse import RejectedLines, create_metric_table, create_namespace, \
    publish_metric, replace_purchase_table
from custpulse.schemas import FILE_LINES, METRIC_COLUMNS, USER_BEHAVIOR_METRIC

HEADER = "invoice_number,stock_code,detail,quantity,invoice_date,unit_price,customer_id,country"


def rows(df):
    return sorted(tuple(r) for r in df.select(*METRIC_COLUMNS).collect())


@pytest.fixture()
def namespace(spark, tmp_path):
    name = "t_" + uuid.uuid4().hex[:10]
    create_namespace(spark, name, str(tmp_path / "wh"))
    return name


def test_publish_replaces_only_the_run_date_and_is_idempotent(spark, namespace, tmp_path, data_root):
    table = f"{namespace}.user_behavior_metric"
    create_metric_table(spark, table)
    old = spark.createDataFrame([
        (1, Decimal("1.000000000"), 0, 1, dt.date(2021, 10, 28)),
        (1, Decimal("1.000000000"), 0, 1, dt.date(2021, 10, 28)),
        (9, Decimal("5.000000000"), 1, 1, dt.date(2021, 10, 29)),
    ], USER_BEHAVIOR_METRIC)
    old.write.insertInto(table)
    purchases = spark.read.parquet(f"{data_root}/sf0.001/user_purchase.parquet")
    reviews = spark.read.parquet(f"{data_root}/sf0.001/movie_review.parquet")
    once = rows(flows.publish_user_behavior_metric(spark, purchases, reviews, namespace, "2021-10-29",
                                                   str(tmp_path / "s1")))
    twice = rows(flows.publish_user_behavior_metric(spark, purchases, reviews, namespace, "2021-10-29",
                                                    str(tmp_path / "s2")))
    assert once == twice
    kept = [r for r in once if r[4] == dt.date(2021, 10, 28)]
    assert len(kept) == 2
    assert (9, Decimal("5.000000000"), 1, 1, dt.date(2021, 10, 29)) not in once


def test_publish_refuses_nulls_and_leaves_table_unchanged(spark, namespace, tmp_path):
    table = f"{namespace}.user_behavior_metric"
    create_metric_table(spark, table)
    spark.createDataFrame([(1, Decimal("1"), 0, 1, dt.date(2021, 10, 29))], USER_BEHAVIOR_METRIC) \
        .write.insertInto(table)
    before = rows(spark.table(table))
    bad = spark.createDataFrame([(2, None, 0, 1, dt.date(2021, 10, 29))],
                                "customer_id bigint, amount_spent decimal(38,9), review_score bigint, "
                                "review_count bigint, insert_date date")
    with pytest.raises(ValueError):
        publish_metric(spark, bad, table, dt.date(2021, 10, 29), str(tmp_path / "stage"))
    assert rows(spark.table(table)) == before


def lines(spark, body):
    return spark.createDataFrame([("f.csv", i + 1, x) for i, x in enumerate([HEADER] + body)], FILE_LINES)


def test_purchase_table_full_refresh_and_fail_mode(spark, namespace, tmp_path):
    table = f"{namespace}.user_purchase"
    good = lines(spark, ["1,A,x,1,2021-01-01 10:00:00,1.000,1,UK", "2,B,y,2,2021-01-02 10:00:00,2.000,2,UK"])
    first = replace_purchase_table(spark, good, table, str(tmp_path / "p1"), str(tmp_path / "q1"))
    assert first.count() == 2
    rerun = replace_purchase_table(spark, good, table, str(tmp_path / "p2"), str(tmp_path / "q2"))
    assert rerun.count() == 2
    bad = lines(spark, ["3,C,z,3,2021-01-03 10:00:00,3.000,3,UK", "4,D,z,x,2021-01-03,3.000,3,UK"])
    with pytest.raises(RejectedLines):
        replace_purchase_table(spark, bad, table, str(tmp_path / "p3"), str(tmp_path / "q3"), on_error="fail")
    assert sorted(r["invoice_number"] for r in spark.table(table).collect()) == ["1", "2"]
    quarantined = spark.read.parquet(str(tmp_path / "q3")).collect()
    assert [(r["line_number"], r["reason"]) for r in quarantined] == [(3, "bad_quantity")]
