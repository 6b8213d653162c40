"""Stream results over whole tables equal the batch jobs or a plain-Python computation."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

import pytest

from custpulse import jobs
from tests.compare import split_csv_records

WS = " \t\n\x0b\f\r"


def label(text):
    if text is None or (text and all(c in WS for c in text)):
        return "0"
    return "1" if "good" in re.split("[ \t\n\x0b\f\r]", text.lower()) else "0"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def first_deliveries(spark, tables):
    first = {}
    for r in spark.read.parquet(f"{tables}/review_csv_files.parquet").collect():
        cur = first.get(r["file_name"])
        if cur is None or (r["delivered_at"], r["content"]) < (cur["delivered_at"], cur["content"]):
            first[r["file_name"]] = r
    return first


def test_purchase_file_stream_equals_batch_load(spark, tables):
    batch = jobs.load_user_purchase(spark, tables)
    cols = batch.columns
    streamed = jobs.streaming_purchase_file_load(spark, tables).select(*cols)
    assert Counter(tuple(r) for r in streamed.collect()) == Counter(tuple(r) for r in batch.collect())


def test_review_ingest_and_daily_counts(spark, tables):
    first = first_deliveries(spark, tables)
    want_rows, per_day = {}, {}
    for name, r in first.items():
        recs = split_csv_records(r["content"])
        header = recs[0]
        ci, ti = header.index("cid"), header.index("review_str")
        body = recs[1:]
        for i, rec in enumerate(body, start=1):
            cid = rec[ci] if ci < len(rec) and rec[ci] != "" else None
            text = rec[ti] if ti < len(rec) and rec[ti] != "" else None
            want_rows[(name, i)] = (r["feed_date"], int(cid) if cid is not None else None, label(text))
        late = r["delivered_at"] >= dt.datetime.combine(r["feed_date"], dt.time()) + dt.timedelta(days=3)
        d = per_day.setdefault(r["feed_date"], [0, 0, 0, 0])
        if late:
            d[3] += 1
        else:
            d[0] += 1
            d[1] += len(body)
            d[2] += sum(1 for rec in body if label(rec[ti] if ti < len(rec) and rec[ti] != "" else None) == "1")
    got = {(r["file_name"], r["record_number"]): (r["feed_date"], r["cid"], r["positive_review"])
           for r in jobs.daily_review_ingest(spark, tables).collect()}
    assert got == want_rows
    counts = {r["feed_date"]: [r["files"], r["reviews"], r["positive_reviews"], r["late_files"]]
              for r in jobs.streaming_review_daily_label_counts(spark, tables).collect()}
    assert counts == per_day


def test_arrival_report(spark, tables):
    rows = spark.read.parquet(f"{tables}/review_csv_files.parquet").collect()
    first = first_deliveries(spark, tables)
    got = {r["file_name"]: r for r in jobs.review_file_arrival_report(spark, tables).collect()}
    assert set(got) == set(first)
    for name, r in got.items():
        mine = [x for x in rows if x["file_name"] == name]
        assert r["deliveries"] == len(mine)
        assert r["first_delivered_at"] == min(x["delivered_at"] for x in mine)
        assert r["last_delivered_at"] == max(x["delivered_at"] for x in mine)
        midnight = dt.datetime.combine(r["feed_date"], dt.time())
        assert abs(r["lag_hours"] - (r["first_delivered_at"] - midnight).total_seconds() / 3600) < 1e-9
        assert r["late"] == (r["first_delivered_at"] >= midnight + dt.timedelta(days=3))
        assert r["records"] == len(split_csv_records(first[name]["content"])) - 1
