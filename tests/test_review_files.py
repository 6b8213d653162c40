"""Vendor review CSV files: record splitting, typing, raw landing round trip."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from custpulse.functions.text import positive_label
from custpulse.plans.flows import typed_review_files
from custpulse.plans.sinks import land_review_records_raw
from custpulse.sources.review_files import (
    latest_delivery, parse_review_records, review_file_arrival_report)

SCHEMA = "file_name string, feed_date date, delivered_at timestamp_ntz, content string"

# A made-up vendor review file in the CSV dialect (quotes, a quoted line break, an empty review).
GOLDEN = ('cid,review_str\n1,"he said ""wow"", good film"\n1,"line one\ngood two"\n1,dull\n3,\n')


def files_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_golden_file_reads_four_labelled_rows(spark):
    files = files_df(spark, [("a.csv", dt.date(2021, 10, 1), dt.datetime(2021, 10, 1, 9), GOLDEN)])
    typed = typed_review_files(files).orderBy("record_number")
    rows = typed.select("cid", "review_str", positive_label(F.col("review_str")).alias("p")).collect()
    assert [(r["cid"], r["p"]) for r in rows] == [(1, "1"), (1, "1"), (1, "0"), (3, "0")]
    assert rows[0]["review_str"] == 'he said "wow", good film'
    assert rows[1]["review_str"] == "line one\ngood two"
    assert rows[3]["review_str"] is None


def test_crlf_quotes_missing_terminator_and_review_id(spark):
    content = ('cid,review_str,review_id\r\n,"a\r\nb",7\r\n5,"",8\r\n6,  spaced  ,x\r\n7,last,9')
    files = files_df(spark, [("b.csv", dt.date(2021, 10, 2), dt.datetime(2021, 10, 2, 9), content)])
    rows = typed_review_files(files).orderBy("record_number").collect()
    assert [r["record_number"] for r in rows] == [1, 2, 3, 4]
    assert rows[0]["cid"] is None and rows[0]["review_str"] == "a\r\nb" and rows[0]["review_id"] == 7
    assert rows[1]["review_str"] is None and rows[1]["review_id"] == 8
    assert rows[2]["review_str"] == "  spaced  " and rows[2]["review_id"] is None
    assert rows[3]["review_str"] == "last"


def test_latest_delivery_is_landed_once_and_round_trips(spark, tmp_path):
    v1 = 'cid,review_str\n1,"old"\n'
    v2 = 'cid,review_str\n1," new, text "\r\n2,"two\r\nlines"\n'
    files = files_df(spark, [
        ("x.csv", dt.date(2021, 10, 1), dt.datetime(2021, 10, 1, 9), v1),
        ("x.csv", dt.date(2021, 10, 1), dt.datetime(2021, 10, 5, 9), v2),
        ("dir/y.csv", dt.date(2021, 10, 2), dt.datetime(2021, 10, 2, 9), 'cid,review_str\n3,plain\n'),
    ])
    records = parse_review_records(latest_delivery(files).select("file_name", "content"))
    expected = sorted(tuple(r) for r in records.select("file_name", "record_number", "cid", "review_str").collect())
    out = str(tmp_path / "raw")
    landed = land_review_records_raw(records, records, out)
    assert sorted(tuple(r) for r in landed.collect()) == expected
    # Landing again (a redelivery) overwrites the same folders instead of adding rows.
    again = land_review_records_raw(records, records, out)
    assert again.count() == len(expected) == 3


def test_arrival_report(spark):
    files = files_df(spark, [
        ("x.csv", dt.date(2021, 10, 1), dt.datetime(2021, 10, 4, 0, 0), GOLDEN),
        ("x.csv", dt.date(2021, 10, 1), dt.datetime(2021, 10, 6, 12, 0), GOLDEN),
        ("y.csv", dt.date(2021, 10, 1), dt.datetime(2021, 10, 1, 6, 30), "cid,review_str\n1,a"),
    ])
    rep = {r["file_name"]: r for r in review_file_arrival_report(files).collect()}
    assert rep["x.csv"]["deliveries"] == 2 and rep["x.csv"]["late"] is True
    assert rep["x.csv"]["lag_hours"] == 72.0 and rep["x.csv"]["records"] == 4
    assert rep["y.csv"]["late"] is False and rep["y.csv"]["lag_hours"] == 6.5 and rep["y.csv"]["records"] == 1


def test_review_csv_files_on_storage(spark, tmp_path):
    # Made-up vendor file in the CSV dialect.
    path = tmp_path / "movie_review.csv"
    path.write_text(GOLDEN.replace("cid,review_str", "review_str,cid").replace(
        '1,"he said ""wow"", good film"', '"he said ""wow"", good film",1').replace(
        '1,"line one\ngood two"', '"line one\ngood two",1').replace("1,dull", "dull,1").replace("3,\n", ",3\n"),
        encoding="utf-8")
    from custpulse.sources.review_files import read_review_csv
    rows = read_review_csv(spark, str(path)).collect()
    got = sorted((r["cid"], r["review_str"]) for r in rows if r["review_str"] is not None)
    assert got == [(1, "dull"), (1, 'he said "wow", good film'), (1, "line one\ngood two")]
    assert len(rows) == 4 and {r["cid"] for r in rows} == {1, 3}
