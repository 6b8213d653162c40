"""Redelivered review files in the raw zone, and exact prices from staged JSON."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from custpulse import jobs
from custpulse.schemas import FILE_LINES, REVIEW_FILES
from custpulse.sources.staged_json import parse_staged_lines


def test_a_redelivery_without_records_empties_its_file(spark, tmp_path):
    # Made-up deliveries: b.csv comes again with a header only, and c.csv is no longer delivered.
    def deliver(day, **contents):
        rows = [(f"{name}.csv", dt.date(2021, 10, 1), dt.datetime(2021, 10, day), text) for name, text in contents.items()]
        spark.createDataFrame(rows, REVIEW_FILES).write.mode("overwrite").parquet(f"{tmp_path}/review_csv_files.parquet")
        return sorted(map(tuple, jobs.land_review_files_raw(spark, str(tmp_path)).collect()))

    full = "cid,review_str\n1,good\n"
    assert deliver(2, a=full, b=full, c=full) == [(f"{name}.csv", 1, "1", "good") for name in "abc"]
    assert deliver(3, a=full, b="cid,review_str\n") == [("a.csv", 1, "1", "good")]
    assert deliver(4, b="") == []


def test_prices_keep_all_their_digits(spark):
    texts = ["1.00049999999999999999", '"1.00049999999999999999"', "1.0005", "-1.0005", "1e2", "0.1", "7", "null", "true", "[1]"]
    lines = [("f", i, f'{{"unit_price": {text}}}') for i, text in enumerate(texts)]
    rows = parse_staged_lines(spark.createDataFrame(lines, FILE_LINES)).orderBy("line_number").collect()
    prices = ["1.000", "1.000", "1.001", "-1.001", "100", "0.1", "7"]
    assert [r.unit_price for r in rows] == [*map(Decimal, prices), None, None, None]
    assert [r.reason for r in rows] == [None] * 8 + ["bad_unit_price"] * 2
