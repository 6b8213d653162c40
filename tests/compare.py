"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import csv
import datetime as dt
import decimal
import io
import math
from collections import Counter

import duckdb

TABLES = ["user_purchase", "movie_review", "user_behavior_metric", "purchase_file_lines",
          "purchase_staged_json", "review_csv_files"]


def canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return f"{v:.9g}"
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v != 0 else "0"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def canon_rows(rows):
    return Counter(tuple(canon(x) for x in r) for r in rows)


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def assert_same(spark_df, tables_dir: str, sql: str):
    cols, expected = duckdb_rows(tables_dir, sql)
    got = spark_df.select(*cols).collect() if set(cols) == set(spark_df.columns) else None
    assert got is not None, f"columns differ: {spark_df.columns} vs {cols}"
    a, b = canon_rows(got), canon_rows(expected)
    if a != b:
        missing = list((b - a).items())[:5]
        extra = list((a - b).items())[:5]
        raise AssertionError(f"rows differ ({sum(a.values())} vs {sum(b.values())}); "
                             f"missing {missing}; extra {extra}")


def split_csv_records(text):
    """All records of a CSV text by Python's csv module, header first."""
    csv.field_size_limit(2 ** 31 - 1)
    return [row for row in csv.reader(io.StringIO(text, newline="")) if row]
