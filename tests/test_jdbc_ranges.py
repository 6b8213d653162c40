"""The JDBC range predicates cover every row exactly once.

No database is started: the predicates are applied as Spark SQL filters to a
table with NULL and out-of-bounds split values."""

from __future__ import annotations

import pytest

from custpulse.sources.jdbc import range_predicates


@pytest.mark.parametrize("lower,upper,parts", [(0, 100, 4), (10, 11, 8), (0, 0, 3), (-50, 50, 7), (5, 5, 1)])
def test_each_row_in_exactly_one_range(spark, lower, upper, parts):
    values = [None, None] + list(range(-80, 140, 3)) + [lower, upper, upper + 1, lower - 1]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "row_id int, customer_id int")
    df.createOrReplaceTempView("split_check")
    hits = {}
    for pred in range_predicates("customer_id", lower, upper, parts):
        sql = f"SELECT row_id FROM split_check WHERE {pred.replace(chr(34), '`')}"
        for r in spark.sql(sql).collect():
            hits[r[0]] = hits.get(r[0], 0) + 1
    assert hits == {i: 1 for i in range(len(values))}
