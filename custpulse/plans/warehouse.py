"""Catalog tables: the typed purchases table and the warehouse metric table.

Both writes validate first and replace second.  The purchases table is a
full refresh (drop, recreate, load) performed only after every line has been
checked; the metric table keeps one partition per ``insert_date`` and a run
overwrites only its own date, so reruns never duplicate rows and other days
are untouched.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custpulse.operators.metrics import assert_no_nulls
from custpulse.schemas import METRIC_COLUMNS, METRIC_DDL, PURCHASE_COLUMNS, PURCHASE_DDL
from custpulse.sources.purchase_text import accepted_rows, parse_purchase_lines, rejected_rows


def _quote(identifier: str) -> str:
    return ".".join(f"`{p}`" for p in identifier.split("."))


def create_namespace(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create the warehouse namespace unless it exists (an existing one is kept)."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(name)}{loc}")


def create_metric_table(spark: SparkSession, table: str) -> None:
    """Create the metric table unless it exists, partitioned by insert_date."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_quote(table)} ({METRIC_DDL}) "
              "USING parquet PARTITIONED BY (insert_date)")


def publish_metric(spark: SparkSession, metric: DataFrame, table: str, run_date,
                   stage_path: str) -> DataFrame:
    """Replace the run date's snapshot in ``table`` with ``metric``.

    The metric is computed once into ``stage_path``; its required columns are
    checked there; only then does a static ``INSERT OVERWRITE ... PARTITION``
    replace that one date.  A failed check leaves the table unchanged.
    """
    run_date = dt.date.fromisoformat(run_date) if isinstance(run_date, str) else run_date
    metric.select(*METRIC_COLUMNS).write.mode("overwrite").parquet(stage_path)
    staged = spark.read.parquet(stage_path)
    assert_no_nulls(staged)
    if staged.where(F.col("insert_date") != F.lit(run_date)).limit(1).count():
        raise ValueError("metric rows must all carry the run date")
    spark.sql(f"INSERT OVERWRITE TABLE {_quote(table)} PARTITION (insert_date = DATE'{run_date}') "
              "SELECT customer_id, amount_spent, review_score, review_count FROM {staged}", staged=staged)
    return spark.table(table).select(*METRIC_COLUMNS)


def publish_history(spark: SparkSession, snapshots: DataFrame, table: str, first_day: dt.date, last_day: dt.date,
                    stage_path: str) -> DataFrame:
    """Replace all snapshots of a range of days in ``table``; other days stay.

    Computed and checked in ``stage_path`` first, as in ``publish_metric``.  One write then
    replaces every day that has snapshots, and days of the range without any are emptied.
    """
    snapshots.select(*METRIC_COLUMNS).write.mode("overwrite").parquet(stage_path)
    staged = spark.read.parquet(stage_path)
    assert_no_nulls(staged)
    in_range = F.col("insert_date").between(first_day, last_day)
    if not staged.where(~in_range).isEmpty():
        raise ValueError("snapshots must lie within the range of days")
    days = spark.table(table).where(in_range).select("insert_date").distinct()
    for (day,) in days.join(staged, "insert_date", "left_anti").collect():
        spark.sql(f"INSERT OVERWRITE TABLE {_quote(table)} PARTITION (insert_date = DATE'{day}') "
                  "SELECT customer_id, amount_spent, review_score, review_count FROM {staged} WHERE false", staged=staged)
    mode = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        spark.sql(f"INSERT OVERWRITE TABLE {_quote(table)} PARTITION (insert_date) "
                  "SELECT /*+ REBALANCE(insert_date) */ * FROM {staged}", staged=staged)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
    return spark.table(table).select(*METRIC_COLUMNS)


def stage_purchase_lines(spark: SparkSession, lines: DataFrame, stage_path: str,
                         dialect: str = "text") -> DataFrame:
    """Parse every line once into ``stage_path`` and return the staged result.

    Staging also keeps the accept/reject filters from being pushed into the
    parsing projection, where they would evaluate the parsing rules again.
    """
    parse_purchase_lines(lines, dialect).write.mode("overwrite").parquet(stage_path)
    return spark.read.parquet(stage_path)


class RejectedLines(ValueError):
    """Raised in fail mode when the load finds a line it must refuse."""


def replace_purchase_table(spark: SparkSession, lines: DataFrame, table: str, stage_path: str,
                           quarantine_path: str, on_error: str = "quarantine",
                           dialect: str = "text") -> DataFrame:
    """Full refresh of the typed purchases table from delivered file lines.

    1. Parse every line once into ``stage_path`` (typed values or a reason).
    2. Write the rejected lines with their reasons to ``quarantine_path``.
    3. In ``fail`` mode stop here if anything was rejected: the existing table
       is untouched.
    4. Load the accepted rows into a new table, give it the old one's name and drop
       the old one last.  A load that fails leaves the old table in place.
    """
    if on_error not in ("quarantine", "fail"):
        raise ValueError("on_error must be 'quarantine' or 'fail'")
    parsed = stage_purchase_lines(spark, lines, stage_path, dialect)
    rejected = rejected_rows(parsed)
    rejected.write.mode("overwrite").parquet(quarantine_path)
    if on_error == "fail":
        first = spark.read.parquet(quarantine_path).orderBy("file_name", "line_number").first()
        if first is not None:
            raise RejectedLines(f"{first['file_name']}:{first['line_number']}: {first['reason']}")
    fresh = f"{table}_{uuid.uuid4().hex}"
    spark.sql(f"CREATE TABLE {_quote(fresh)} (file_name STRING, line_number BIGINT, {PURCHASE_DDL}) "
              "USING parquet")
    accepted_rows(parsed).select("file_name", "line_number", *PURCHASE_COLUMNS).write.insertInto(fresh)
    old = f"{fresh}_old" if spark.catalog.tableExists(table) else None
    if old:
        spark.sql(f"ALTER TABLE {_quote(table)} RENAME TO {_quote(old)}")
    spark.sql(f"ALTER TABLE {_quote(fresh)} RENAME TO {_quote(table)}")
    if old:
        spark.sql(f"DROP TABLE {_quote(old)}")
    return spark.table(table)


def published_table_sql(metric_sql: str, run_date: str) -> str:
    """DuckDB statement of the table after publishing: other days as they were,
    the run date replaced by the metric."""
    return f"""
SELECT customer_id, amount_spent, review_score, review_count, insert_date
FROM user_behavior_metric WHERE insert_date <> DATE '{run_date}'
UNION ALL
SELECT * FROM ({metric_sql})
"""
