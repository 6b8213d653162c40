"""The project's end-to-end batch flows.

* classify: vendor reviews -> '1'/'0' label -> classified Parquet in staging
* stage purchases: typed table -> JSON lines (or Parquet) in staging
* metric: staged purchases + classified reviews -> behaviour metric
* daily refresh: load purchases, land and classify the review files, compute
  the metric and publish the run date's snapshot

Every step is a DataFrame plan; intermediate results are written once to the
folders passed in and read back, which also cuts lineage between steps.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custpulse.operators.metrics import (
    USER_BEHAVIOR_METRIC_SQL, assert_no_nulls, classify_reviews, user_behavior_metric)
from custpulse.operators.snapshots import metric_history
from custpulse.plans.sinks import (
    land_review_records_raw, read_classified_reviews, write_classified_reviews, write_parquet)
from custpulse.plans.warehouse import (
    create_metric_table, create_namespace, publish_history, publish_metric, published_table_sql, replace_purchase_table)
from custpulse.schemas import PURCHASE_COLUMNS
from custpulse.sources.purchase_text import LOAD_USER_PURCHASE_SQL
from custpulse.sources.review_files import (
    LATEST_DELIVERY_SQL, latest_delivery, parse_review_records, review_records_sql)
from custpulse.sources.staged_json import READ_STAGED_PURCHASES_SQL, parse_staged_lines


def classify_movie_reviews(reviews: DataFrame, staging_path: str) -> DataFrame:
    """Label every review and replace the classified dataset in staging."""
    return write_classified_reviews(classify_reviews(reviews), staging_path)


def read_staged_purchases(spark: SparkSession, staged_lines: DataFrame, stage_path: str,
                          quarantine_path: str) -> DataFrame:
    """Parse staged JSON lines once, quarantine the rejected ones, return the accepted."""
    parse_staged_lines(staged_lines).write.mode("overwrite").parquet(stage_path)
    parsed = spark.read.parquet(stage_path)
    (parsed.where(F.col("reason").isNotNull())
     .select("file_name", "line_number", "line", "reason")
     .write.mode("overwrite").parquet(quarantine_path))
    return parsed.where(F.col("reason").isNull()).select("file_name", "line_number", *PURCHASE_COLUMNS)


def metric_from_staging(spark: SparkSession, staged_lines: DataFrame, classified_path: str,
                        run_date, work_path: str) -> DataFrame:
    """The metric job: staged JSON purchases + the classified folder, checked for NULLs."""
    purchases = read_staged_purchases(spark, staged_lines, f"{work_path}/staged_parsed",
                                      f"{work_path}/staged_quarantine")
    classified = read_classified_reviews(spark, classified_path)
    metric = write_parquet(user_behavior_metric(purchases, classified, run_date, "inner"),
                           f"{work_path}/metric")
    assert_no_nulls(metric)
    return metric


def typed_review_files(files: DataFrame) -> DataFrame:
    """review_csv_to_parquet's rows: latest delivery per file, typed records."""
    return typed_records(parse_review_records(latest_delivery(files).select("file_name", "feed_date", "content")))


def typed_records(records: DataFrame) -> DataFrame:
    """Parsed review records with their ids as numbers."""
    return records.select("file_name", "feed_date", "record_number",
                          F.col("cid").try_cast("int").alias("cid"), "review_str",
                          F.col("review_id").try_cast("bigint").alias("review_id"))


@dataclass
class RefreshPaths:
    """Folders one daily refresh writes to (all below shared storage)."""
    purchase_stage: str
    purchase_quarantine: str
    review_records: str
    raw_reviews: str
    typed_reviews: str
    classified: str
    metric_stage: str


def daily_behavior_refresh(spark: SparkSession, purchase_lines: DataFrame, review_files: DataFrame,
                           namespace: str, run_date, paths: RefreshPaths,
                           namespace_location: str | None = None) -> DataFrame:
    """Load purchases, land and classify reviews delivered by the run date, publish."""
    run_date = dt.date.fromisoformat(run_date) if isinstance(run_date, str) else run_date
    create_namespace(spark, namespace, namespace_location)
    purchases = replace_purchase_table(spark, purchase_lines, f"{namespace}.user_purchase",
                                       paths.purchase_stage, paths.purchase_quarantine)
    cutoff = dt.datetime.combine(run_date + dt.timedelta(days=1), dt.time())
    # Built from text so that no session time zone is involved.
    delivered = review_files.where(
        F.col("delivered_at") < F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz"))
    latest = latest_delivery(delivered).select("file_name", "feed_date", "content")
    records = write_parquet(parse_review_records(latest), paths.review_records)
    land_review_records_raw(records, delivered, paths.raw_reviews)
    typed = write_parquet(typed_records(records), paths.typed_reviews)
    classified = classify_movie_reviews(typed, paths.classified)
    metric = user_behavior_metric(purchases, classified, run_date, "inner")
    table = f"{namespace}.user_behavior_metric"
    create_metric_table(spark, table)
    return publish_metric(spark, metric, table, run_date, paths.metric_stage)


def publish_user_behavior_metric(spark: SparkSession, purchases: DataFrame, reviews: DataFrame,
                                 namespace: str, run_date, stage_path: str,
                                 namespace_location: str | None = None) -> DataFrame:
    """Compute the run date's metric and publish it as that date's snapshot.

    Creates the namespace and the table when absent (keeping existing ones),
    checks the required columns, and replaces only the run date's partition.
    """
    create_namespace(spark, namespace, namespace_location)
    table = f"{namespace}.user_behavior_metric"
    create_metric_table(spark, table)
    metric = user_behavior_metric(purchases, classify_reviews(reviews), run_date, "inner")
    return publish_metric(spark, metric, table, run_date, stage_path)


def backfill_metric_snapshots(spark: SparkSession, purchases: DataFrame, reviews: DataFrame, namespace: str,
                              first_day: dt.date, last_day: dt.date, stage_path: str) -> DataFrame:
    """Compute the metric for every day of a range and replace those days' snapshots."""
    create_namespace(spark, namespace)
    table = f"{namespace}.user_behavior_metric"
    create_metric_table(spark, table)
    classified = classify_reviews(reviews, keep=("cid", "feed_date"))
    return publish_history(spark, metric_history(purchases, classified, first_day, last_day), table, first_day, last_day,
                           stage_path)


# DuckDB statement of the metric job fed by staging: the flagship statement
# with the purchases replaced by the accepted staged rows.
USER_BEHAVIOR_METRIC_FROM_STAGING_SQL = USER_BEHAVIOR_METRIC_SQL.replace(
    "WITH p AS", f"WITH user_purchase AS ({READ_STAGED_PURCHASES_SQL}),\np AS", 1)


# DuckDB statement of the table after the daily refresh for 2021-10-29: the
# typed load's accepted rows as purchases, the records of files delivered
# before the next day (latest delivery each) as reviews.
_DELIVERED_REVIEWS_SQL = review_records_sql(LATEST_DELIVERY_SQL.replace(
    "FROM review_csv_files", "FROM review_csv_files WHERE delivered_at < TIMESTAMP '2021-10-30 00:00:00'"))

DAILY_BEHAVIOR_REFRESH_SQL = published_table_sql(USER_BEHAVIOR_METRIC_SQL.replace(
    "WITH p AS",
    f"""WITH user_purchase AS ({LOAD_USER_PURCHASE_SQL}),
movie_review AS (SELECT CASE WHEN regexp_full_match(cid_text, '\\s*[+-]?[0-9]+\\s*')
                             THEN TRY_CAST(cid_text AS INTEGER) END AS cid, review_str
                 FROM ({_DELIVERED_REVIEWS_SQL})),
p AS""", 1), "2021-10-29")
