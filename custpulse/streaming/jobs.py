"""Structured Streaming versions of the incremental jobs.

Every stream keeps its progress in a checkpoint folder (source offsets and,
where used, operator state), so a stopped or crashed job resumes where it left
off.  Sinks are idempotent per micro-batch (see ``batches``), so a replayed
batch never duplicates output.  "Each file once" is enforced with a registry
of taken file names written by the same micro-batch as its data; a batch only
consults registry entries of earlier batches, so its own replay is unaffected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from custpulse.functions.purchase import MONEY, line_amount
from custpulse.functions.text import positive_label
from custpulse.operators.customers import session_points, sessions_from_points
from custpulse.schemas import REJECTED_LINE, TYPED_PURCHASE_LINE
from custpulse.sources.purchase_text import accepted_rows, parse_purchase_lines, rejected_rows
from custpulse.operators.metrics import POSITIVE_LABEL_SQL
from custpulse.sources.review_files import (
    FIRST_DELIVERY_SQL, first_delivery, parse_review_records, review_file_stream, review_records_sql)
from custpulse.streaming.batches import merge_batches, numbered_folders, read_batches, run_available, write_batch

_FILE_REGISTRY = T.StructType([T.StructField("file_name", T.StringType())])


def _new_files(batch: DataFrame, registry: str, batch_id: int) -> DataFrame:
    seen = read_batches(batch.sparkSession, registry, _FILE_REGISTRY, before=batch_id).select("file_name")
    return batch.join(seen, "file_name", "left_anti")


def _register(batch: DataFrame, registry: str, batch_id: int) -> None:
    write_batch(batch.select("file_name").distinct(), registry, batch_id)


# Spark looks at new files in one task each, and every task's report to the driver is ten times a file's entry.
LISTING_TASKS = 64
_LISTING_TASKS_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def _run(stream: DataFrame, handle, checkpoint: str, outputs: dict) -> None:
    """Handle everything available, then merge the outputs (path -> schema) if they have many batches."""
    spark = stream.sparkSession
    before = spark.conf.get(_LISTING_TASKS_CONF)
    spark.conf.set(_LISTING_TASKS_CONF, str(min(int(before), LISTING_TASKS)))
    try:
        run_available(stream.writeStream.foreachBatch(handle), checkpoint)
        for path, schema in outputs.items():
            merge_batches(spark, path, schema)
    finally:
        spark.conf.set(_LISTING_TASKS_CONF, before)


# --- purchase files ---------------------------------------------------------

def load_purchase_file_stream(lines: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Parse and validate each newly landed purchase file once; append accepted
    lines to ``out/table`` and rejected ones to ``out/quarantine``."""
    table, quarantine, registry = f"{out}/table", f"{out}/quarantine", f"{out}/files"

    def handle(batch: DataFrame, batch_id: int) -> None:
        # A file delivered twice within the batch counts once.
        fresh = _new_files(batch, registry, batch_id).dropDuplicates(["file_name", "line_number"])
        parsed = parse_purchase_lines(fresh, "text").persist()
        write_batch(accepted_rows(parsed), table, batch_id)
        write_batch(rejected_rows(parsed), quarantine, batch_id)
        _register(fresh, registry, batch_id)
        parsed.unpersist()

    _run(lines, handle, checkpoint, {table: TYPED_PURCHASE_LINE, quarantine: REJECTED_LINE, registry: _FILE_REGISTRY})
    return read_purchase_table(lines.sparkSession, out)


def read_purchase_table(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/table", TYPED_PURCHASE_LINE)


def read_purchase_quarantine(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/quarantine", REJECTED_LINE)


# --- review files -----------------------------------------------------------

_CLASSIFIED_RECORD = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("feed_date", T.DateType()),
    T.StructField("record_number", T.LongType()), T.StructField("cid", T.IntegerType()),
    T.StructField("positive_review", T.StringType()),
])


def ingest_review_file_stream(files: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Classify the records of each newly delivered review file, once per file name.

    A redelivery of a file already taken adds nothing; within one micro-batch
    the earliest delivery of a file is used.  Output goes to its own folder.
    """
    records, registry = f"{out}/records", f"{out}/files"

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = first_delivery(_new_files(batch, registry, batch_id))
        parsed = parse_review_records(fresh.select("file_name", "feed_date", "content"))
        labelled = parsed.select("file_name", "feed_date", "record_number",
                                 F.col("cid").try_cast("int").alias("cid"),
                                 positive_label(F.col("review_str")).alias("positive_review"))
        write_batch(labelled, records, batch_id)
        _register(fresh, registry, batch_id)

    _run(files, handle, checkpoint, {records: _CLASSIFIED_RECORD, registry: _FILE_REGISTRY})
    return read_batches(files.sparkSession, records, _CLASSIFIED_RECORD)


_LANDED_REVIEW = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("arrived_at", T.TimestampNTZType()),
    T.StructField("record_number", T.LongType()), T.StructField("cid", T.IntegerType()),
    T.StructField("positive_review", T.StringType()),
])


def follow_review_folder(spark: SparkSession, landing_dir: str, out: str, checkpoint: str) -> DataFrame:
    """Classify the reviews of every vendor file that lands in a folder, once per path.

    A file that replaces one taken earlier adds nothing, and late files are taken like
    others.  ``file_name`` is the path below the landing folder; ``arrived_at`` is the time
    at which the file was written, in UTC and whole seconds.
    """
    records, registry = f"{out}/records", f"{out}/files"
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(landing_dir).toUri().getPath()
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Spark gives paths as URLs, in which a plus stands for itself.
        path = F.url_decode(F.replace(F.col("file_name"), F.lit("+"), F.lit("%2B")))
        below = F.regexp_replace(path, "^[^/:]+:(//[^/]*)?(?=/)", "").substr(F.lit(len(root) + 2), F.length(path))
        fresh = _new_files(batch.withColumn("file_name", below), registry, batch_id)
        seconds = F.timestamp_diff("SECOND", epoch, F.col("delivered_at"))
        parsed = parse_review_records(fresh.select(
            "file_name", F.timestamp_add("SECOND", seconds, epoch).alias("arrived_at"), "content"))
        write_batch(parsed.select("file_name", "arrived_at", "record_number", F.col("cid").try_cast("int").alias("cid"),
                                  positive_label(F.col("review_str")).alias("positive_review")), records, batch_id)
        _register(fresh, registry, batch_id)

    _run(review_file_stream(spark, landing_dir), handle, checkpoint, {records: _LANDED_REVIEW, registry: _FILE_REGISTRY})
    return read_batches(spark, records, _LANDED_REVIEW)


_FILE_FACTS = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("feed_date", T.DateType()),
    T.StructField("late", T.BooleanType()), T.StructField("reviews", T.LongType()),
    T.StructField("positive_reviews", T.LongType()),
])


def review_label_count_stream(files: DataFrame, out: str, checkpoint: str,
                              late_after_days: int = 3) -> DataFrame:
    """Per feed day: on-time files, their reviews and positive reviews, late files.

    Each micro-batch records one fact row per newly seen file (first delivery);
    the daily counts are a small aggregate over those facts.
    """
    facts, registry = f"{out}/file_facts", f"{out}/files"

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = first_delivery(_new_files(batch, registry, batch_id))
        midnight = F.to_timestamp_ntz(F.col("feed_date").cast("string"))
        late = F.col("delivered_at") >= F.timestamp_add("DAY", F.lit(late_after_days), midnight)
        per_file = fresh.select("file_name", "feed_date", "content", late.alias("late"))
        recs = parse_review_records(per_file.select("file_name", "content"))
        counts = (recs.groupBy("file_name")
                  .agg(F.count(F.lit(1)).alias("reviews"),
                       F.count_if(positive_label(F.col("review_str")) == "1").alias("positive_reviews")))
        out_df = (per_file.drop("content").join(counts, "file_name", "left")
                  .select("file_name", "feed_date", "late",
                          F.coalesce("reviews", F.lit(0)).cast("bigint").alias("reviews"),
                          F.coalesce("positive_reviews", F.lit(0)).cast("bigint").alias("positive_reviews")))
        write_batch(out_df, facts, batch_id)
        _register(fresh, registry, batch_id)

    _run(files, handle, checkpoint, {facts: _FILE_FACTS, registry: _FILE_REGISTRY})
    return read_label_counts(files.sparkSession, out)


def read_label_counts(spark: SparkSession, out: str) -> DataFrame:
    f = read_batches(spark, f"{out}/file_facts", _FILE_FACTS)
    on_time = ~F.col("late")
    return (f.groupBy("feed_date")
            .agg(F.count_if(on_time).alias("files"),
                 F.coalesce(F.sum(F.when(on_time, F.col("reviews"))), F.lit(0)).cast("bigint").alias("reviews"),
                 F.coalesce(F.sum(F.when(on_time, F.col("positive_reviews"))), F.lit(0))
                 .cast("bigint").alias("positive_reviews"),
                 F.count_if(F.col("late")).alias("late_files")))


# --- review rows ------------------------------------------------------------

_REVIEW_ROW = T.StructType([
    T.StructField("cid", T.IntegerType()), T.StructField("review_str", T.StringType()),
    T.StructField("review_id", T.LongType()), T.StructField("feed_date", T.DateType()),
])


def _first_appearances(reviews: DataFrame) -> DataFrame:
    row = F.struct("cid", "review_str", "review_id", "feed_date")
    return (reviews.groupBy("review_id")
            .agg(F.min_by(row, F.struct("feed_date", "review_str", "cid")).alias("_r"))
            .select("_r.*"))


def dedupe_review_stream(reviews: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Keep each review id's first appearance (earliest feed day, then smallest
    text, then cid; NULLs first), whatever order rows arrive in.

    Each micro-batch writes its best row per review id, and reading picks the
    best of those, so the stream holds no texts in its state.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(_first_appearances(batch.where(F.col("review_id").isNotNull())), f"{out}/firsts", batch_id)

    _run(reviews, handle, checkpoint, {f"{out}/firsts": _REVIEW_ROW})
    return read_deduped_reviews(reviews.sparkSession, out)


def read_deduped_reviews(spark: SparkSession, out: str) -> DataFrame:
    return _first_appearances(read_batches(spark, f"{out}/firsts", _REVIEW_ROW))


_TALLY = T.StructType([
    T.StructField("customer_id", T.LongType()), T.StructField("review_score", T.LongType()),
    T.StructField("review_count", T.LongType()),
])


TALLY_BUCKETS = 64


def _bucket(col):
    return F.pmod(F.xxhash64(col), F.lit(TALLY_BUCKETS)).cast("int")


def _latest_versions(spark: SparkSession, table: str, before: int | None = None) -> dict[int, int]:
    """bucket -> newest batch id (below ``before``) that wrote a version of it."""
    versions = {}
    for bucket in numbered_folders(spark, table, "bucket"):
        ids = [i for i in numbered_folders(spark, f"{table}/bucket={bucket}", "batch_id") if before is None or i < before]
        if ids:
            versions[bucket] = ids[-1]
    return versions


def _read_versions(spark: SparkSession, table: str, versions: dict[int, int]) -> DataFrame:
    if not versions:
        return spark.createDataFrame([], _TALLY)
    paths = [f"{table}/bucket={b}/batch_id={i}" for b, i in sorted(versions.items())]
    return spark.read.schema(_TALLY).parquet(*paths)


def review_tally_upsert_stream(reviews: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Merge each micro-batch's per-customer review tallies into a keyed table.

    The table is split into hash buckets of customer_id, each kept as versions
    named by batch id.  Batch n adds its tallies to the latest version (before
    n) of every bucket it touches, inserting new customers, and writes version
    n of those buckets only; untouched buckets are not rewritten.  A replayed
    batch rewrites its own versions from the same inputs, so no batch is ever
    counted twice.
    """
    table = f"{out}/table"
    spark = reviews.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        tallies = (batch.where(F.col("cid").isNotNull())
                   .groupBy(F.col("cid").cast("bigint").alias("customer_id"))
                   .agg(F.count_if(positive_label(F.col("review_str")) == "1").alias("s"),
                        F.count(F.lit(1)).alias("c"))
                   .withColumn("bucket", _bucket(F.col("customer_id")))
                   .persist())
        # At most TALLY_BUCKETS small integers reach the driver.
        touched = [r[0] for r in tallies.select("bucket").distinct().collect()]
        previous = {b: i for b, i in _latest_versions(spark, table, before=batch_id).items() if b in touched}
        current = _read_versions(spark, table, previous).withColumn("bucket", _bucket(F.col("customer_id")))
        merged = (current.join(tallies, ["customer_id", "bucket"], "full")
                  .select("customer_id",
                          (F.coalesce("review_score", F.lit(0)) + F.coalesce("s", F.lit(0)))
                          .cast("bigint").alias("review_score"),
                          (F.coalesce("review_count", F.lit(0)) + F.coalesce("c", F.lit(0)))
                          .cast("bigint").alias("review_count"),
                          "bucket", F.lit(batch_id).alias("batch_id")))
        (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("bucket", "batch_id").parquet(table))
        tallies.unpersist()

    _run(reviews, handle, checkpoint, {})
    return read_tally_table(spark, out)


def read_tally_table(spark: SparkSession, out: str) -> DataFrame:
    """The current table: the newest version of every bucket."""
    return _read_versions(spark, f"{out}/table", _latest_versions(spark, f"{out}/table"))


# --- purchase rows ----------------------------------------------------------

_HOUR_PARTIAL = T.StructType([
    T.StructField("window_start", T.TimestampNTZType()), T.StructField("invoice_number", T.StringType()),
    T.StructField("amount", T.DecimalType(38, 3)), T.StructField("lines", T.LongType()),
])


def hourly_revenue_stream(purchases: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Net revenue, lines and invoices per clock hour as purchase rows stream in.

    Each micro-batch reduces its rows to (hour, invoice) partial sums and
    appends them; the hourly figures are the sum of partials, so rows arriving
    months late still land in their own hour.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        timed = batch.where(F.col("invoice_date").isNotNull())
        part = (timed.groupBy(F.window("invoice_date", "1 hour").start.alias("window_start"),
                              "invoice_number")
                .agg(F.sum(line_amount()).cast(MONEY).alias("amount"),
                     F.count(F.lit(1)).alias("lines")))
        write_batch(part, f"{out}/partials", batch_id)

    _run(purchases, handle, checkpoint, {f"{out}/partials": _HOUR_PARTIAL})
    return read_hourly_revenue(purchases.sparkSession, out)


def read_hourly_revenue(spark: SparkSession, out: str) -> DataFrame:
    p = read_batches(spark, f"{out}/partials", _HOUR_PARTIAL)
    return (p.groupBy("window_start")
            .agg(F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("revenue"),
                 F.sum("lines").cast("bigint").alias("lines"),
                 F.count_distinct("invoice_number").alias("invoices")))


_SESSION_POINT = T.StructType([
    T.StructField("customer_id", T.LongType()), T.StructField("invoice_date", T.TimestampNTZType()),
    T.StructField("invoice_number", T.StringType()), T.StructField("amount", T.DecimalType(38, 3)),
    T.StructField("lines", T.LongType()),
])

def customer_session_stream(purchases: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Shopping sessions (gaps over 30 minutes split them) from the purchase stream.

    Micro-batches append (customer, time, invoice) partial sums; sessions are
    formed over everything received, so late rows merge into or split the
    sessions they belong to.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(session_points(batch), f"{out}/points", batch_id)

    _run(purchases, handle, checkpoint, {f"{out}/points": _SESSION_POINT})
    return read_customer_sessions(purchases.sparkSession, out)


def read_customer_sessions(spark: SparkSession, out: str) -> DataFrame:
    pts = read_batches(spark, f"{out}/points", _SESSION_POINT)
    return sessions_from_points(pts)



# DuckDB statements stating the final results of the purchase streams.
HOURLY_REVENUE_SQL = """
SELECT date_trunc('hour', invoice_date) AS window_start,
       CAST(COALESCE(SUM(quantity * unit_price), 0) AS DECIMAL(38,3)) AS revenue,
       COUNT(*) AS lines, COUNT(DISTINCT invoice_number) AS invoices
FROM user_purchase WHERE invoice_date IS NOT NULL GROUP BY 1
"""

CUSTOMER_SESSIONS_SQL = """
WITH p AS (SELECT CAST(customer_id AS BIGINT) AS customer_id, invoice_date, invoice_number,
                  quantity * unit_price AS amt
           FROM user_purchase WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL),
s AS (SELECT *, CASE WHEN lag(invoice_date) OVER w IS NULL
                       OR invoice_date - lag(invoice_date) OVER w > INTERVAL 30 MINUTE
                     THEN 1 ELSE 0 END AS st
      FROM p WINDOW w AS (PARTITION BY customer_id ORDER BY invoice_date)),
r AS (SELECT *, SUM(st) OVER (PARTITION BY customer_id ORDER BY invoice_date
                              RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM s)
SELECT customer_id, MIN(invoice_date) AS session_start, MAX(invoice_date) AS session_end,
       COUNT(*) AS lines, COUNT(DISTINCT invoice_number) AS invoices,
       CAST(COALESCE(SUM(amt), 0) AS DECIMAL(38,3)) AS amount
FROM r GROUP BY customer_id, sid
"""


def _review_stream_sql():
    records = review_records_sql(FIRST_DELIVERY_SQL)
    ingest = f"""
SELECT file_name, feed_date, record_number,
       CASE WHEN regexp_full_match(cid_text, '\\s*[+-]?[0-9]+\\s*') THEN TRY_CAST(cid_text AS INTEGER) END AS cid,
       {POSITIVE_LABEL_SQL} AS positive_review
FROM ({records})
"""
    counts = f"""
WITH f AS ({FIRST_DELIVERY_SQL}),
fl AS (SELECT file_name, feed_date,
              delivered_at >= CAST(feed_date AS TIMESTAMP) + INTERVAL 3 DAY AS late FROM f),
r AS (SELECT file_name, COUNT(*) AS reviews, COUNT(*) FILTER (WHERE {POSITIVE_LABEL_SQL} = '1') AS positive
      FROM ({records}) GROUP BY 1)
SELECT feed_date, COUNT(*) FILTER (WHERE NOT late) AS files,
       CAST(COALESCE(SUM(r.reviews) FILTER (WHERE NOT late), 0) AS BIGINT) AS reviews,
       CAST(COALESCE(SUM(r.positive) FILTER (WHERE NOT late), 0) AS BIGINT) AS positive_reviews,
       COUNT(*) FILTER (WHERE late) AS late_files
FROM fl LEFT JOIN r USING (file_name) GROUP BY feed_date
"""
    return ingest, counts


# DuckDB statements of the final results of the review-file streams.
DAILY_REVIEW_INGEST_SQL, REVIEW_DAILY_LABEL_COUNTS_SQL = _review_stream_sql()

# The reviews of a landing folder are those of each file's first delivery.
REVIEW_FOLDER_SQL = f"""
SELECT r.file_name, date_trunc('second', delivered_at) AS arrived_at, record_number, cid, positive_review
FROM ({DAILY_REVIEW_INGEST_SQL}) r JOIN ({FIRST_DELIVERY_SQL}) f USING (file_name)
"""
