"""Vendor review files: one row per delivery holding the whole CSV text.

CSV rule: records end at LF or CR LF outside quotes (the last one with or
without a terminator); fields are separated by commas; a field starting with a
double quote runs to the matching quote and may hold commas and line breaks
(kept exactly); a doubled quote inside stands for one.  The first record is the
header and columns are taken by header name.  An empty field and ``""`` both
read as NULL; blanks are never trimmed.

Records and fields are cut out with possessive patterns, which run through a text
once without backtracking, however long a field is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_QUOTED_FIELD = '"(?:[^"]++|"")*+"'
_FIELD = f"(?:{_QUOTED_FIELD}(?=,|\\r?\\n|\\z)|(?:[^,\\r\\n]++|\\r(?!\\n))*+)"
_RECORD = f"({_FIELD}(?:,{_FIELD})*+)(?:\\r?\\n|\\z)"
_RECORD_FIELD = f",({_QUOTED_FIELD}(?=,|\\z)|[^,]*+)"


def csv_records(text: Column) -> Column:
    """The texts of all records, header first; empty lines are skipped."""
    return F.filter(F.regexp_extract_all(text, F.lit(_RECORD), 1), lambda record: record != "")


def csv_fields(record: Column) -> Column:
    """The values of one record, without enclosing quotes."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_RECORD_FIELD), 1)
    return F.transform(raw, lambda f: F.when(
        f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
        F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f))


def first_delivery(files: DataFrame) -> DataFrame:
    """Each file_name once, from its earliest delivery (ties: smallest content)."""
    row = F.struct("file_name", "feed_date", "delivered_at", "content")
    return (files.groupBy("file_name")
            .agg(F.min_by(row, F.struct("delivered_at", "content")).alias("_r"))
            .select("_r.*"))


def latest_delivery(files: DataFrame) -> DataFrame:
    """Each file_name once, from its latest delivery (feed_date: the smallest seen)."""
    row = F.struct("file_name", "delivered_at", "content")
    return (files.groupBy("file_name")
            .agg(F.max_by(row, F.struct("delivered_at", "content")).alias("_r"),
                 F.min("feed_date").alias("feed_date"))
            .select("_r.file_name", "feed_date", "_r.delivered_at", "_r.content"))


def parse_review_records(files: DataFrame) -> DataFrame:
    """One row per record after the header, with the raw cid/review_str/review_id text.

    Keeps every other column of ``files``; ``record_number`` counts from 1.
    """
    others = [c for c in files.columns if c != "content"]
    recs = files.select(*others, csv_records(F.col("content")).alias("_recs"))
    exploded = (recs.select(*others, csv_fields(F.get("_recs", F.lit(0))).alias("_header"),
                            F.posexplode("_recs").alias("_pos", "_text"))
                .where("_pos > 0").select(*others, "_header", "_pos", csv_fields(F.col("_text")).alias("_rec")))

    def field(name):
        idx = F.array_position(F.col("_header"), F.lit(name)) - 1
        value = F.get(F.col("_rec"), idx.cast("int"))
        return F.when(value != "", value)

    return exploded.select(*others, F.col("_pos").cast("bigint").alias("record_number"),
                           field("cid").alias("cid"), field("review_str").alias("review_str"),
                           field("review_id").alias("review_id"))


def typed_review_records(files: DataFrame) -> DataFrame:
    """Parsed records with cid as int and review_id as bigint (NULL when not integers)."""
    raw = parse_review_records(files)
    return raw.select(*[c for c in raw.columns if c not in ("cid", "review_id")],
                      F.col("cid").try_cast("int").alias("cid"),
                      F.col("review_id").try_cast("bigint").alias("review_id"))


def record_counts(files: DataFrame) -> DataFrame:
    """Records after the header per delivery row (file_name, delivered_at, records)."""
    records = F.size(csv_records(F.coalesce("content", F.lit("")))) - 1
    return files.select("file_name", "delivered_at", F.greatest(records, F.lit(0)).cast("bigint").alias("records"))


def review_file_arrival_report(files: DataFrame, late_after_days: int = 3) -> DataFrame:
    """Per file: deliveries, first/last arrival, lag, lateness and record count."""
    per_file = (files.groupBy("file_name")
                .agg(F.min("feed_date").alias("feed_date"),
                     F.count(F.lit(1)).alias("deliveries"),
                     F.min("delivered_at").alias("first_delivered_at"),
                     F.max("delivered_at").alias("last_delivered_at")))
    counts = record_counts(first_delivery(files)).select("file_name", "records")
    midnight = F.to_timestamp_ntz(F.col("feed_date").cast("string"))
    lag = F.timestamp_diff("MICROSECOND", midnight, F.col("first_delivered_at")) / F.lit(3600.0 * 1e6)
    late = F.col("first_delivered_at") >= F.timestamp_add("DAY", F.lit(late_after_days), midnight)
    return (per_file.join(counts, "file_name")
            .select("file_name", "feed_date", "deliveries", "first_delivered_at", "last_delivered_at",
                    lag.cast("double").alias("lag_hours"), late.alias("late"), "records"))


# Spark's CSV reader in the vendor dialect: doubled quotes inside quoted
# fields, quoted line breaks, no trimming.
REVIEW_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_review_csv(spark, path: str, schema: str | None = "cid int, review_str string") -> DataFrame:
    """Read review CSV files from storage (a file, folder or glob) with Spark's reader.

    Columns are bound by header name: the files are read as text columns named
    by their header (reading names costs only the header line, not a pass over
    the data), then the schema's columns are picked by name and cast with
    ``try_cast``; a column missing from the header is NULL.  With
    ``schema=None`` the header's columns come back as text.  ``multiLine``
    keeps quoted line breaks inside their record (and makes each file a
    single split).
    """
    raw = spark.read.options(**REVIEW_CSV_OPTIONS).csv(path)
    if schema is None:
        return raw
    fields = T.StructType.fromDDL(schema).fields if isinstance(schema, str) else schema.fields
    return raw.select(*[
        (F.col(f"`{f.name}`").try_cast(f.dataType) if f.name in raw.columns
         else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in fields])


def review_file_stream(spark, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Vendor CSV files landing in a folder, as a stream of (file_name, feed_date,
    delivered_at, content): one row per file.

    ``file_name`` is the file's path, ``feed_date`` the first yyyy-MM-dd in the
    path, ``delivered_at`` the file's modification time in UTC, ``content`` the
    whole text.  The file source remembers the paths it has taken, so a file
    is read once.
    """
    # By default files a week older than the newest one are left out and forgotten.
    reader = (spark.readStream.format("text").option("wholetext", "true")
              .option("recursiveFileLookup", "true").option("maxFileAge", "36500d"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = reader.load(landing_dir)
    path = F.col("_metadata.file_path")
    return files.select(
        path.alias("file_name"),
        F.try_to_date(F.regexp_extract(path, "([0-9]{4}-[0-9]{2}-[0-9]{2})", 1), "yyyy-MM-dd")
        .alias("feed_date"),
        F.timestamp_add("MICROSECOND", F.unix_micros("_metadata.file_modification_time"),
                        F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")).alias("delivered_at"),
        F.col("value").alias("content"))


# DuckDB statement of the typed records of each file's latest delivery.  A
# record is a run of fields separated by commas, a field either quoted
# (doubled quotes inside, line breaks allowed) or free of commas, quotes and
# line breaks; records are what lies between line ends outside quotes.
_CSV_FIELD = '(?:"(?:[^"]|"")*"|[^,"\\r\\n]*)'
_CSV_RECORD = f"{_CSV_FIELD}(?:,{_CSV_FIELD})*"


def review_records_sql(files_sql: str) -> str:
    """Records after the header of the files selected by ``files_sql``
    (columns file_name, feed_date, content) with cid, review_str, review_id."""
    return f"""
WITH f AS ({files_sql}),
r AS (SELECT file_name, feed_date,
             list_filter(regexp_extract_all(content, '{_CSV_RECORD}'), lambda x: x <> '') AS recs FROM f),
h AS (SELECT file_name, feed_date,
             regexp_extract_all(',' || recs[1], ',({_CSV_FIELD})', 1) AS header,
             recs[2:] AS body FROM r),
e AS (SELECT file_name, feed_date, header, unnest(body) AS rec,
             unnest(range(1, len(body) + 1)) AS record_number FROM h),
x AS (SELECT file_name, feed_date, header, record_number,
             list_transform(regexp_extract_all(',' || rec, ',({_CSV_FIELD})', 1), lambda v: CASE
                 WHEN length(v) >= 2 AND starts_with(v, '"') AND ends_with(v, '"')
                     THEN NULLIF(replace(substr(v, 2, length(v) - 2), '""', '"'), '')
                 ELSE NULLIF(v, '') END) AS vals FROM e)
SELECT file_name, feed_date, CAST(record_number AS BIGINT) AS record_number,
       vals[list_position(header, 'cid')] AS cid_text,
       vals[list_position(header, 'review_str')] AS review_str,
       vals[list_position(header, 'review_id')] AS review_id_text
FROM x
"""


LATEST_DELIVERY_SQL = """
SELECT file_name, MIN(feed_date) AS feed_date, arg_max(content, (delivered_at, content)) AS content
FROM review_csv_files GROUP BY file_name
"""

REVIEW_CSV_TO_PARQUET_SQL = f"""
SELECT file_name, feed_date, record_number,
       CASE WHEN regexp_full_match(cid_text, '\\s*[+-]?[0-9]+\\s*') THEN TRY_CAST(cid_text AS INTEGER) END AS cid,
       review_str,
       CASE WHEN regexp_full_match(review_id_text, '\\s*[+-]?[0-9]+\\s*') THEN TRY_CAST(review_id_text AS BIGINT) END
           AS review_id
FROM ({review_records_sql(LATEST_DELIVERY_SQL)})
"""

FIRST_DELIVERY_SQL = """
SELECT file_name, arg_min(feed_date, (delivered_at, content)) AS feed_date,
       arg_min(content, (delivered_at, content)) AS content,
       MIN(delivered_at) AS delivered_at
FROM review_csv_files GROUP BY file_name
"""

REVIEW_FILE_ARRIVAL_REPORT_SQL = f"""
WITH d AS (SELECT file_name, MIN(feed_date) AS feed_date, COUNT(*) AS deliveries,
                  MIN(delivered_at) AS first_delivered_at, MAX(delivered_at) AS last_delivered_at
           FROM review_csv_files GROUP BY file_name),
c AS (SELECT file_name, COUNT(*) AS records FROM ({review_records_sql(FIRST_DELIVERY_SQL)}) GROUP BY 1)
SELECT d.file_name, d.feed_date, d.deliveries, d.first_delivered_at, d.last_delivered_at,
       CAST(epoch_us(d.first_delivered_at) - epoch_us(CAST(d.feed_date AS TIMESTAMP)) AS DOUBLE) / 3600e6
           AS lag_hours,
       d.first_delivered_at >= CAST(d.feed_date AS TIMESTAMP) + INTERVAL 3 DAY AS late,
       COALESCE(c.records, 0) AS records
FROM d LEFT JOIN c USING (file_name)
"""
