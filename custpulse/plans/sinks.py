"""Writers for the staging and raw zones.

Each writer replaces its previous output (``mode('overwrite')``) and returns
the written folder read back as a whole, never a single generated part file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from custpulse.schemas import CLASSIFIED_REVIEW, PURCHASE_COLUMNS, USER_PURCHASE
from custpulse.sources.review_files import LATEST_DELIVERY_SQL, review_records_sql

# Timestamps keep all six fractional digits and no zone in JSON.
JSON_TS_NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# CSV dialect of the raw zone: quoted fields may hold commas, quotes and line
# breaks; nothing is trimmed.
RAW_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_purchases_json(purchases: DataFrame, path: str, compression: str = "none") -> DataFrame:
    """Write JSON lines with NULLs kept as null, then read the folder back typed."""
    (purchases.select(*PURCHASE_COLUMNS).write.mode("overwrite")
     .option("ignoreNullFields", "false")
     .option("timestampNTZFormat", JSON_TS_NTZ_FORMAT)
     .option("compression", compression)
     .json(path))
    return read_purchases_json(purchases.sparkSession, path)


def read_purchases_json(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.schema(USER_PURCHASE)
            .option("timestampNTZFormat", JSON_TS_NTZ_FORMAT)
            .option("mode", "FAILFAST")
            .json(path))


def export_purchases_parquet(purchases: DataFrame, path: str) -> DataFrame:
    """Write Parquet with the table's column types, then read the folder back."""
    purchases.select(*PURCHASE_COLUMNS).write.mode("overwrite").parquet(path)
    return purchases.sparkSession.read.schema(USER_PURCHASE).parquet(path)


def write_classified_reviews(classified: DataFrame, path: str) -> DataFrame:
    """Replace the classified-review dataset (cid, positive_review) and read it back."""
    classified.select("cid", "positive_review").write.mode("overwrite").parquet(path)
    return read_classified_reviews(classified.sparkSession, path)


def read_classified_reviews(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CLASSIFIED_REVIEW).parquet(path)


def land_review_records_raw(records: DataFrame, files: DataFrame, path: str) -> DataFrame:
    """Write each file's records as CSV under its own partition folder, then re-read those files.

    ``records`` holds file_name, record_number, cid and review_str as text; ``files`` names
    every file that lands, also those without records.  Dynamic partition overwrite replaces
    only the folders of the files being landed, so a redelivery overwrites its own path, even
    if nothing is left in it, and other files stay.
    """
    names = files.select("file_name").distinct()
    # A file's records come from one exploded row, so they already sit in one
    # task; sorting within the partition keeps them in record order.  A row without
    # a number stands for the file itself.
    (records.select("file_name", "record_number", "cid", "review_str")
     .unionByName(names, allowMissingColumns=True)
     .sortWithinPartitions("file_name", "record_number")
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .options(**RAW_CSV_OPTIONS)
     .partitionBy("file_name")
     .csv(path))
    return read_raw_review_records(records.sparkSession, path).join(names, "file_name", "left_semi")


def read_raw_review_records(spark: SparkSession, path: str) -> DataFrame:
    df = (spark.read.options(**RAW_CSV_OPTIONS)
          .schema("record_number bigint, cid string, review_str string, file_name string")
          .csv(path))
    return df.where("record_number IS NOT NULL").select("file_name", "record_number", "cid", "review_str")


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace a Parquet dataset and return it read back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


__all__ = [
    "export_purchases_json", "export_purchases_parquet", "write_classified_reviews",
    "read_classified_reviews", "land_review_records_raw", "read_raw_review_records",
    "write_parquet",
]


# DuckDB statement of what an export reads back: the purchases table itself.
EXPORTED_PURCHASES_SQL = """
SELECT invoice_number, stock_code, detail, quantity, invoice_date, unit_price, customer_id, country
FROM user_purchase
"""


# DuckDB statement of the raw landing read back: each file's latest delivery,
# values as text.
LAND_REVIEW_FILES_RAW_SQL = f"""
SELECT file_name, record_number, cid_text AS cid, review_str
FROM ({review_records_sql(LATEST_DELIVERY_SQL)})
"""
