"""Schemas of the tables the jobs read and write.

The purchases table is loaded by position from delivered text files; its
string columns carry maximum lengths (VARCHAR) that the typed load enforces.
The warehouse metric table has only required columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

PURCHASE_COLUMNS = [
    "invoice_number", "stock_code", "detail", "quantity",
    "invoice_date", "unit_price", "customer_id", "country",
]

# Maximum lengths of the purchase table's VARCHAR columns.
PURCHASE_VARCHAR_LENGTHS = {
    "invoice_number": 10,
    "stock_code": 20,
    "detail": 1000,
    "country": 20,
}

USER_PURCHASE = T.StructType([
    T.StructField("invoice_number", T.StringType()),
    T.StructField("stock_code", T.StringType()),
    T.StructField("detail", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("invoice_date", T.TimestampNTZType()),
    T.StructField("unit_price", T.DecimalType(8, 3)),
    T.StructField("customer_id", T.IntegerType()),
    T.StructField("country", T.StringType()),
])

PURCHASE_DDL = (
    "invoice_number VARCHAR(10), stock_code VARCHAR(20), detail VARCHAR(1000), "
    "quantity INT, invoice_date TIMESTAMP_NTZ, unit_price DECIMAL(8,3), "
    "customer_id INT DEFAULT 0, country VARCHAR(20)"
)

MOVIE_REVIEW = T.StructType([
    T.StructField("cid", T.IntegerType()),
    T.StructField("review_str", T.StringType()),
    T.StructField("review_id", T.LongType()),
    T.StructField("feed_date", T.DateType()),
])

CLASSIFIED_REVIEW = T.StructType([
    T.StructField("cid", T.IntegerType()),
    T.StructField("positive_review", T.StringType()),
])

USER_BEHAVIOR_METRIC = T.StructType([
    T.StructField("customer_id", T.LongType(), False),
    T.StructField("amount_spent", T.DecimalType(38, 9), False),
    T.StructField("review_score", T.LongType(), False),
    T.StructField("review_count", T.LongType(), False),
    T.StructField("insert_date", T.DateType(), False),
])

METRIC_COLUMNS = [f.name for f in USER_BEHAVIOR_METRIC.fields]

METRIC_DDL = (
    "customer_id BIGINT, amount_spent DECIMAL(38,9), review_score BIGINT, "
    "review_count BIGINT, insert_date DATE"
)

# Delivered purchase files and staged exports arrive as one row per line.
FILE_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_number", T.LongType()),
    T.StructField("line", T.StringType()),
])

REVIEW_FILES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("feed_date", T.DateType()),
    T.StructField("delivered_at", T.TimestampNTZType()),
    T.StructField("content", T.StringType()),
])

TYPED_PURCHASE_LINE = T.StructType(
    [T.StructField("file_name", T.StringType()),
     T.StructField("line_number", T.LongType())] + list(USER_PURCHASE.fields))

REJECTED_LINE = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_number", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("reason", T.StringType()),
])
