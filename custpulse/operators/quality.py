"""Data-quality reports over the purchases table."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from custpulse.functions.purchase import is_return_invoice
from custpulse.schemas import PURCHASE_COLUMNS

# Distinct rows that one task counts, about 100 MB of them.
TASK_ROWS = 250_000


def dedupe_user_purchase(purchases: DataFrame) -> DataFrame:
    """One row per distinct purchase row (NULL equals NULL) with its number of copies.

    Nearly all rows differ, so counting them before the shuffle would only hold a whole
    input split in memory.  Equal rows are brought together first and counted there, in
    as many tasks as keep the rows of each few.
    """
    tasks = max(purchases.sparkSession.sparkContext.defaultParallelism, math.ceil(purchases.count() / TASK_ROWS))
    return purchases.repartition(tasks, *PURCHASE_COLUMNS).groupBy(*PURCHASE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def purchase_duplicate_report(purchases: DataFrame) -> DataFrame:
    """Distinct purchase rows that occur at least twice, with their copy count."""
    return dedupe_user_purchase(purchases).where(F.col("copies") >= 2)


def purchase_column_profile(purchases: DataFrame) -> DataFrame:
    """Rows, NULLs, blanks, distinct values and string lengths for every column.

    The table is unpivoted once into (column, value-as-text) pairs so that all
    columns share a single distinct-count aggregate; the per-column counters
    are computed in the same pass.
    """
    fields = [f for f in purchases.schema.fields]
    string_cols = {f.name for f in fields if isinstance(f.dataType, T.StringType)}
    aggs = [F.count(F.lit(1)).alias("row_count")]
    for f in fields:
        c = F.col(f.name)
        aggs.append(F.count_if(c.isNull()).alias(f"{f.name}__nulls"))
        if f.name in string_cols:
            aggs += [F.count_if(F.trim(c) == "").alias(f"{f.name}__blanks"),
                     F.min(F.char_length(c)).alias(f"{f.name}__minlen"),
                     F.max(F.char_length(c)).alias(f"{f.name}__maxlen")]
    counters = purchases.agg(*aggs)
    rows = []
    for f in fields:
        s = f.name in string_cols
        rows.append(F.struct(
            F.lit(f.name).alias("column_name"),
            F.col(f"{f.name}__nulls").cast("bigint").alias("null_count"),
            (F.col(f"{f.name}__blanks") if s else F.lit(0)).cast("bigint").alias("blank_count"),
            (F.col(f"{f.name}__minlen") if s else F.lit(None)).cast("int").alias("min_length"),
            (F.col(f"{f.name}__maxlen") if s else F.lit(None)).cast("int").alias("max_length")))
    per_column = counters.select("row_count", F.inline(F.array(*rows)))
    # Exact distinct values per column: tag each value with its column, dedupe
    # (map-side first), then count per column.
    tagged = purchases.select(F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).cast("string").alias("v"))
        for f in fields])).alias("p")).select("p.*").where(F.col("v").isNotNull())
    distinct = (tagged.distinct().groupBy("column_name")
                .agg(F.count(F.lit(1)).alias("distinct_count")))
    return (per_column.join(distinct, "column_name", "left")
            .select("column_name", F.col("row_count").cast("bigint").alias("row_count"),
                    "null_count", "blank_count",
                    F.coalesce("distinct_count", F.lit(0)).cast("bigint").alias("distinct_count"),
                    "min_length", "max_length"))


ANOMALY_RULES = [
    "missing_invoice", "missing_quantity", "missing_price", "missing_date",
    "zero_quantity", "negative_price", "sign_mismatch",
]


def purchase_anomalies(purchases: DataFrame) -> DataFrame:
    """One row per (purchase row, broken consistency rule), with the rule label."""
    q, p = F.col("quantity"), F.col("unit_price")
    ret = F.coalesce(is_return_invoice(), F.lit(False))
    checks = {
        "missing_invoice": F.col("invoice_number").isNull() | (F.trim("invoice_number") == ""),
        "missing_quantity": q.isNull(),
        "missing_price": p.isNull(),
        "missing_date": F.col("invoice_date").isNull(),
        "zero_quantity": q == 0,
        "negative_price": p < 0,
        "sign_mismatch": ((q < 0) & ~ret) | ((q > 0) & ret),
    }
    labels = F.array(*[F.when(F.coalesce(checks[r], F.lit(False)), F.lit(r)) for r in ANOMALY_RULES])
    return (purchases.select(*PURCHASE_COLUMNS, F.explode(F.filter(labels, lambda x: x.isNotNull()))
                             .alias("rule")))


DEDUPE_USER_PURCHASE_SQL = """
SELECT invoice_number, stock_code, detail, quantity, invoice_date, unit_price, customer_id, country,
       COUNT(*) AS copies
FROM user_purchase GROUP BY ALL
"""

PURCHASE_DUPLICATE_REPORT_SQL = DEDUPE_USER_PURCHASE_SQL + "HAVING COUNT(*) >= 2\n"

PURCHASE_ANOMALIES_SQL = """
WITH r(rule) AS (VALUES ('missing_invoice'), ('missing_quantity'), ('missing_price'),
                        ('missing_date'), ('zero_quantity'), ('negative_price'), ('sign_mismatch'))
SELECT p.*, r.rule FROM user_purchase p, r
WHERE CASE r.rule
  WHEN 'missing_invoice' THEN p.invoice_number IS NULL OR trim(p.invoice_number, ' ') = ''
  WHEN 'missing_quantity' THEN p.quantity IS NULL
  WHEN 'missing_price' THEN p.unit_price IS NULL
  WHEN 'missing_date' THEN p.invoice_date IS NULL
  WHEN 'zero_quantity' THEN COALESCE(p.quantity = 0, false)
  WHEN 'negative_price' THEN COALESCE(p.unit_price < 0, false)
  ELSE COALESCE((p.quantity < 0 AND NOT COALESCE(starts_with(p.invoice_number, 'C'), false))
                OR (p.quantity > 0 AND COALESCE(starts_with(p.invoice_number, 'C'), false)), false)
END
"""

PURCHASE_COLUMN_PROFILE_SQL = """
SELECT 'invoice_number' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(invoice_number) AS null_count,
       COUNT(*) FILTER (WHERE trim(invoice_number, ' ') = '') AS blank_count, COUNT(DISTINCT invoice_number) AS distinct_count,
       CAST(MIN(length(invoice_number)) AS INT) AS min_length, CAST(MAX(length(invoice_number)) AS INT) AS max_length
FROM user_purchase
UNION ALL
SELECT 'stock_code' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(stock_code) AS null_count,
       COUNT(*) FILTER (WHERE trim(stock_code, ' ') = '') AS blank_count, COUNT(DISTINCT stock_code) AS distinct_count,
       CAST(MIN(length(stock_code)) AS INT) AS min_length, CAST(MAX(length(stock_code)) AS INT) AS max_length
FROM user_purchase
UNION ALL
SELECT 'detail' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(detail) AS null_count,
       COUNT(*) FILTER (WHERE trim(detail, ' ') = '') AS blank_count, COUNT(DISTINCT detail) AS distinct_count,
       CAST(MIN(length(detail)) AS INT) AS min_length, CAST(MAX(length(detail)) AS INT) AS max_length
FROM user_purchase
UNION ALL
SELECT 'quantity', COUNT(*), COUNT(*) - COUNT(quantity), 0, COUNT(DISTINCT quantity),
       CAST(NULL AS INT), CAST(NULL AS INT)
FROM user_purchase
UNION ALL
SELECT 'invoice_date', COUNT(*), COUNT(*) - COUNT(invoice_date), 0, COUNT(DISTINCT invoice_date),
       CAST(NULL AS INT), CAST(NULL AS INT)
FROM user_purchase
UNION ALL
SELECT 'unit_price', COUNT(*), COUNT(*) - COUNT(unit_price), 0, COUNT(DISTINCT unit_price),
       CAST(NULL AS INT), CAST(NULL AS INT)
FROM user_purchase
UNION ALL
SELECT 'customer_id', COUNT(*), COUNT(*) - COUNT(customer_id), 0, COUNT(DISTINCT customer_id),
       CAST(NULL AS INT), CAST(NULL AS INT)
FROM user_purchase
UNION ALL
SELECT 'country' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(country) AS null_count,
       COUNT(*) FILTER (WHERE trim(country, ' ') = '') AS blank_count, COUNT(DISTINCT country) AS distinct_count,
       CAST(MIN(length(country)) AS INT) AS min_length, CAST(MAX(length(country)) AS INT) AS max_length
FROM user_purchase
"""
