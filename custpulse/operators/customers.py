"""Customer-level purchase history: RFM, lifetime, cohorts, gaps, returns.

Sequence reports (gaps between invoices, running spend, price runs) first
reduce purchase lines to invoice grain, so each window sorts one row per
invoice rather than one per line.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custpulse.functions.purchase import (
    MONEY, country_key, is_return_invoice, line_amount, month_start, net_sum, product_key)
from custpulse.operators.metrics import DEFAULT_RUN_DATE, review_score_per_customer
from custpulse.operators.revenue import customer_home_country
from custpulse.operators.sequences import ordered_scan


def _identified(purchases: DataFrame) -> DataFrame:
    return purchases.where(F.col("customer_id").isNotNull())


def _cust():
    return F.col("customer_id").cast("bigint").alias("customer_id")


def _ratio(num, den):
    d = den.cast("double")
    return F.when(d != 0, num.cast("double") / d)


def customer_rfm(purchases: DataFrame, as_of: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Recency (days since last purchase), frequency (non-return invoices), monetary."""
    not_return = ~F.coalesce(is_return_invoice(), F.lit(False))
    agg = (_identified(purchases).groupBy(_cust())
           .agg(F.max("invoice_date").alias("last_purchase"),
                F.count_distinct(F.when(not_return, F.col("invoice_number"))).alias("frequency"),
                net_sum().alias("monetary")))
    recency = F.datediff(F.lit(as_of), F.to_date("last_purchase")).cast("int")
    return agg.select("customer_id", "last_purchase", recency.alias("recency_days"),
                      "frequency", "monetary")


def customer_lifetime_summary(purchases: DataFrame) -> DataFrame:
    """First/last purchase, invoices, lines, products, countries, active days, spend."""
    lines = _identified(purchases)
    # Lines shrink to one row per invoice, day and country before the distinct counts.
    visits = (lines.groupBy(_cust(), "invoice_number", F.to_date("invoice_date").alias("_day"), country_key().alias("_country"))
              .agg(F.min("invoice_date").alias("_first"), F.max("invoice_date").alias("_last"),
                   F.count(F.lit(1)).alias("_lines"), F.sum(line_amount()).alias("_amount")))
    products = lines.groupBy(_cust()).agg(F.count_distinct(product_key()).alias("products"))
    return (visits.groupBy("customer_id")
            .agg(F.min("_first").alias("first_purchase"), F.max("_last").alias("last_purchase"),
                 F.count_distinct("invoice_number").alias("invoices"), F.sum("_lines").alias("lines"),
                 F.count_distinct("_country").alias("countries"), F.count_distinct("_day").alias("active_days"),
                 F.coalesce(F.sum("_amount"), F.lit(0)).cast(MONEY).alias("amount_spent"))
            .join(products, "customer_id")
            .select("customer_id", "first_purchase", "last_purchase", "invoices", "lines", "products", "countries",
                    "active_days", "amount_spent"))


def _active_months(purchases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct (customer, month) activity with each customer's first month,
    and the first months alone (one row per customer)."""
    active = (_identified(purchases).where(F.col("invoice_date").isNotNull())
              .select(_cust(), month_start(F.col("invoice_date")).alias("month"))
              .distinct())
    first = active.groupBy("customer_id").agg(F.min("month").alias("first_month"))
    return active.join(first, "customer_id"), first


def _months_between(later, earlier):
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("int")


def monthly_cohort_retention(purchases: DataFrame) -> DataFrame:
    """Active customers of each first-purchase-month cohort in each later month."""
    act, first = _active_months(purchases)
    grid = (act.groupBy(F.col("first_month").alias("cohort_month"),
                        _months_between(F.col("month"), F.col("first_month")).alias("months_since"))
            .agg(F.count(F.lit(1)).alias("active_customers")))
    sizes = (first.groupBy(F.col("first_month").alias("cohort_month"))
             .agg(F.count(F.lit(1)).alias("cohort_size")))
    return (grid.join(sizes, "cohort_month")
            .withColumn("retention", F.col("active_customers").cast("double") / F.col("cohort_size")))


def new_vs_returning_customers_monthly(purchases: DataFrame) -> DataFrame:
    """Per month: active customers, first-time ones and returning ones."""
    act, _ = _active_months(purchases)
    return (act.groupBy("month")
            .agg(F.count(F.lit(1)).alias("active"),
                 F.count_if(F.col("month") == F.col("first_month")).alias("new"))
            .withColumn("returning", F.col("active") - F.col("new")))


def customer_invoices(purchases: DataFrame) -> DataFrame:
    """One row per (customer, invoice): earliest time and net amount of its lines."""
    return (_identified(purchases)
            .where(F.col("invoice_number").isNotNull() & F.col("invoice_date").isNotNull())
            .groupBy(_cust(), "invoice_number")
            .agg(F.min("invoice_date").alias("invoice_time"), net_sum().alias("invoice_amount")))


_INVOICE_ORDER = ["invoice_time", "invoice_number"]


def customer_purchase_gaps(purchases: DataFrame) -> DataFrame:
    """Each customer invoice with the previous one and the seconds since it.

    The per-customer order is scanned with ``ordered_scan``, which splits a
    heavy customer's invoices over several tasks instead of one window task.
    """
    inv = customer_invoices(purchases).drop("invoice_amount")
    scanned = ordered_scan(inv, ["customer_id"], _INVOICE_ORDER,
                           lag_cols=["invoice_number", "invoice_time"])
    return scanned.select(
        "customer_id", "invoice_number", "invoice_time",
        F.col("prev_invoice_number").alias("prev_invoice_number"),
        F.col("prev_invoice_time").alias("prev_invoice_time"),
        F.timestamp_diff("SECOND", F.col("prev_invoice_time"), F.col("invoice_time")).alias("gap_seconds"))


def customer_running_spend(purchases: DataFrame) -> DataFrame:
    """Cumulative net spend of each customer after every invoice, in time order.

    Amounts are scanned as exact integer thousandths (the money scale is 3)
    and turned back into decimals, so the running total never passes through
    floating point.
    """
    inv = customer_invoices(purchases).withColumn(
        "_milli", (F.col("invoice_amount") * 1000).cast("long"))
    scanned = ordered_scan(inv, ["customer_id"], _INVOICE_ORDER, sum_cols=["_milli"])
    running = (F.col("run__milli").cast("decimal(38,0)") * F.lit(Decimal("0.001"))).cast(MONEY)
    return scanned.select("customer_id", "invoice_number", "invoice_time", "invoice_amount",
                          running.alias("running_amount"))


def product_return_rates(purchases: DataFrame) -> DataFrame:
    """Units sold, units returned and their ratio per normalised product code."""
    q = F.col("quantity")
    return (purchases.where(F.col("stock_code").isNotNull() & q.isNotNull())
            .groupBy(product_key().alias("product"))
            .agg(F.coalesce(F.sum(F.when(q > 0, q)), F.lit(0)).cast("bigint").alias("units_sold"),
                 (-F.coalesce(F.sum(F.when(q < 0, q)), F.lit(0))).cast("bigint").alias("units_returned"))
            .withColumn("return_rate", _ratio(F.col("units_returned"), F.col("units_sold"))))


def customer_returns_summary(purchases: DataFrame) -> DataFrame:
    """Customers with return lines: lines, units, refunds and refunds over gross spend."""
    q = F.col("quantity")
    agg = (_identified(purchases).groupBy(_cust())
           .agg(F.count_if(q < 0).alias("return_lines"),
                (-F.coalesce(F.sum(F.when(q < 0, q)), F.lit(0))).cast("bigint").alias("returned_units"),
                (-net_sum(F.when(q < 0, line_amount()))).cast(MONEY).alias("refunded"),
                net_sum(F.when(q > 0, line_amount())).alias("gross"))
           .where(F.col("return_lines") > 0))
    return agg.withColumn("refund_share", _ratio(F.col("refunded"), F.col("gross")))


def customer_country_conflicts(purchases: DataFrame) -> DataFrame:
    """Customers whose rows carry more than one normalised country.

    The per-customer set holds distinct country keys only, so it is bounded
    by the number of countries, not by the customer's row count.
    """
    return (_identified(purchases).where(F.col("country").isNotNull())
            .groupBy(_cust())
            .agg(F.array_sort(F.collect_set(country_key())).alias("countries"),
                 F.count(F.lit(1)).alias("lines"))
            .where(F.size("countries") > 1))


def stock_code_price_history(purchases: DataFrame) -> DataFrame:
    """Intervals of constant unit price per product, in invoice time order.

    Lines are collapsed to (product, time, price) points with a count; an
    ordered scan numbers the runs of equal prices per product (splitting a
    heavy product over several tasks); each run's end is the start of the
    next run of the same product, found by an equi-join on the run number.
    """
    points = (purchases.where(F.col("stock_code").isNotNull() & F.col("invoice_date").isNotNull()
                              & F.col("unit_price").isNotNull())
              .groupBy(product_key().alias("product"), "invoice_date", "unit_price")
              .agg(F.count(F.lit(1)).alias("_n")))
    runs = ordered_scan(points, ["product"], ["invoice_date", "unit_price"], change_cols=["unit_price"])
    per_run = (runs.groupBy("product", F.col("run_changes").alias("_run"))
               .agg(F.min("invoice_date").alias("valid_from"),
                    F.min("unit_price").alias("unit_price"),
                    F.sum("_n").alias("lines")))
    nxt = per_run.select("product", (F.col("_run") - 1).alias("_run"), F.col("valid_from").alias("valid_to"))
    return (per_run.join(nxt, ["product", "_run"], "left")
            .select("product", "valid_from", "valid_to", "unit_price", "lines"))


def customer_profile(purchases: DataFrame, classified: DataFrame) -> DataFrame:
    """Purchase history and review activity for every buyer or reviewer."""
    buys = (_identified(purchases).groupBy(_cust())
            .agg(F.min("invoice_date").alias("first_purchase"),
                 F.max("invoice_date").alias("last_purchase"),
                 F.count_distinct("invoice_number").alias("invoices"),
                 net_sum().alias("amount_spent")))
    buys = buys.join(customer_home_country(purchases), "customer_id")
    reviews = review_score_per_customer(classified)
    both = buys.join(reviews, "customer_id", "full")
    return both.select(
        "customer_id", "first_purchase", "last_purchase",
        F.coalesce("invoices", F.lit(0)).cast("bigint").alias("invoices"),
        F.coalesce("amount_spent", F.lit(0)).cast(MONEY).alias("amount_spent"),
        "country",
        F.coalesce("review_count", F.lit(0)).cast("bigint").alias("review_count"),
        F.coalesce("review_score", F.lit(0)).cast("bigint").alias("review_score"),
        _ratio(F.col("review_score"), F.col("review_count")).alias("positive_share"))


# DuckDB statements stating what the reports above return (run date 2021-10-29).
CUSTOMER_RFM_SQL = """
SELECT CAST(customer_id AS BIGINT) AS customer_id, MAX(invoice_date) AS last_purchase,
       CAST(DATE '2021-10-29' - CAST(MAX(invoice_date) AS DATE) AS INT) AS recency_days,
       COUNT(DISTINCT CASE WHEN NOT COALESCE(starts_with(invoice_number, 'C'), false)
                           THEN invoice_number END) AS frequency,
       CAST(COALESCE(SUM(quantity * unit_price), 0) AS DECIMAL(38,3)) AS monetary
FROM user_purchase WHERE customer_id IS NOT NULL GROUP BY 1
"""

CUSTOMER_LIFETIME_SUMMARY_SQL = """
SELECT CAST(customer_id AS BIGINT) AS customer_id, MIN(invoice_date) AS first_purchase,
       MAX(invoice_date) AS last_purchase, COUNT(DISTINCT invoice_number) AS invoices,
       COUNT(*) AS lines, COUNT(DISTINCT upper(trim(stock_code, ' '))) AS products,
       COUNT(DISTINCT lower(trim(country, ' '))) AS countries,
       COUNT(DISTINCT CAST(invoice_date AS DATE)) AS active_days,
       CAST(COALESCE(SUM(quantity * unit_price), 0) AS DECIMAL(38,3)) AS amount_spent
FROM user_purchase WHERE customer_id IS NOT NULL GROUP BY 1
"""

_ACTIVE_MONTHS_SQL = """
WITH a AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', invoice_date) AS DATE) AS month
           FROM user_purchase WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL),
f AS (SELECT customer_id, MIN(month) AS first_month FROM a GROUP BY 1),
af AS (SELECT a.*, f.first_month FROM a JOIN f USING (customer_id))
"""

MONTHLY_COHORT_RETENTION_SQL = _ACTIVE_MONTHS_SQL + """,
g AS (SELECT first_month AS cohort_month,
             CAST(date_diff('month', first_month, month) AS INT) AS months_since,
             COUNT(*) AS active_customers FROM af GROUP BY 1, 2),
s AS (SELECT first_month AS cohort_month, COUNT(*) AS cohort_size FROM f GROUP BY 1)
SELECT g.cohort_month, g.months_since, g.active_customers, s.cohort_size,
       CAST(g.active_customers AS DOUBLE) / s.cohort_size AS retention
FROM g JOIN s USING (cohort_month)
"""

NEW_VS_RETURNING_CUSTOMERS_MONTHLY_SQL = _ACTIVE_MONTHS_SQL + """
SELECT month, COUNT(*) AS active, COUNT(*) FILTER (WHERE month = first_month) AS new,
       COUNT(*) - COUNT(*) FILTER (WHERE month = first_month) AS returning
FROM af GROUP BY month
"""

_CUSTOMER_INVOICES_SQL = """
WITH ci AS (SELECT CAST(customer_id AS BIGINT) AS customer_id, invoice_number,
                   MIN(invoice_date) AS invoice_time,
                   CAST(COALESCE(SUM(quantity * unit_price), 0) AS DECIMAL(38,3)) AS invoice_amount
            FROM user_purchase
            WHERE customer_id IS NOT NULL AND invoice_number IS NOT NULL AND invoice_date IS NOT NULL
            GROUP BY 1, 2)
"""

CUSTOMER_PURCHASE_GAPS_SQL = _CUSTOMER_INVOICES_SQL + """
SELECT customer_id, invoice_number, invoice_time,
       lag(invoice_number) OVER w AS prev_invoice_number,
       lag(invoice_time) OVER w AS prev_invoice_time,
       CAST(epoch(invoice_time) - epoch(lag(invoice_time) OVER w) AS BIGINT) AS gap_seconds
FROM ci WINDOW w AS (PARTITION BY customer_id ORDER BY invoice_time, invoice_number)
"""

CUSTOMER_RUNNING_SPEND_SQL = _CUSTOMER_INVOICES_SQL + """
SELECT customer_id, invoice_number, invoice_time, invoice_amount,
       CAST(SUM(invoice_amount) OVER (PARTITION BY customer_id ORDER BY invoice_time, invoice_number
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,3)) AS running_amount
FROM ci
"""

PRODUCT_RETURN_RATES_SQL = """
WITH a AS (SELECT upper(trim(stock_code, ' ')) AS product,
                  CAST(COALESCE(SUM(quantity) FILTER (WHERE quantity > 0), 0) AS BIGINT) AS units_sold,
                  CAST(-COALESCE(SUM(quantity) FILTER (WHERE quantity < 0), 0) AS BIGINT) AS units_returned
           FROM user_purchase WHERE stock_code IS NOT NULL AND quantity IS NOT NULL GROUP BY 1)
SELECT *, CASE WHEN units_sold <> 0 THEN CAST(units_returned AS DOUBLE) / units_sold END AS return_rate
FROM a
"""

CUSTOMER_RETURNS_SUMMARY_SQL = """
WITH a AS (SELECT CAST(customer_id AS BIGINT) AS customer_id,
                  COUNT(*) FILTER (WHERE quantity < 0) AS return_lines,
                  CAST(-COALESCE(SUM(quantity) FILTER (WHERE quantity < 0), 0) AS BIGINT) AS returned_units,
                  CAST(-COALESCE(SUM(quantity * unit_price) FILTER (WHERE quantity < 0), 0) AS DECIMAL(38,3))
                    AS refunded,
                  CAST(COALESCE(SUM(quantity * unit_price) FILTER (WHERE quantity > 0), 0) AS DECIMAL(38,3))
                    AS gross
           FROM user_purchase WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT *, CASE WHEN gross <> 0 THEN CAST(refunded AS DOUBLE) / CAST(gross AS DOUBLE) END AS refund_share
FROM a WHERE return_lines > 0
"""

CUSTOMER_COUNTRY_CONFLICTS_SQL = """
SELECT CAST(customer_id AS BIGINT) AS customer_id,
       list_sort(list_distinct(list(lower(trim(country, ' '))))) AS countries, COUNT(*) AS lines
FROM user_purchase WHERE customer_id IS NOT NULL AND country IS NOT NULL
GROUP BY 1 HAVING COUNT(DISTINCT lower(trim(country, ' '))) > 1
"""

STOCK_CODE_PRICE_HISTORY_SQL = """
WITH p AS (SELECT upper(trim(stock_code, ' ')) AS product, invoice_date, unit_price, COUNT(*) AS n
           FROM user_purchase
           WHERE stock_code IS NOT NULL AND invoice_date IS NOT NULL AND unit_price IS NOT NULL
           GROUP BY 1, 2, 3),
s AS (SELECT *, CASE WHEN lag(unit_price) OVER w = unit_price THEN 0 ELSE 1 END AS st FROM p
      WINDOW w AS (PARTITION BY product ORDER BY invoice_date, unit_price)),
r AS (SELECT *, SUM(st) OVER (PARTITION BY product ORDER BY invoice_date, unit_price
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM s),
g AS (SELECT product, run, MIN(invoice_date) AS valid_from, MIN(unit_price) AS unit_price,
             SUM(n) AS lines FROM r GROUP BY 1, 2)
SELECT product, valid_from, lead(valid_from) OVER (PARTITION BY product ORDER BY run) AS valid_to,
       unit_price, CAST(lines AS BIGINT) AS lines
FROM g
"""

CUSTOMER_PROFILE_SQL = """
WITH c AS (SELECT customer_id, lower(trim(country, ' ')) AS country, COUNT(*) AS n
           FROM user_purchase WHERE customer_id IS NOT NULL GROUP BY 1, 2),
h AS (SELECT customer_id, country FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, country ASC NULLS LAST) AS rn
        FROM c) WHERE rn = 1),
b AS (SELECT CAST(customer_id AS BIGINT) AS customer_id, MIN(invoice_date) AS first_purchase,
             MAX(invoice_date) AS last_purchase, COUNT(DISTINCT invoice_number) AS invoices,
             CAST(COALESCE(SUM(quantity * unit_price), 0) AS DECIMAL(38,3)) AS amount_spent
      FROM user_purchase WHERE customer_id IS NOT NULL GROUP BY 1),
r AS (SELECT CAST(cid AS BIGINT) AS customer_id, COUNT(*) AS review_count,
             COUNT(*) FILTER (WHERE list_contains(regexp_split_to_array(lower(review_str),
                              '[ \\t\\n\\x0B\\f\\r]'), 'good')) AS review_score
      FROM movie_review WHERE cid IS NOT NULL GROUP BY 1)
SELECT customer_id, b.first_purchase, b.last_purchase, COALESCE(b.invoices, 0) AS invoices,
       CAST(COALESCE(b.amount_spent, 0) AS DECIMAL(38,3)) AS amount_spent, h.country,
       COALESCE(r.review_count, 0) AS review_count, COALESCE(r.review_score, 0) AS review_score,
       CASE WHEN COALESCE(r.review_count, 0) <> 0
            THEN CAST(r.review_score AS DOUBLE) / r.review_count END AS positive_share
FROM b FULL JOIN r USING (customer_id) LEFT JOIN h USING (customer_id)
"""


# A gap of exactly thirty minutes stays in the session.
SESSION_GAP = dt.timedelta(minutes=30)


def sessions_from_points(points: DataFrame, gap: dt.timedelta = SESSION_GAP) -> DataFrame:
    """Sessions from (customer_id, invoice_date, invoice_number, amount, lines) points.

    An ordered scan per customer numbers the sessions (a new one where the
    time since the previous point exceeds ``gap``), splitting a heavy
    customer's history over several tasks; sessions are then plain groups.
    """
    # The invoice number breaks ties in time, so even many points at one
    # instant can be split between ranges.
    numbered = ordered_scan(points, ["customer_id"], ["invoice_date", "invoice_number"],
                            gap=("invoice_date", gap))
    return (numbered.groupBy("customer_id", F.col("run_changes").alias("_session"))
            .agg(F.min("invoice_date").alias("session_start"), F.max("invoice_date").alias("session_end"),
                 F.sum("lines").cast("bigint").alias("lines"),
                 F.count_distinct("invoice_number").alias("invoices"),
                 F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("amount"))
            .drop("_session"))


def session_points(purchases: DataFrame) -> DataFrame:
    """Purchase lines reduced to (customer, time, invoice) points with amount and line count."""
    return (_identified(purchases).where(F.col("invoice_date").isNotNull())
            .groupBy(_cust(), "invoice_date", "invoice_number")
            .agg(F.sum(line_amount()).cast(MONEY).alias("amount"), F.count(F.lit(1)).alias("lines")))


def customer_sessions(purchases: DataFrame, gap: dt.timedelta = SESSION_GAP) -> DataFrame:
    """Shopping sessions per customer: rows more than ``gap`` apart start a new session."""
    return sessions_from_points(session_points(purchases), gap)
