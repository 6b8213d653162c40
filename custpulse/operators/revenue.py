"""Revenue reports over the purchases table.

All money is the exact net sum of quantity x unit_price (returns reduce it).
Reports that need distinct counts next to sums first aggregate to invoice
grain, which is far smaller than line grain; the distinct counts then run
over that reduced set instead of expanding every purchase line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custpulse.config import checkpoint_root
from custpulse.functions.purchase import (
    MONEY, country_key, is_return_invoice, line_amount, month_start,
    net_sum, product_key)
from custpulse.operators.metrics import amount_spent_per_customer
from custpulse.operators.sequences import ordered_scan


def _ratio(num, den):
    """num / den as a double, NULL when den is 0 or NULL."""
    d = den.cast("double")
    return F.when(d != 0, num.cast("double") / d)


def invoice_totals(purchases: DataFrame) -> DataFrame:
    """One row per invoice: customer, earliest time, lines, units, net amount, return flag."""
    return (purchases.where(F.col("invoice_number").isNotNull())
            .groupBy("invoice_number")
            .agg(F.min("customer_id").alias("customer_id"),
                 F.min("invoice_date").alias("invoice_date"),
                 F.count(F.lit(1)).alias("lines"),
                 F.sum("quantity").cast("bigint").alias("units"),
                 net_sum().alias("amount"))
            .withColumn("is_return", F.coalesce(is_return_invoice(), F.lit(False))))


def _invoice_grain(purchases: DataFrame, *keys) -> DataFrame:
    """Pre-aggregate lines to (keys, invoice_number, customer_id) with partial sums."""
    return (purchases.groupBy(*keys, "invoice_number", "customer_id")
            .agg(F.sum(line_amount()).alias("_amount"), F.count(F.lit(1)).alias("_lines")))


def daily_revenue_by_country(purchases: DataFrame) -> DataFrame:
    """Net revenue, invoices, customers and lines per (day, normalised country)."""
    dated = (purchases.where(F.col("invoice_date").isNotNull())
             .select(F.to_date("invoice_date").alias("day"), country_key().alias("country"),
                     "invoice_number", "customer_id", "quantity", "unit_price"))
    return (_invoice_grain(dated, "day", "country")
            .groupBy("day", "country")
            .agg(F.coalesce(F.sum("_amount"), F.lit(0)).cast(MONEY).alias("revenue"),
                 F.count_distinct("invoice_number").alias("invoices"),
                 F.count_distinct("customer_id").alias("customers"),
                 F.sum("_lines").alias("lines")))


def monthly_revenue_rollup(purchases: DataFrame) -> DataFrame:
    """Revenue by (country, month) with per-country subtotals and a grand total.

    The base grain is aggregated first, so the rollup's row expansion runs over
    (country, month) groups rather than over purchase lines.
    """
    base = (purchases
            .groupBy(country_key().alias("country"), month_start(F.col("invoice_date")).alias("month"))
            .agg(F.sum(line_amount()).alias("_amount"), F.count(F.lit(1)).alias("_lines")))
    rolled = (base.rollup("country", "month")
              .agg(F.coalesce(F.sum("_amount"), F.lit(0)).cast(MONEY).alias("revenue"),
                   F.sum("_lines").cast("bigint").alias("lines"),
                   F.grouping_id().alias("_gid")))
    level = (F.when(F.col("_gid") == 0, "country_month")
             .when(F.col("_gid") == 1, "country").otherwise("total"))
    return rolled.select(level.alias("level"), "country", "month", "revenue", "lines")


def top_products_by_country(purchases: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the highest net revenue per country, ties at the cut kept.

    The window runs over (country, product) aggregates, whose size is bounded
    by the product catalogue, not by the number of purchase lines.
    """
    agg = (purchases.where(F.col("stock_code").isNotNull())
           .groupBy(country_key().alias("country"), product_key().alias("product"))
           .agg(F.sum(line_amount()).cast(MONEY).alias("revenue"))
           .where(F.col("revenue").isNotNull()))
    w = Window.partitionBy("country").orderBy(F.col("revenue").desc())
    return (agg.withColumn("rank", F.rank().over(w).cast("int"))
            .where(F.col("rank") <= k))


def top_k_with_ties(df: DataFrame, value_col: str, k: int) -> DataFrame:
    """Rows whose value ranks in the top k (descending), all ties at the cut kept.

    A distributed top-k (each partition keeps k rows, then a k-row merge) finds
    the cut value and a filter keeps every row at or above it.  Ranks come from
    the distinct kept values, of which there are at most k: rank(v) is 1 plus
    the rows with a greater value.  That table has a proven bound of k rows and
    is broadcast, so any number of rows tied at the cut is ranked in parallel.
    """
    # The input is checkpointed first: finding the cut and filtering both read
    # it, and it is an aggregate, far smaller than the data behind it.
    checkpoint_root(df.sparkSession)
    df = df.checkpoint()
    cut = df.orderBy(F.col(value_col).desc()).limit(k).select(F.min(value_col)).scalar()
    kept = df.where(F.col(value_col) >= cut)
    values = kept.groupBy(F.col(value_col).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    higher = F.sum("_n").over(Window.orderBy(F.col("_v").desc())
                              .rowsBetween(Window.unboundedPreceding, -1))
    ranks = values.select("_v", (F.coalesce(higher, F.lit(0)) + 1).cast("int").alias("rank"))
    return (kept.join(F.broadcast(ranks), kept[value_col] == ranks["_v"])
            .drop("_v"))


def top_customers_by_spend(purchases: DataFrame, k: int = 100) -> DataFrame:
    """The k customers with the highest net spend, ties at the cut kept."""
    spend = amount_spent_per_customer(purchases).select("customer_id", "amount_spent")
    return top_k_with_ties(spend, "amount_spent", k)


def country_share_of_revenue(purchases: DataFrame) -> DataFrame:
    """Net revenue per country key and its share of the table's net revenue."""
    per_country = (purchases.groupBy(country_key().alias("country"))
                   .agg(net_sum().alias("revenue")))
    total = F.sum("revenue").over(Window.partitionBy())
    return per_country.withColumn("share", _ratio(F.col("revenue"), total))


def month_over_month_revenue_growth(purchases: DataFrame) -> DataFrame:
    """Monthly revenue per country beside the previous calendar month's."""
    monthly = (purchases.where(F.col("invoice_date").isNotNull())
               .groupBy(country_key().alias("country"), month_start(F.col("invoice_date")).alias("month"))
               .agg(net_sum().alias("revenue")))
    prev = monthly.select(F.col("country").alias("p_country"),
                          F.add_months("month", 1).alias("p_month"),
                          F.col("revenue").alias("prev_revenue"))
    joined = monthly.join(prev, monthly["country"].eqNullSafe(prev["p_country"])
                          & (monthly["month"] == prev["p_month"]), "left")
    growth = F.when(F.col("prev_revenue") != 0,
                    (F.col("revenue") - F.col("prev_revenue")).cast("double")
                    / F.abs(F.col("prev_revenue")).cast("double"))
    return joined.select("country", "month", "revenue", "prev_revenue", growth.alias("growth"))


def sales_by_weekday_hour(purchases: DataFrame) -> DataFrame:
    """Net revenue, lines and invoices by weekday (1 = Monday) and hour."""
    timed = (purchases.where(F.col("invoice_date").isNotNull())
             .select((F.weekday("invoice_date") + 1).cast("int").alias("weekday"),
                     F.hour("invoice_date").cast("int").alias("hour"),
                     "invoice_number", "customer_id", "quantity", "unit_price"))
    return (_invoice_grain(timed, "weekday", "hour")
            .groupBy("weekday", "hour")
            .agg(F.coalesce(F.sum("_amount"), F.lit(0)).cast(MONEY).alias("revenue"),
                 F.sum("_lines").alias("lines"),
                 F.count_distinct("invoice_number").alias("invoices")))


def basket_size_distribution(purchases: DataFrame) -> DataFrame:
    """Histogram: number of invoices having each line count."""
    sizes = (purchases.where(F.col("invoice_number").isNotNull())
             .groupBy("invoice_number").agg(F.count(F.lit(1)).alias("lines_per_invoice")))
    return sizes.groupBy("lines_per_invoice").agg(F.count(F.lit(1)).alias("invoices"))


def anonymous_sales_share(purchases: DataFrame) -> DataFrame:
    """Per country: net revenue, the part without a customer id, and its share."""
    anon = F.col("customer_id").isNull()
    agg = (purchases.groupBy(country_key().alias("country"))
           .agg(net_sum().alias("revenue"),
                net_sum(F.when(anon, line_amount())).alias("anonymous_revenue"),
                F.count_if(anon).alias("anonymous_lines")))
    return agg.withColumn("anonymous_share", _ratio(F.col("anonymous_revenue"), F.col("revenue")))


def customer_home_country(purchases: DataFrame) -> DataFrame:
    """Each identified customer's home country key: the key of most of its rows.

    Ties go to the smallest key; a NULL key counts as a key sorting last.  Two
    aggregates, both with map-side combining, so a heavy customer costs no
    more than a light one.
    """
    counts = (purchases.where(F.col("customer_id").isNotNull())
              .groupBy(F.col("customer_id").cast("bigint").alias("customer_id"),
                       country_key().alias("country"))
              .agg(F.count(F.lit(1)).alias("_n")))
    order = F.struct((-F.col("_n")).alias("n"), F.col("country").isNull().alias("nul"),
                     F.col("country").alias("k"))
    return counts.groupBy("customer_id").agg(F.min_by("country", order).alias("country"))


def customer_spend_rank_in_country(purchases: DataFrame) -> DataFrame:
    """Dense rank of net spend (high to low) among customers of the same home country."""
    spend = amount_spent_per_customer(purchases).select("customer_id", "amount_spent")
    located = customer_home_country(purchases).join(spend, "customer_id")
    # Dense rank = number of distinct amounts seen so far in descending order;
    # the ordered scan splits a country holding most customers over many tasks.
    ranked = ordered_scan(located, ["country"], [F.col("amount_spent").desc(), F.col("customer_id")],
                          change_cols=["amount_spent"])
    return ranked.select("customer_id", "country", "amount_spent",
                         F.col("run_changes").cast("int").alias("spend_rank"))


# DuckDB statements stating what the reports above return, over views named
# after the tables.  Tests compare the Spark jobs with them.
INVOICE_TOTALS_SQL = """
SELECT invoice_number, MIN(customer_id) AS customer_id, MIN(invoice_date) AS invoice_date,
       COUNT(*) AS lines, CAST(SUM(quantity) AS BIGINT) AS units,
       CAST(COALESCE(SUM(quantity * unit_price), 0) AS DECIMAL(38,3)) AS amount,
       starts_with(invoice_number, 'C') AS is_return
FROM user_purchase WHERE invoice_number IS NOT NULL GROUP BY invoice_number
"""

DAILY_REVENUE_BY_COUNTRY_SQL = """
SELECT CAST(invoice_date AS DATE) AS day, lower(trim(country, ' ')) AS country,
       CAST(COALESCE(SUM(quantity * unit_price), 0) AS DECIMAL(38,3)) AS revenue,
       COUNT(DISTINCT invoice_number) AS invoices, COUNT(DISTINCT customer_id) AS customers,
       COUNT(*) AS lines
FROM user_purchase WHERE invoice_date IS NOT NULL GROUP BY 1, 2
"""

MONTHLY_REVENUE_ROLLUP_SQL = """
WITH b AS (SELECT lower(trim(country, ' ')) AS country,
                  CAST(date_trunc('month', invoice_date) AS DATE) AS month,
                  quantity * unit_price AS amt FROM user_purchase)
SELECT 'country_month' AS level, country, month,
       CAST(COALESCE(SUM(amt), 0) AS DECIMAL(38,3)) AS revenue, COUNT(*) AS lines
FROM b GROUP BY country, month
UNION ALL
SELECT 'country', country, NULL, CAST(COALESCE(SUM(amt), 0) AS DECIMAL(38,3)), COUNT(*)
FROM b GROUP BY country
UNION ALL
SELECT 'total', NULL, NULL, CAST(COALESCE(SUM(amt), 0) AS DECIMAL(38,3)), COUNT(*) FROM b
"""

TOP_PRODUCTS_BY_COUNTRY_SQL = """
WITH a AS (SELECT lower(trim(country, ' ')) AS country, upper(trim(stock_code, ' ')) AS product,
                  CAST(SUM(quantity * unit_price) AS DECIMAL(38,3)) AS revenue
           FROM user_purchase WHERE stock_code IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY country ORDER BY revenue DESC) AS INT) AS rank
      FROM a WHERE revenue IS NOT NULL)
SELECT * FROM r WHERE rank <= 10
"""

TOP_CUSTOMERS_BY_SPEND_SQL = """
WITH s AS (SELECT CAST(customer_id AS BIGINT) AS customer_id,
                  CAST(COALESCE(SUM(quantity * unit_price), 0) AS DECIMAL(38,9)) AS amount_spent
           FROM user_purchase WHERE customer_id IS NOT NULL GROUP BY 1),
r AS (SELECT *, CAST(rank() OVER (ORDER BY amount_spent DESC) AS INT) AS rank FROM s)
SELECT * FROM r WHERE rank <= 100
"""

COUNTRY_SHARE_OF_REVENUE_SQL = """
WITH a AS (SELECT lower(trim(country, ' ')) AS country,
                  CAST(COALESCE(SUM(quantity * unit_price), 0) AS DECIMAL(38,3)) AS revenue
           FROM user_purchase GROUP BY 1)
SELECT country, revenue,
       CASE WHEN SUM(revenue) OVER () <> 0
            THEN CAST(revenue AS DOUBLE) / CAST(SUM(revenue) OVER () AS DOUBLE) END AS share
FROM a
"""

MONTH_OVER_MONTH_REVENUE_GROWTH_SQL = """
WITH m AS (SELECT lower(trim(country, ' ')) AS country,
                  CAST(date_trunc('month', invoice_date) AS DATE) AS month,
                  CAST(COALESCE(SUM(quantity * unit_price), 0) AS DECIMAL(38,3)) AS revenue
           FROM user_purchase WHERE invoice_date IS NOT NULL GROUP BY 1, 2)
SELECT a.country, a.month, a.revenue, b.revenue AS prev_revenue,
       CASE WHEN b.revenue <> 0
            THEN CAST(a.revenue - b.revenue AS DOUBLE) / CAST(abs(b.revenue) AS DOUBLE) END AS growth
FROM m a LEFT JOIN m b
  ON a.country IS NOT DISTINCT FROM b.country AND b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)
"""

SALES_BY_WEEKDAY_HOUR_SQL = """
SELECT CAST(isodow(invoice_date) AS INT) AS weekday, CAST(hour(invoice_date) AS INT) AS hour,
       CAST(COALESCE(SUM(quantity * unit_price), 0) AS DECIMAL(38,3)) AS revenue,
       COUNT(*) AS lines, COUNT(DISTINCT invoice_number) AS invoices
FROM user_purchase WHERE invoice_date IS NOT NULL GROUP BY 1, 2
"""

BASKET_SIZE_DISTRIBUTION_SQL = """
SELECT lines_per_invoice, COUNT(*) AS invoices
FROM (SELECT invoice_number, COUNT(*) AS lines_per_invoice FROM user_purchase
      WHERE invoice_number IS NOT NULL GROUP BY 1) GROUP BY 1
"""

ANONYMOUS_SALES_SHARE_SQL = """
WITH a AS (SELECT lower(trim(country, ' ')) AS country,
                  CAST(COALESCE(SUM(quantity * unit_price), 0) AS DECIMAL(38,3)) AS revenue,
                  CAST(COALESCE(SUM(CASE WHEN customer_id IS NULL THEN quantity * unit_price END), 0)
                       AS DECIMAL(38,3)) AS anonymous_revenue,
                  COUNT(*) FILTER (WHERE customer_id IS NULL) AS anonymous_lines
           FROM user_purchase GROUP BY 1)
SELECT *, CASE WHEN revenue <> 0 THEN CAST(anonymous_revenue AS DOUBLE) / CAST(revenue AS DOUBLE) END
          AS anonymous_share FROM a
"""

CUSTOMER_HOME_COUNTRY_SQL = """
WITH c AS (SELECT customer_id, lower(trim(country, ' ')) AS country, COUNT(*) AS n
           FROM user_purchase WHERE customer_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_id
                                   ORDER BY n DESC, country ASC NULLS LAST) AS rn FROM c)
SELECT CAST(customer_id AS BIGINT) AS customer_id, country FROM r WHERE rn = 1
"""

CUSTOMER_SPEND_RANK_IN_COUNTRY_SQL = f"""
WITH h AS ({CUSTOMER_HOME_COUNTRY_SQL}),
s AS (SELECT CAST(customer_id AS BIGINT) AS customer_id,
             CAST(COALESCE(SUM(quantity * unit_price), 0) AS DECIMAL(38,9)) AS amount_spent
      FROM user_purchase WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT h.customer_id, h.country, s.amount_spent,
       CAST(dense_rank() OVER (PARTITION BY h.country ORDER BY s.amount_spent DESC) AS INT) AS spend_rank
FROM h JOIN s USING (customer_id)
"""
