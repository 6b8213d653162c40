"""Approximate and sampled reports: cheap answers with bounded error.

Sketches keep a fixed-size state per group (HyperLogLog++ registers, a
quantile summary), so memory per group does not grow with the data and
partial states merge across partitions before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custpulse.functions.purchase import country_key, is_return_invoice, month_start, net_sum, product_key

# Logarithm of the registers a HyperLogLog sketch may use.  Small groups are kept
# as lists of hashes, so counts below a hundred come out exact.
DISTINCT_LOG_REGISTERS = 14

# percentile_approx accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10000


def approx_distinct_customers_by_country_month(purchases: DataFrame,
                                               log_registers: int = DISTINCT_LOG_REGISTERS) -> DataFrame:
    """Estimated distinct buyers per (country key, month)."""
    return (purchases.where(F.col("customer_id").isNotNull() & F.col("invoice_date").isNotNull())
            .groupBy(country_key().alias("country"), month_start(F.col("invoice_date")).alias("month"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", log_registers)).cast("double").alias("approx_customers")))


def located_invoices(purchases: DataFrame) -> DataFrame:
    """Amount of each non-return invoice with the country key of its first line by
    (invoice_date, stock_code), NULLs last."""
    order = F.struct(F.col("invoice_date").isNull(), F.col("invoice_date"),
                     F.col("stock_code").isNull(), F.col("stock_code"))
    return (purchases.where(F.col("invoice_number").isNotNull())
            .groupBy("invoice_number")
            .agg(F.min_by(country_key(), order).alias("country"), net_sum().cast("double").alias("amount"))
            .where(~F.coalesce(is_return_invoice(), F.lit(False))))


def approx_invoice_value_quantiles(purchases: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate p50, p90, p99 of non-return invoice amounts per invoice country."""
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (located_invoices(purchases).groupBy("country")
            .agg(F.count(F.lit(1)).alias("invoices"), q.alias("_q"))
            .select("country", "invoices",
                    F.col("_q")[0].cast("double").alias("p50"),
                    F.col("_q")[1].cast("double").alias("p90"),
                    F.col("_q")[2].cast("double").alias("p99")))


def approx_top_stock_codes(purchases: DataFrame, k: int = 20) -> DataFrame:
    """The k products on the most purchase lines.

    Counting uses a hash aggregate with map-side combining, a single pass
    over the lines whose shuffle carries one partial count per product and
    partition; the counts are therefore exact, well inside the allowed error.
    The top k are taken with a distributed top-k, ties broken by product.
    """
    counts = (purchases.where(F.col("stock_code").isNotNull())
              .groupBy(product_key().alias("product"))
              .agg(F.count(F.lit(1)).alias("approx_lines")))
    return counts.orderBy(F.col("approx_lines").desc(), F.col("product")).limit(k)


def sampled_purchases_by_country(purchases: DataFrame, per_country: int = 100,
                                 seed: int = 42) -> DataFrame:
    """A stratified Bernoulli sample: about per_country lines from every country key.

    Each stratum's inclusion probability is min(1, per_country / stratum
    size), so small countries are kept whole and large ones thinned;
    ``sample_weight`` (1 / probability) turns sample sums into unbiased
    estimates of the full table's totals.  The per-country sizes are an
    aggregate with one row per country key; adaptive execution broadcasts it
    when its measured size allows.
    """
    keyed = purchases.withColumn("country_key", country_key())
    sizes = (keyed.groupBy(F.col("country_key").alias("_stratum"))
             .agg(F.count(F.lit(1)).alias("_stratum_rows")))
    prob = F.least(F.lit(1.0), F.lit(float(per_country)) / F.col("_stratum_rows"))
    with_prob = keyed.join(sizes, F.col("country_key").eqNullSafe(F.col("_stratum")))
    return (with_prob.where(F.rand(seed) < prob)
            .select(*purchases.columns, "country_key", (1.0 / prob).alias("sample_weight")))


# DuckDB statement of the exact top products (the job's counts are exact).
APPROX_TOP_STOCK_CODES_SQL = """
SELECT upper(trim(stock_code, ' ')) AS product, COUNT(*) AS approx_lines
FROM user_purchase WHERE stock_code IS NOT NULL
GROUP BY 1 ORDER BY approx_lines DESC, product LIMIT 20
"""
