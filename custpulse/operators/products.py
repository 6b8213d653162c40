"""The product list behind the bare stock codes of purchase lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custpulse.functions.purchase import product_key


def product_catalogue(purchases: DataFrame) -> DataFrame:
    """Per product: its most frequent name, the number of names, selling period, latest price.

    Case and outer spaces of codes and names don't matter.  Lines are first counted by
    product and name, so that a best seller reaches one task as one row per name.  Sales
    are lines with a positive quantity and a time; the latest price is the highest price
    above 0 at the latest time that has one.
    """
    name = F.upper(F.trim("detail"))
    sold_at = F.when(F.col("quantity") > 0, F.col("invoice_date"))
    priced = F.when(sold_at.isNotNull() & (F.col("unit_price") > 0), F.struct("invoice_date", "unit_price"))
    by_name = (purchases.where(F.col("stock_code").isNotNull())
               .groupBy(product_key().alias("product"), F.when(name != "", name).alias("name"))
               .agg(F.count(F.lit(1)).alias("lines"), F.min(sold_at).alias("first_sold"),
                    F.max(sold_at).alias("last_sold"), F.max(priced).alias("latest")))
    # The least of (-lines, name): most lines, then the first name.
    usual = F.when(F.col("name").isNotNull(), F.struct((-F.col("lines")).alias("fewer"), "name"))
    return (by_name.groupBy("product")
            .agg(F.min(usual)["name"].alias("name"), F.count("name").alias("names"), F.min("first_sold").alias("first_sold"),
                 F.max("last_sold").alias("last_sold"), F.max("latest")["unit_price"].alias("latest_price")))


PRODUCT_CATALOGUE_SQL = """
WITH l AS (SELECT upper(trim(stock_code, ' ')) AS product, NULLIF(upper(trim(detail, ' ')), '') AS name,
                  CASE WHEN quantity > 0 THEN invoice_date END AS sold_at, unit_price
           FROM user_purchase WHERE stock_code IS NOT NULL),
n AS (SELECT product, name FROM l WHERE name IS NOT NULL GROUP BY 1, 2
      QUALIFY row_number() OVER (PARTITION BY product ORDER BY COUNT(*) DESC, name) = 1),
p AS (SELECT product, unit_price AS latest_price FROM l WHERE sold_at IS NOT NULL AND unit_price > 0
      QUALIFY row_number() OVER (PARTITION BY product ORDER BY sold_at DESC, unit_price DESC) = 1)
SELECT product, any_value(n.name) AS name, COUNT(DISTINCT l.name) AS names, MIN(sold_at) AS first_sold,
       MAX(sold_at) AS last_sold, any_value(latest_price) AS latest_price
FROM l LEFT JOIN n USING (product) LEFT JOIN p USING (product) GROUP BY product
"""
