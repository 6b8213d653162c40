"""Which sale a returned item came from: an as-of join within customer and product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custpulse.functions.purchase import product_key
from custpulse.operators.sequences import ordered_scan


def trace_returns_to_sales(purchases: DataFrame) -> DataFrame:
    """Each returned line with the customer's latest earlier sale of the same product.

    Sales and returns of a customer and product are put in order of time, a sale before
    a return of the same moment, and every return takes the last sale before it.  Of
    sales at one time the greatest invoice number counts, then the greatest price.  A
    heavy customer's lines are spread over many tasks.  Returns without customer, product,
    time or earlier sale have NULLs; one sale may serve several returns.
    """
    lines = purchases.where("quantity != 0").select(
        "invoice_number", product_key().alias("product"), "customer_id", "quantity", "invoice_date", "unit_price")
    known = F.col("customer_id").isNotNull() & F.col("product").isNotNull() & F.col("invoice_date").isNotNull()
    is_return = F.col("quantity") < 0
    sale = F.when(~is_return, F.struct("invoice_number", "invoice_date", "unit_price"))
    # The last column tells repeated rows apart, so that any number of them can be spread.
    order = ["invoice_date", is_return, "invoice_number", "unit_price", "copy"]
    scanned = ordered_scan(lines.where(known).withColumns({"sale": sale, "copy": F.monotonically_increasing_id()}),
                           ["customer_id", "product"], order, last_cols=["sale"])
    traced = scanned.where(is_return).select(
        *lines.columns, F.col("last_sale.invoice_number").alias("sale_invoice_number"),
        F.col("last_sale.invoice_date").alias("sale_date"), F.col("last_sale.unit_price").alias("sale_unit_price"),
        F.datediff(F.to_date("invoice_date"), F.to_date("last_sale.invoice_date")).alias("days_since_sale"))
    return traced.unionByName(lines.where(is_return & ~known), allowMissingColumns=True)


TRACE_RETURNS_TO_SALES_SQL = """
WITH l AS (SELECT row_number() OVER () AS id, invoice_number, upper(trim(stock_code, ' ')) AS product, customer_id,
                  quantity, invoice_date, unit_price FROM user_purchase),
s AS (SELECT r.id, s.invoice_number AS sale_invoice_number, s.invoice_date AS sale_date, s.unit_price AS sale_unit_price
      FROM l r JOIN l s ON r.customer_id = s.customer_id AND r.product = s.product AND s.invoice_date <= r.invoice_date
      WHERE r.quantity < 0 AND s.quantity > 0
      QUALIFY row_number() OVER (PARTITION BY r.id ORDER BY s.invoice_date DESC, s.invoice_number DESC NULLS LAST,
                                                            s.unit_price DESC NULLS LAST) = 1)
SELECT l.* EXCLUDE (id), s.* EXCLUDE (id), CAST(date_diff('day', sale_date, invoice_date) AS INTEGER) AS days_since_sale
FROM l LEFT JOIN s USING (id) WHERE quantity < 0
"""
