"""Purchase-line expressions shared by the reports.

Money is exact: ``quantity * unit_price`` is int x decimal(8,3), which Spark
types as decimal(19,3); sums of it are decimal(29,3) and never pass through
floating point.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,3)"
METRIC_MONEY = "decimal(38,9)"


def line_amount(quantity: Column | None = None, unit_price: Column | None = None) -> Column:
    """quantity x unit_price, NULL when either factor is NULL (adds 0 to sums)."""
    q = quantity if quantity is not None else F.col("quantity")
    p = unit_price if unit_price is not None else F.col("unit_price")
    return q * p


def net_sum(amount: Column | None = None, money_type: str = MONEY) -> Column:
    """Exact sum of line amounts, 0 when no line has both factors."""
    a = amount if amount is not None else line_amount()
    return F.coalesce(F.sum(a), F.lit(0)).cast(money_type)


def country_key(country: Column | None = None) -> Column:
    """Country spelling normalised: surrounding spaces removed, lower case."""
    c = country if country is not None else F.col("country")
    return F.lower(F.trim(c))


def product_key(stock_code: Column | None = None) -> Column:
    """Product code normalised: surrounding spaces removed, upper case."""
    s = stock_code if stock_code is not None else F.col("stock_code")
    return F.upper(F.trim(s))


def is_return_invoice(invoice_number: Column | None = None) -> Column:
    """Return invoices start with an upper-case C."""
    i = invoice_number if invoice_number is not None else F.col("invoice_number")
    return i.startswith("C")


def month_start(ts: Column) -> Column:
    return F.trunc(ts, "month")
