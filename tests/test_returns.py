"""Returns traced to sales against a search through all sales."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from custpulse.operators.returns import trace_returns_to_sales
from custpulse.schemas import USER_PURCHASE

START = dt.datetime(2021, 3, 1, 22)


def by_search(lines):
    """Every return with its sale; NULL sorts lowest among invoice numbers and prices."""
    def low(value):
        return (value is not None, value or "" if isinstance(value, str) else value or 0)

    out = []
    for number, code, _, quantity, at, price, customer, _ in lines:
        if quantity is None or quantity >= 0:
            continue
        product = code and code.strip(" ").upper()
        sales = [s for s in lines if None not in (customer, code, at, s[1], s[3], s[4]) and s[3] > 0 and s[6] == customer
                 and s[1].strip(" ").upper() == product and s[4] <= at]
        sale = max(sales, key=lambda s: (s[4], low(s[0]), low(s[5])), default=None)
        out.append((number, product, customer, quantity, at, price,
                    *((sale[0], sale[4], sale[5], (at.date() - sale[4].date()).days) if sale else (None,) * 4)))
    return sorted(out, key=repr)


def test_returns_equal_a_search_with_ties_nulls_and_a_heavy_customer(spark):
    draw = random.Random(8)
    lines = []
    for _ in range(1500):
        lines.append((draw.choice(["5", "10", "9", None]), draw.choice(["a", " A", "b", "b ", None]), None,
                      draw.choice([-2, -1, 0, 1, 3, 4, None]),
                      draw.choice([None, START + dt.timedelta(hours=draw.randint(0, 60))]) if draw.random() < 0.1
                      else START + dt.timedelta(hours=draw.randint(0, 200)),
                      draw.choice([Decimal("1.500"), Decimal("2.000"), None]), draw.choice([1, 1, 1, 1, 2, 3, None]), None))
    lines += lines[:100]
    found = trace_returns_to_sales(spark.createDataFrame(lines, USER_PURCHASE))
    assert sorted(map(tuple, found.collect()), key=repr) == by_search(lines)


def test_no_purchases(spark):
    assert trace_returns_to_sales(spark.createDataFrame([], USER_PURCHASE)).count() == 0
