"""Activity reports on a few customers whose figures are counted by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from custpulse.operators.activity import active_customers_rolling, spend_around_first_review
from custpulse.schemas import MOVIE_REVIEW, USER_PURCHASE


def bought(customer, day, quantity=1, price="2.000"):
    at = day and dt.datetime.combine(day, dt.time(23, 59))
    return ("1", "A", None, quantity, at, price and Decimal(price), customer, None)


def test_a_customer_stays_active_for_the_length_of_each_window(spark):
    start = dt.date(2021, 3, 1)
    day = lambda n: start + dt.timedelta(days=n)
    purchases = spark.createDataFrame([bought(1, day(0)), bought(1, day(0)), bought(1, day(3)), bought(None, day(1)), bought(4, None)],
                                      USER_PURCHASE)
    reviews = spark.createDataFrame([(2, "x", 1, day(3)), (2, "x", 2, day(40)), (None, "x", 3, day(90))], MOVIE_REVIEW)
    rows = {(r.day - start).days: tuple(r)[1:] for r in active_customers_rolling(purchases, reviews).collect()}
    assert sorted(rows) == list(range(41))
    assert rows[0] == (1, 1, 1, 1.0)
    assert rows[2] == (0, 1, 1, 0.0)
    assert rows[3] == (2, 2, 2, 1.0)
    assert rows[9] == (0, 2, 2, 0.0)
    assert rows[10] == rows[30] == (0, 0, 2, 0.0)
    assert rows[31] == (0, 0, 0, None)
    assert rows[40] == (1, 1, 1, 1.0)


def test_spend_is_counted_from_the_first_review(spark):
    first = dt.date(2021, 10, 21)
    day = lambda n: first + dt.timedelta(days=n)
    purchases = spark.createDataFrame(
        [bought(1, day(-28), 3), bought(1, day(-28), -1), bought(1, day(-29), 9), bought(1, day(7), 1, None), bought(2, None),
         bought(3, day(0)), bought(4, day(1))], USER_PURCHASE)
    reviews = spark.createDataFrame(
        [(1, "bad", 1, day(0)), (1, "so good", 2, day(0)), (2, "good", 3, day(-5)), (3, "bad", 4, day(1)), (4, "bad", 5, day(-9)),
         (4, "good", 6, day(-8)), (5, "good", 7, day(-9))], MOVIE_REVIEW)
    rows = {(r.first_label, r.day_offset): tuple(r)[2:]
            for r in spend_around_first_review(purchases, reviews, dt.date(2021, 10, 29)).collect()}
    assert sorted(rows) == [(label, n) for label in "01" for n in range(-28, 8)]
    spent = {key: row for key, row in rows.items() if row[1]}
    assert spent == {("1", -28): (2, 1, Decimal("4.000"), 2.0), ("1", 7): (2, 1, Decimal("0.000"), 0.0)}
    assert rows["0", 0] == (1, 0, Decimal("0.000"), 0.0)


def test_no_rows(spark):
    empty = spark.createDataFrame([], USER_PURCHASE), spark.createDataFrame([], MOVIE_REVIEW)
    assert active_customers_rolling(*empty).count() == 0
    assert spend_around_first_review(*empty, dt.date(2021, 10, 29)).count() == 0
