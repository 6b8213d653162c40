"""Customer activity over time: rolling active customers, and spend around the first review."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custpulse.functions.purchase import line_amount, net_sum
from custpulse.functions.text import positive_label
from custpulse.operators.metrics import POSITIVE_LABEL_SQL

ACTIVITY_WINDOWS = (1, 7, 28)


def active_customers_rolling(purchases: DataFrame, reviews: DataFrame) -> DataFrame:
    """Distinct customers active within 1, 7 and 28 days up to each calendar day.

    Buying, returning and reviewing count alike.  A day of activity keeps its customer
    active for as many days as the window has, or until the customer's next such day, so
    every customer enters and leaves a window once per stretch.  Counting these steps per
    day needs no copy of a customer for each day of a window.
    """
    days = (purchases.select("customer_id", F.to_date("invoice_date").alias("day"))
            .unionByName(reviews.select(F.col("cid").alias("customer_id"), F.col("feed_date").alias("day")))
            .dropna().distinct())
    following = F.lead("day").over(Window.partitionBy("customer_id").orderBy("day"))
    names = [f"active_{n}" for n in ACTIVITY_WINDOWS]
    entered = F.struct(F.col("day"), *[F.lit(1).alias(name) for name in names])
    left = [F.struct(F.least(F.date_add("day", n), "next_day").alias("day"),
                     *[F.lit(-1 if m == n else 0).alias(name) for m, name in zip(ACTIVITY_WINDOWS, names)])
            for n in ACTIVITY_WINDOWS]
    steps = (days.withColumn("next_day", following).select(F.inline(F.array(entered, *left)))
             .groupBy("day").agg(*[F.sum(name).alias(name) for name in names]))
    calendar = (days.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first IS NOT NULL")
                .select(F.explode(F.sequence("first", "last")).alias("day")))
    # One row per calendar day is left, so a single ordered pass is enough.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = calendar.join(steps, "day", "left").select(
        "day", *[F.coalesce(F.sum(name).over(so_far), F.lit(0)).cast("bigint").alias(name) for name in names])
    return counts.withColumn("stickiness", F.try_divide(F.col("active_1").cast("double"), F.col("active_28").cast("double")))


def spend_around_first_review(purchases: DataFrame, reviews: DataFrame, run_date: dt.date,
                              days_before: int = 28, days_after: int = 7) -> DataFrame:
    """Buyers and spend per day before and after customers' first review.

    Customers count if they bought anything and all ``days_after`` days lie before the run
    date.  They are split by whether any review of their first day was positive.  Days on
    which nobody bought have a row as well.
    """
    # The least pair is the earliest day, with a positive review before others.
    opening = F.min(F.struct("feed_date", F.when(positive_label(F.col("review_str")) == "1", 0).otherwise(1).alias("other")))
    reviewers = (reviews.where("cid IS NOT NULL AND feed_date IS NOT NULL").groupBy(F.col("cid").alias("customer_id"))
                 .agg(opening.alias("opening"))
                 .select("customer_id", F.col("opening.feed_date").alias("first_day"),
                         F.when(F.col("opening.other") == 0, "1").otherwise("0").alias("first_label"))
                 .where(F.col("first_day") < F.lit(run_date - dt.timedelta(days=days_after))))
    spent = (purchases.where("customer_id IS NOT NULL").groupBy("customer_id", F.to_date("invoice_date").alias("day"))
             .agg(net_sum(line_amount()).alias("amount")))
    bought = spent.join(reviewers, "customer_id").withColumn("day_offset", F.datediff("day", "first_day"))
    per_day = (bought.where(F.col("day_offset").between(-days_before, days_after)).groupBy("first_label", "day_offset")
               .agg(F.count(F.lit(1)).alias("buyers"), F.sum("amount").alias("amount")))
    per_label = (bought.groupBy("first_label").agg(F.count_distinct("customer_id").alias("customers"))
                 .withColumn("day_offset", F.explode(F.sequence(F.lit(-days_before), F.lit(days_after)))))
    amount = F.coalesce("amount", F.lit(0)).cast("decimal(38,3)")
    return per_label.join(per_day, ["first_label", "day_offset"], "left").select(
        "first_label", "day_offset", "customers", F.coalesce("buyers", F.lit(0)).alias("buyers"), amount.alias("amount_spent"),
        (amount.cast("double") / F.col("customers")).alias("amount_per_customer"))


ACTIVE_CUSTOMERS_ROLLING_SQL = """
WITH a AS (SELECT customer_id AS c, CAST(invoice_date AS DATE) AS d FROM user_purchase
           WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL
           UNION SELECT cid, feed_date FROM movie_review WHERE cid IS NOT NULL AND feed_date IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS day FROM a)
SELECT day, count(DISTINCT c) FILTER (WHERE d = day) AS active_1, count(DISTINCT c) FILTER (WHERE d > day - 7) AS active_7,
       count(DISTINCT c) AS active_28, CAST(active_1 AS DOUBLE) / nullif(active_28, 0) AS stickiness
FROM days LEFT JOIN a ON d <= day AND d > day - 28 GROUP BY day
"""

SPEND_AROUND_FIRST_REVIEW_SQL = f"""
WITH r AS (SELECT cid, feed_date, {POSITIVE_LABEL_SQL} AS label FROM movie_review WHERE cid IS NOT NULL),
f AS (SELECT cid, feed_date AS first_day, max(label) AS first_label FROM r
      WHERE feed_date = (SELECT min(feed_date) FROM r o WHERE o.cid = r.cid) GROUP BY ALL),
c AS (SELECT * FROM f WHERE first_day <= DATE '2021-10-21' AND cid IN (SELECT customer_id FROM user_purchase)),
g AS (SELECT first_label, count(*) AS customers, unnest(range(-28, 8)) AS day_offset FROM c GROUP BY 1),
p AS (SELECT first_label, CAST(invoice_date AS DATE) - first_day AS day_offset, count(DISTINCT cid) AS buyers,
             sum(quantity * unit_price) AS amount
      FROM c JOIN user_purchase ON customer_id = cid GROUP BY 1, 2)
SELECT first_label, CAST(day_offset AS INTEGER) AS day_offset, customers, coalesce(buyers, 0) AS buyers,
       CAST(coalesce(amount, 0) AS DECIMAL(38, 3)) AS amount_spent, CAST(amount_spent AS DOUBLE) / customers AS amount_per_customer
FROM g LEFT JOIN p USING (first_label, day_offset)
"""
