"""The customer behaviour metric and its two halves.

``user_behavior_metric`` = per customer: net spend from purchases, positive
and total reviews from the classified reviews, stamped with the run date.

Plan shape: each side is reduced to one row per customer by a partial + final
hash aggregate (the map-side partial step absorbs heavy customers), and only
then are the two sides joined.  Joining first would multiply every measure by
the other side's row count.  Both aggregates hash-partition on the same
``customer_id`` expression, so the join reuses that partitioning and the whole
job costs two shuffles.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custpulse.functions.purchase import METRIC_MONEY, line_amount, net_sum
from custpulse.functions.text import positive_label
from custpulse.schemas import METRIC_COLUMNS

DEFAULT_RUN_DATE = dt.date(2021, 10, 29)


def _as_date(run_date) -> dt.date:
    if run_date is None:
        return None
    if isinstance(run_date, str):
        return dt.date.fromisoformat(run_date)
    return run_date


def classify_reviews(reviews: DataFrame, text_col: str = "review_str",
                     keep: tuple[str, ...] = ("cid",)) -> DataFrame:
    """One row per review: the kept columns and the '1'/'0' positive label.

    A single projection with no shuffle; repeated rows are different reviews
    and all survive.
    """
    return reviews.select(*keep, positive_label(F.col(text_col)).alias("positive_review"))


def amount_spent_per_customer(purchases: DataFrame) -> DataFrame:
    """Net spend and line count per non-NULL customer_id (customer 0 included)."""
    return (purchases
            .where(F.col("customer_id").isNotNull())
            .groupBy(F.col("customer_id").cast("bigint").alias("customer_id"))
            .agg(net_sum(line_amount(), METRIC_MONEY).alias("amount_spent"),
                 F.count(F.lit(1)).alias("line_count")))


def review_score_per_customer(classified: DataFrame, id_col: str = "cid") -> DataFrame:
    """Positive ('1') and total review rows per non-NULL reviewer id."""
    return (classified
            .where(F.col(id_col).isNotNull())
            .groupBy(F.col(id_col).cast("bigint").alias("customer_id"))
            .agg(F.count_if(F.col("positive_review") == "1").cast("bigint").alias("review_score"),
                 F.count(F.lit(1)).alias("review_count")))


def user_behavior_metric(purchases: DataFrame, classified: DataFrame,
                         run_date=DEFAULT_RUN_DATE, how: str = "inner") -> DataFrame:
    """Aggregate both sides per customer, join them and stamp the run date.

    ``how`` is ``inner`` (customers who bought and reviewed), ``left`` (every
    buyer) or ``full`` (every buyer or reviewer); a missing side's measures
    become 0.  ``run_date=None`` stamps ``current_date()``.
    """
    if how not in ("inner", "left", "full"):
        raise ValueError("how must be inner, left or full")
    spend = amount_spent_per_customer(purchases).select("customer_id", "amount_spent")
    reviews = review_score_per_customer(classified)
    joined = spend.join(reviews, "customer_id", how)
    date_col = (F.lit(_as_date(run_date)) if run_date is not None else F.current_date())
    return joined.select(
        F.col("customer_id"),
        F.coalesce(F.col("amount_spent"), F.lit(0).cast(METRIC_MONEY)).cast(METRIC_MONEY).alias("amount_spent"),
        F.coalesce(F.col("review_score"), F.lit(0)).cast("bigint").alias("review_score"),
        F.coalesce(F.col("review_count"), F.lit(0)).cast("bigint").alias("review_count"),
        date_col.cast("date").alias("insert_date"),
    ).select(*METRIC_COLUMNS)


def required_null_counts(df: DataFrame, columns=None) -> dict[str, int]:
    """Count NULLs of every required column in one aggregate (one pass, one row back)."""
    cols = list(columns or df.columns)
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols]).first()
    return {c: int(row[c]) for c in cols}


def assert_no_nulls(df: DataFrame, columns=None) -> None:
    """Fail when any required column holds a NULL; nothing is written before this."""
    bad = {c: n for c, n in required_null_counts(df, columns).items() if n}
    if bad:
        raise ValueError(f"required columns contain NULLs: {bad}")


# DuckDB statements stating what the metric jobs return, over views named
# after the tables.  The label is the whitespace-split keyword test, with the
# whitespace class spelled out (space, tab, LF, VT, FF, CR).
POSITIVE_LABEL_SQL = (
    "CASE WHEN list_contains(regexp_split_to_array(lower(review_str), '[ \\t\\n\\x0B\\f\\r]'), "
    "'good') THEN '1' ELSE '0' END")

CLASSIFY_MOVIE_REVIEWS_SQL = f"""
SELECT cid, {POSITIVE_LABEL_SQL} AS positive_review FROM movie_review
"""

AMOUNT_SPENT_PER_CUSTOMER_SQL = """
SELECT CAST(customer_id AS BIGINT) AS customer_id,
       CAST(COALESCE(SUM(quantity * unit_price), 0) AS DECIMAL(38,9)) AS amount_spent,
       COUNT(*) AS line_count
FROM user_purchase WHERE customer_id IS NOT NULL GROUP BY 1
"""

REVIEW_SCORE_PER_CUSTOMER_SQL = f"""
SELECT CAST(cid AS BIGINT) AS customer_id,
       CAST(COUNT(*) FILTER (WHERE {POSITIVE_LABEL_SQL} = '1') AS BIGINT) AS review_score,
       COUNT(*) AS review_count
FROM movie_review WHERE cid IS NOT NULL GROUP BY 1
"""

_METRIC_SIDES_SQL = f"""
WITH p AS ({AMOUNT_SPENT_PER_CUSTOMER_SQL}),
r AS ({REVIEW_SCORE_PER_CUSTOMER_SQL})
"""

USER_BEHAVIOR_METRIC_SQL = _METRIC_SIDES_SQL + """
SELECT customer_id, amount_spent, review_score, review_count, DATE '2021-10-29' AS insert_date
FROM p JOIN r USING (customer_id)
"""

USER_BEHAVIOR_METRIC_LEFT_SQL = _METRIC_SIDES_SQL + """
SELECT customer_id, amount_spent, COALESCE(review_score, 0) AS review_score,
       COALESCE(review_count, 0) AS review_count, DATE '2021-10-29' AS insert_date
FROM p LEFT JOIN r USING (customer_id)
"""

USER_BEHAVIOR_METRIC_FULL_SQL = _METRIC_SIDES_SQL + """
SELECT customer_id, COALESCE(amount_spent, 0) AS amount_spent,
       COALESCE(review_score, 0) AS review_score, COALESCE(review_count, 0) AS review_count,
       DATE '2021-10-29' AS insert_date
FROM p FULL JOIN r USING (customer_id)
"""
