"""Laws that hold whatever the data or its partitioning."""

from __future__ import annotations

import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from custpulse import jobs
from custpulse.functions.text import positive_label, tokenize
from custpulse.operators.metrics import classify_reviews, user_behavior_metric

WS = "[ \t\n\x0b\f\r]"


def python_label(s):
    if s is None or re.fullmatch(WS + "+", s):
        return "0"
    return "1" if "good" in re.split(WS, s.lower()) else "0"


def test_metric_does_not_depend_on_partitioning(spark, data_root):
    tables = f"{data_root}/sf0.01"
    purchases = spark.read.parquet(f"{tables}/user_purchase.parquet")
    reviews = spark.read.parquet(f"{tables}/movie_review.parquet")
    base = Counter(tuple(r) for r in jobs.user_behavior_metric(spark, tables).collect())
    shuffled = user_behavior_metric(purchases.repartition(13), classify_reviews(reviews.repartition(5)),
                                    "2021-10-29", "inner")
    assert Counter(tuple(r) for r in shuffled.collect()) == base
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        one = Counter(tuple(r) for r in jobs.user_behavior_metric(spark, tables).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert one == base


def test_score_never_exceeds_count(spark, data_root):
    for how in ("user_behavior_metric", "user_behavior_metric_full", "user_behavior_metric_left"):
        df = getattr(jobs, how)(spark, f"{data_root}/odd")
        assert df.where((F.col("review_score") < 0) | (F.col("review_score") > F.col("review_count"))).count() == 0
        assert df.where(" OR ".join(f"{c} IS NULL" for c in df.columns)).count() == 0


def test_full_contains_left_contains_inner(spark, data_root):
    tables = f"{data_root}/odd"
    ids = {how: {r[0] for r in getattr(jobs, how)(spark, tables).select("customer_id").collect()}
           for how in ("user_behavior_metric", "user_behavior_metric_left", "user_behavior_metric_full")}
    assert ids["user_behavior_metric"] <= ids["user_behavior_metric_left"] <= ids["user_behavior_metric_full"]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list(" \t\n\x0b\f\r gGoOdD.,<br/>x")), max_size=20),
                min_size=1, max_size=40))
def test_label_and_tokens_follow_the_rule(spark, texts):
    # Made-up review texts built from whitespace, case variants and punctuation.
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    rows = df.select("s", positive_label(F.col("s")).alias("p"), F.size(tokenize(F.col("s"))).alias("n")).collect()
    for r in rows:
        assert r["p"] == python_label(r["s"])
        assert r["p"] == python_label(r["s"].upper())
