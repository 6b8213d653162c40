"""Model jobs: outputs are well formed (their values are learned, not fixed)."""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from custpulse import jobs
from custpulse.operators.models import _rank_candidates


def test_recommendations_exclude_owned_products_and_rank_by_score(spark, data_root):
    tables = f"{data_root}/sf0.01"
    recs = jobs.product_recommendations(spark, tables).collect()
    assert recs
    owned = {(r[0], r[1]) for r in spark.read.parquet(f"{tables}/user_purchase.parquet")
             .where("customer_id IS NOT NULL AND stock_code IS NOT NULL AND quantity > 0")
             .select(F.col("customer_id").cast("bigint"), F.upper(F.trim("stock_code"))).distinct().collect()}
    by_customer = {}
    for r in recs:
        assert (r["customer_id"], r["product"]) not in owned
        by_customer.setdefault(r["customer_id"], []).append((r["rank"], r["score"]))
    for ranked in by_customer.values():
        ranked.sort()
        assert [k for k, _ in ranked] == list(range(1, len(ranked) + 1)) and len(ranked) <= 10
        scores = [s for _, s in ranked]
        assert scores == sorted(scores, reverse=True)


def test_segments_cover_every_buyer_once(spark, data_root):
    tables = f"{data_root}/sf0.01"
    seg = jobs.customer_segments(spark, tables)
    buyers = spark.read.parquet(f"{tables}/user_purchase.parquet").where("customer_id IS NOT NULL") \
        .select("customer_id").distinct().count()
    assert seg.count() == buyers == seg.select("customer_id").distinct().count()
    assert seg.where((F.col("segment") < 0) | (F.col("segment") >= 5)).count() == 0


def test_topic_mixtures_are_distributions(spark, data_root):
    topics = jobs.review_topics(spark, f"{data_root}/sf0.01")
    with_mix = topics.where(F.col("topic_mixture").isNotNull())
    bad = with_mix.where(F.abs(F.aggregate("topic_mixture", F.lit(0.0), lambda a, x: a + x) - 1.0) > 1e-6)
    assert with_mix.count() > 0 and bad.count() == 0
    assert topics.where(F.col("topic_mixture").isNull() != F.col("top_topic").isNull()).count() == 0


def test_candidates_are_partners_and_best_sellers_that_the_customer_lacks():
    rng = np.random.default_rng(4)
    names = pa.array([f"p{i:02}" for i in range(30)])
    factors = rng.normal(size=(30, 3)).astype(np.float32)
    factors[7] = factors[5]  # a tie goes to the smaller product
    links = [pair for pair in itertools.permutations(range(30), 2) if sum(pair) % 7 == 0]
    best = np.array([5, 7, 11])
    customers = [(n, [f"p{i:02}" for i in rng.choice(30, n, replace=False)] + ["unlinked"], rng.normal(size=3).astype(np.float32))
                 for n in range(9)]
    batch = pa.record_batch([pa.array([c[0] for c in customers], pa.int64()), pa.array([c[1] for c in customers]),
                             pa.array([c[2] for c in customers], pa.list_(pa.float32()))], ["customer_id", "products", "features"])
    got = [tuple(r.values()) for b in _rank_candidates(names, factors, np.array(links), best, 4)(iter([batch])) for r in b.to_pylist()]
    want = []
    for customer, products, taste in customers:
        own = {int(p[1:]) for p in products if p != "unlinked"}
        offered = ({b for a, b in links if a in own} | set(best.tolist())) - own
        scores = sorted((-sum(float(x * y) for x, y in zip(factors[i], taste)), i) for i in offered)
        want += [(customer, k + 1, f"p{i:02}", -score) for k, (score, i) in enumerate(scores[:4])]
    assert got == want
