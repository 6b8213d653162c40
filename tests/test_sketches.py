"""Approximate reports stay within their stated error; sampling is stratified;
near-duplicate search is exact on what it returns and finds the close pairs."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter, defaultdict

from pyspark.sql import Window
from pyspark.sql import functions as F

from custpulse.functions.purchase import country_key, month_start, product_key
from custpulse.operators import reviews as rv
from custpulse.operators import sketches
from custpulse.operators.revenue import invoice_totals
from custpulse.schemas import MOVIE_REVIEW


def purchases(spark, data_root, tables="sf0.01"):
    return spark.read.parquet(f"{data_root}/{tables}/user_purchase.parquet")


def test_approx_distinct_within_bounds(spark, data_root):
    p = purchases(spark, data_root)
    exact = {(r[0], r[1]): r[2] for r in
             p.where(F.col("customer_id").isNotNull() & F.col("invoice_date").isNotNull())
             .groupBy(country_key().alias("c"), month_start(F.col("invoice_date")).alias("m"))
             .agg(F.count_distinct("customer_id")).collect()}
    approx = {(r[0], r[1]): r[2] for r in sketches.approx_distinct_customers_by_country_month(p).collect()}
    assert set(exact) == set(approx)
    for k, e in exact.items():
        if e < 100:
            assert approx[k] == e
        assert abs(approx[k] - e) <= 0.15 * e


def test_quantiles_within_rank_tolerance(spark, data_root):
    p = purchases(spark, data_root)
    inv = invoice_totals(p).where(~F.col("is_return")).select("invoice_number", "amount")
    by_line = Window.partitionBy("invoice_number").orderBy(F.col("invoice_date").asc_nulls_last(), F.col("stock_code").asc_nulls_last())
    first_country = (p.withColumn("nth", F.row_number().over(by_line)).where("nth = 1")
                     .select("invoice_number", F.lower(F.trim("country")).alias("country")))
    located = inv.join(first_country, "invoice_number").collect()
    by_country = defaultdict(list)
    for r in located:
        by_country[r["country"]].append(float(r["amount"]))
    for r in sketches.approx_invoice_value_quantiles(p).collect():
        values = sorted(by_country[r["country"]])
        n = len(values)
        assert r["invoices"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            lo = values[max(0, int((q - 0.01) * n) - 1)]
            hi = values[min(n - 1, int((q + 0.01) * n))]
            assert lo <= got <= hi


def test_top_stock_codes_within_bounds(spark, data_root):
    p = purchases(spark, data_root)
    exact = Counter(r[0] for r in p.where(F.col("stock_code").isNotNull()).select(product_key()).collect())
    total = sum(exact.values())
    top = sketches.approx_top_stock_codes(p).collect()
    assert len(top) == min(20, len(exact))
    twentieth = sorted(exact.values(), reverse=True)[19]
    returned = {r["product"] for r in top}
    for r in top:
        assert abs(r["approx_lines"] - exact[r["product"]]) <= 0.001 * total
        assert exact[r["product"]] >= twentieth - 0.002 * total
    for prod, c in exact.items():
        if c > twentieth + 0.002 * total:
            assert prod in returned


def test_stratified_sample_keeps_every_country(spark, data_root):
    p = purchases(spark, data_root)
    sample = sketches.sampled_purchases_by_country(p, per_country=50)
    keys = {r[0] for r in p.select(country_key()).distinct().collect()}
    got = {r[0] for r in sample.select("country_key").distinct().collect()}
    assert got == keys
    # Weighted counts estimate each stratum's size.
    est = sample.groupBy("country_key").agg(F.sum("sample_weight").alias("e")).collect()
    sizes = dict(p.groupBy(country_key().alias("k")).count().collect())
    for r in est:
        assert abs(r["e"] - sizes[r["country_key"]]) <= 0.5 * sizes[r["country_key"]] + 50


def made_up_reviews(spark):
    # Made-up review texts: base texts plus light edits, copies and unrelated ones.
    rng = random.Random(11)
    vocab = [f"w{i}" for i in range(300)]
    rows, rid = [], 0
    for base in range(40):
        words = rng.sample(vocab, rng.randint(8, 30))
        for variant in range(rng.randint(1, 4)):
            w = list(words)
            for _ in range(variant):
                w[rng.randrange(len(w))] = rng.choice(vocab)
            rid += 1
            rows.append((rng.randint(1, 5), " ".join(w), rid, dt.date(2021, 10, 1)))
    rows.append((1, "too short text", rid + 1, dt.date(2021, 10, 1)))
    rows.append((1, None, rid + 2, dt.date(2021, 10, 1)))
    return spark.createDataFrame(rows, MOVIE_REVIEW), rows


def test_near_duplicates_against_brute_force(spark):
    df, data = made_up_reviews(spark)
    sets = {}
    for cid, text, rid, day in data:
        if text is None:
            continue
        ws = set(t for t in text.lower().split(" ") if t)
        if len(ws) >= 5:
            sets[rid] = ws
    truth = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= 0.8:
            truth[(a, b)] = j
    got = {(r[0], r[1]): r[2] for r in rv.near_duplicate_reviews(df).collect()}
    for pair, j in got.items():
        assert pair in truth and abs(truth[pair] - j) < 1e-12
    assert truth and got.keys() == truth.keys()


def test_reviews_of_common_words_are_rarely_compared(spark):
    # Made-up word sets over a small vocabulary: every word is in a fifth of them.
    rng = random.Random(5)
    sets = [set(rng.sample(range(150), rng.randint(20, 40))) for _ in range(600)]
    sets += [s - {min(s)} | {200} for s in sets[:50]]
    df = spark.createDataFrame([(i, [f"w{w}" for w in sorted(s)]) for i, s in enumerate(sets)], "review_id long, ws array<string>")
    got = {tuple(r) for r in rv._similar_set_candidates(df, 0.8).collect()}
    near = {(a, b) for a, b in itertools.combinations(range(len(sets)), 2)
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
    assert len(near) >= 50 and near <= got and len(got) < 2 * len(near)


def test_top_k_keeps_every_tie_and_ranks_like_rank(spark):
    from custpulse.operators.revenue import top_k_with_ties
    values = [100, 90, 90, 80] + [50] * 500 + [10, 5]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v int")
    got = sorted((r["id"], r["rank"]) for r in top_k_with_ties(df, "v", 5).collect())
    want = sorted((i, 1 + sum(1 for w in values if w > v)) for i, v in enumerate(values) if v >= 50)
    assert got == want and len(got) == 504
