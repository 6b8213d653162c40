"""Learned models over customers, products and review texts (Spark ML).

* ``customer_segments``: k-means on standardised RFM and review features.
* ``product_recommendations``: implicit-feedback ALS on customer x product
  purchase quantities.
* ``review_topics``: LDA over review word counts.
* ``repeat_purchase_prediction``: logistic regression on purchase histories.

Training and scoring run as distributed Spark ML jobs; nothing is collected.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import LDA, KMeans
from pyspark.ml.feature import HashingTF, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custpulse.config import checkpoint_root
from custpulse.functions.purchase import line_amount, product_key
from custpulse.functions.text import words
from custpulse.operators.baskets import numbered, stock_code_pairs
from custpulse.operators.customers import customer_rfm
from custpulse.operators.metrics import DEFAULT_RUN_DATE, classify_reviews, review_score_per_customer
from custpulse.operators.sequences import ordered_scan

SEGMENT_FEATURES = ["log_monetary", "log_frequency", "recency_days", "review_count", "positive_share"]


def customer_features(purchases: DataFrame, reviews: DataFrame, as_of=DEFAULT_RUN_DATE) -> DataFrame:
    """One numeric feature row per buyer: spend, frequency, recency and review activity."""
    rfm = customer_rfm(purchases, as_of)
    rev = review_score_per_customer(classify_reviews(reviews))
    joined = rfm.join(rev, "customer_id", "left")
    return joined.select(
        "customer_id",
        F.log1p(F.greatest(F.col("monetary").cast("double"), F.lit(0.0))).alias("log_monetary"),
        F.log1p(F.col("frequency").cast("double")).alias("log_frequency"),
        F.coalesce(F.col("recency_days").cast("double"), F.lit(365.0)).alias("recency_days"),
        F.coalesce(F.col("review_count"), F.lit(0)).cast("double").alias("review_count"),
        F.coalesce(F.col("review_score") / F.col("review_count"), F.lit(0.0)).cast("double")
        .alias("positive_share"))


def customer_segments(purchases: DataFrame, reviews: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """Assign each buyer to one of k behaviour segments (k-means, standardised features)."""
    checkpoint_root(purchases.sparkSession)
    # One row per customer, read by the fit and the transform: computed once.
    feats = customer_features(purchases, reviews).checkpoint()
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(featuresCol="_features", predictionCol="segment", k=k, seed=seed),
    ])
    model = pipeline.fit(feats)
    return (model.transform(feats)
            .select("customer_id", F.col("segment").cast("int").alias("segment"), *SEGMENT_FEATURES))


def _rank_candidates(names: pa.Array, factors: np.ndarray, pairs: np.ndarray, best: np.ndarray, n: int):
    """The n best candidates of customers given as (customer_id, products, factors).

    ``names`` are the products that can be candidates, ``factors`` their rows; ``pairs``
    (two columns, both directions, sorted) and ``best`` hold places in ``names``.
    """
    partners = np.split(pairs[:, 1], np.searchsorted(pairs[:, 0], np.arange(1, len(names))))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for customer, own, taste in zip(batch.column(0).to_pylist(), numbered(batch.column(1), names), batch.column(2)):
                own = own.values.to_numpy()
                offered = np.zeros(len(names), bool)
                offered[best] = True
                for product in own:
                    offered[partners[product]] = True
                offered[own] = False
                at = np.flatnonzero(offered)
                # Summed up one after the other in double precision.
                score = np.cumsum(factors[at] * taste.values.to_numpy(), axis=1, dtype=np.float64)[:, -1]
                top = np.argsort(-score, kind="stable")[:n]
                found.append((np.full(len(top), customer), np.arange(1, len(top) + 1), at[top], score[top]))
            if found:
                customers, ranks, products, scores = map(np.concatenate, zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(customers, pa.int64()), pa.array(ranks, pa.int32()), names.take(pa.array(products)), pa.array(scores)],
                    ["customer_id", "rank", "product", "score"])

    return rank


def product_recommendations(purchases: DataFrame, n: int = 10, rank: int = 16,
                            seed: int = 7, best_sellers: int = 100) -> DataFrame:
    """Top-n products per customer, scored by an implicit ALS model of purchased units.

    Candidates are the products frequently bought together with the
    customer's own products (the co-purchase pairs) and the ``best_sellers``
    products with the most buyers, excluding products the customer already
    bought; each candidate is scored by the dot product of
    the learned customer and product factors.  Each task holds the co-purchase
    graph and ranks the candidates of one customer after the other.  The graph
    doesn't grow with the purchases: each of its pairs is in a thousandth of all baskets.
    """
    checkpoint_root(purchases.sparkSession)  # ALS checkpoints its factor lineage
    prefs = (purchases.where(F.col("customer_id").isNotNull() & F.col("stock_code").isNotNull()
                             & (F.col("quantity") > 0))
             .groupBy(F.col("customer_id").cast("int").alias("customer_id"),
                      product_key().alias("product"))
             .agg(F.sum("quantity").cast("float").alias("units"))
             .checkpoint())  # read by the catalogue, the fit and the candidates
    # Dense integer ids for products, numbered by a distributed ordered scan
    # (no list of products is collected on the driver).
    catalogue = prefs.select("product").distinct().withColumn("_all", F.lit(1))
    ids = (ordered_scan(catalogue, ["_all"], ["product"], change_cols=["product"])
           .select("product", F.col("run_changes").cast("int").alias("_item")))
    indexed = prefs.join(ids, "product")
    als = ALS(userCol="customer_id", itemCol="_item", ratingCol="units", implicitPrefs=True,
              rank=rank, maxIter=10, regParam=0.1, alpha=1.0, seed=seed,
              coldStartStrategy="drop", checkpointInterval=5)
    model = als.fit(indexed)
    pairs = stock_code_pairs(purchases).checkpoint()
    buyers = prefs.groupBy("product").agg(F.count(F.lit(1)).alias("n"))
    best = buyers.orderBy(F.col("n").desc(), "product").limit(best_sellers).select("product").checkpoint()
    # Products that only unknown customers bought have no factors and can't be offered.
    candidates = pairs.select(F.explode(F.array("product_a", "product_b")).alias("product")).union(best).distinct()
    scorable = (model.itemFactors.select(F.col("id").alias("_item"), "features").join(ids, "_item")
                .join(candidates, "product").select("product", "features").orderBy("product").toArrow())
    names = scorable["product"].combine_chunks()
    factors = np.array(scorable["features"].to_pylist(), np.float32).reshape(-1, rank)

    def places(products: pa.ChunkedArray) -> np.ndarray:
        return pc.fill_null(pc.index_in(products, value_set=names), -1).to_numpy()

    links = np.stack([places(side) for side in pairs.select("product_a", "product_b").toArrow().columns], axis=1)
    links = links[(links >= 0).all(axis=1)]
    links = np.concatenate([links, links[:, ::-1]])
    links = links[np.argsort(links[:, 0], kind="stable")]
    ranked = _rank_candidates(names, factors, links, places(best.toArrow()["product"]), n)
    # A customer's products are bounded by the catalogue.
    owned = prefs.groupBy(F.col("customer_id").alias("id")).agg(F.collect_list("product").alias("products"))
    return (owned.join(model.userFactors, "id").select(F.col("id").cast("bigint").alias("customer_id"), "products", "features")
            .mapInArrow(ranked, "customer_id bigint, rank int, product string, score double"))


def review_topics(reviews: DataFrame, k: int = 8, word_slots: int = 1 << 16, seed: int = 7,
                  max_iter: int = 20) -> DataFrame:
    """LDA topic mixture of every review with an id (words: filtered, non-empty tokens).

    Words are counted in hashed slots, so every word takes part, however rare.
    """
    checkpoint_root(reviews.sparkSession)
    # NULL text becomes an empty word list (Spark ML's vectorizer rejects NULL,
    # and a filter could be reordered after it); such reviews get no mixture.
    docs = (reviews.where(F.col("review_id").isNotNull())
            .select("review_id", "feed_date",
                    F.coalesce(words(F.col("review_str")), F.array().cast("array<string>")).alias("words"))
            .checkpoint())
    tf = HashingTF(inputCol="words", outputCol="_tf", numFeatures=word_slots).transform(docs)
    lda = LDA(featuresCol="_tf", k=k, maxIter=max_iter, seed=seed, optimizer="online",
              topicDistributionCol="_mix")
    model = lda.fit(tf)
    mixed = model.transform(tf).withColumn("_m", vector_to_array("_mix"))
    # A review without words has no mixture.
    has_words = F.aggregate("_m", F.lit(0.0), lambda a, x: a + x) > 0
    return mixed.select("review_id", "feed_date",
                        F.when(has_words, F.col("_m")).alias("topic_mixture"),
                        F.when(has_words, F.array_position("_m", F.array_max("_m")).cast("int") - 1)
                        .alias("top_topic"))


def purchase_habits(purchases: DataFrame, cutoffs: list[dt.date], days: int) -> DataFrame:
    """What is known of each customer before each cutoff date, and whether it bought in the days after.

    Lines are summed up by customer and day first, so a heavy customer is one row a day.
    """
    daily = (purchases.where("customer_id IS NOT NULL AND invoice_date IS NOT NULL AND quantity > 0")
             .groupBy(F.col("customer_id").cast("bigint").alias("customer_id"), F.to_date("invoice_date").alias("day"))
             .agg(F.count_distinct("invoice_number").alias("invoices"), F.sum(line_amount()).cast("double").alias("spent")))
    ago = F.datediff("cutoff", "day")

    def before(value, within=None):
        return F.coalesce(F.sum(F.when((ago > 0) & (ago <= within if within else F.lit(True)), value)), F.lit(0)).cast("double")

    return (daily.withColumn("cutoff", F.explode(F.array(*[F.lit(c) for c in cutoffs]))).where(ago > -days)
            .groupBy("customer_id", "cutoff")
            .agg((F.min(ago) <= 0).alias("bought_again"), F.count_if(ago > 0).alias("active_days"),
                 F.log1p(before(F.col("invoices"))).alias("invoices"), F.log1p(before(F.col("invoices"), 30)).alias("invoices_30"),
                 F.log1p(before(F.col("invoices"), 90)).alias("invoices_90"), F.log1p(before(F.col("spent"))).alias("spent"),
                 F.log(F.min(F.when(ago > 0, ago)).cast("double")).alias("days_since_last"),
                 F.log(F.max(ago).cast("double")).alias("days_since_first"))
            .where("active_days > 0"))


HABITS = ["active_days", "invoices", "invoices_30", "invoices_90", "spent", "days_since_last", "days_since_first"]


def repeat_purchase_prediction(purchases: DataFrame, cutoff: dt.date = dt.date(2021, 9, 29), days: int = 30,
                               periods: int = 3) -> DataFrame:
    """How likely each customer buys again within some days of a cutoff date, beside what happened.

    A logistic regression learns from the ``periods`` periods before the cutoff: habits up
    to a period's beginning, and who bought in it.  So nothing from the cutoff on reaches a
    probability.  If those periods show only one outcome, its smoothed share is the answer.
    """
    checkpoint_root(purchases.sparkSession)
    earlier = [cutoff - dt.timedelta(days=days * n) for n in range(1, periods + 1)]
    habits = purchase_habits(purchases, [cutoff, *earlier], days).checkpoint()
    past = habits.where(F.col("cutoff") < F.lit(cutoff)).withColumn("label", F.col("bought_again").cast("double"))
    present = habits.where(F.col("cutoff") == F.lit(cutoff))
    again, others = past.agg(F.count_if("bought_again"), F.count_if(~F.col("bought_again"))).first()
    if not again or not others:
        share = F.lit((again + 1) / (again + others + 2))
        return present.select("customer_id", share.alias("probability"), "bought_again")
    model = Pipeline(stages=[VectorAssembler(inputCols=HABITS, outputCol="features"),
                             LogisticRegression(regParam=0.001, probabilityCol="chances")]).fit(past)
    return model.transform(present).select("customer_id", vector_to_array("chances")[1].alias("probability"), "bought_again")
