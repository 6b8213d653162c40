"""Review analytics: tokens, vocabulary, daily feed statistics, keyword use,
de-duplication of resent reviews and the joins between reviews and buyers.

Word-level reports explode each review into its words once and aggregate with
map-side combining; "reviews containing a word" counts come from exploding the
per-review distinct words, so no review id or per-review sort is needed.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custpulse.config import checkpoint_root
from custpulse.functions.text import (
    DEFAULT_KEYWORDS, WHITESPACE_CLASS, english_stop_words, is_word, positive_label,
    remove_stop_words, token_count, tokenize, words)
from custpulse.operators.metrics import (
    amount_spent_per_customer, classify_reviews, review_score_per_customer)
from custpulse.operators.revenue import customer_home_country, top_k_with_ties

REVIEW_COLUMNS = ["cid", "review_str", "review_id", "feed_date"]


def review_tokens(reviews: DataFrame) -> DataFrame:
    """Token list, token count and stop-word-filtered tokens for every review row."""
    tokens = tokenize(F.col("review_str"))
    return (reviews.select("review_id", "feed_date", "cid", tokens.alias("review_token"))
            .select("review_id", "feed_date", "cid", "review_token",
                    token_count(F.col("review_token")).alias("tokens"),
                    remove_stop_words(F.col("review_token")).alias("filtered")))


def review_token_preview(reviews: DataFrame, n: int = 5) -> DataFrame:
    """A repeatable preview: the n smallest review ids with tokens and counts.

    ``orderBy(...).limit(n)`` plans as a distributed top-n: every partition
    keeps n rows and only those are merged.
    """
    top = reviews.orderBy(F.col("review_id").asc_nulls_last(), F.col("feed_date").asc(),
                          F.col("review_str").asc_nulls_first()).limit(n)
    tokens = tokenize(F.col("review_str"))
    return top.select("review_id", "review_str", tokens.alias("review_token"),
                      token_count(tokens).alias("tokens"))


def _count_items(rows: DataFrame, items_col: str, name: str) -> DataFrame:
    """Occurrences of each item over all rows, and the number of rows holding it."""
    occ = rows.select(F.explode(items_col).alias(name), F.lit(1).alias("_o"), F.lit(0).alias("_r"))
    per_row = rows.select(F.explode(F.array_distinct(items_col)).alias(name),
                          F.lit(0).alias("_o"), F.lit(1).alias("_r"))
    return (occ.unionByName(per_row).groupBy(name)
            .agg(F.sum("_o").cast("bigint").alias("occurrences"),
                 F.sum("_r").cast("bigint").alias("reviews")))


def _word_counts(reviews: DataFrame) -> DataFrame:
    """Occurrences and containing reviews per word.

    Tokens are exploded first and stop words dropped after, one hash lookup
    per token; "reviews containing" explodes each review's distinct tokens.
    """
    toks = reviews.select(tokenize(F.col("review_str")).alias("t"))
    occ = (toks.select(F.explode("t").alias("word")).where(is_word(F.col("word")))
           .select("word", F.lit(1).alias("_o"), F.lit(0).alias("_r")))
    per_review = (toks.select(F.explode(F.array_distinct("t")).alias("word")).where(is_word(F.col("word")))
                  .select("word", F.lit(0).alias("_o"), F.lit(1).alias("_r")))
    return (occ.unionByName(per_review).groupBy("word")
            .agg(F.sum("_o").cast("bigint").alias("occurrences"),
                 F.sum("_r").cast("bigint").alias("reviews")))


def review_word_frequencies(reviews: DataFrame) -> DataFrame:
    """Occurrences, reviews containing, and idf = ln((N+1)/(reviews+1)) per word."""
    counts = _word_counts(reviews)
    n = reviews.where(F.col("review_str").isNotNull()).select(F.count(F.lit(1))).scalar()
    idf = F.log((n + F.lit(1)).cast("double") / (F.col("reviews") + 1).cast("double"))
    return counts.withColumn("idf", idf)


def top_review_words_by_label(reviews: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent words among positive ('1') and other ('0') reviews."""
    # Label and tokens are computed once per review, before the explode, so
    # the label is not re-evaluated for every token.
    labelled = reviews.select(positive_label(F.col("review_str")).alias("positive_review"),
                              tokenize(F.col("review_str")).alias("_t"))
    exploded = (labelled.select("positive_review", F.explode("_t").alias("word"))
                .where(is_word(F.col("word"))))
    checkpoint_root(reviews.sparkSession)
    counts = (exploded.groupBy("positive_review", "word").agg(F.count(F.lit(1)).alias("occurrences"))
              .checkpoint())  # read once per label
    # Two labels: a distributed top-k per label, rather than one window task
    # per label over its whole vocabulary.
    return top_k_with_ties(counts.where(F.col("positive_review") == "1"), "occurrences", k).unionByName(
        top_k_with_ties(counts.where(F.col("positive_review") == "0"), "occurrences", k))


def review_length_stats(reviews: DataFrame) -> DataFrame:
    """Per feed day: rows, NULL texts, mean, exact median and max token count.

    The exact median keeps one counter per distinct token count, which is a
    small, bounded set, so it stays cheap however many reviews a day holds.
    """
    n = token_count(tokenize(F.col("review_str")))
    return (reviews.select("feed_date", "review_str", n.alias("_n"))
            .groupBy("feed_date")
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.count_if(F.col("review_str").isNull()).alias("null_texts"),
                 F.avg("_n").cast("double").alias("mean_tokens"),
                 F.percentile(F.col("_n"), 0.5).cast("double").alias("median_tokens"),
                 F.max("_n").cast("int").alias("max_tokens")))


def reviews_per_feed_day(reviews: DataFrame) -> DataFrame:
    """Per feed day: reviews, positive reviews, their share and distinct reviewers."""
    labelled = reviews.select("feed_date", "cid", positive_label(F.col("review_str")).alias("_p"))
    return (labelled.groupBy("feed_date")
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.count_if(F.col("_p") == "1").alias("positive"),
                 F.count_distinct("cid").alias("reviewers"))
            .select("feed_date", "reviews", "positive",
                    (F.col("positive") / F.col("reviews")).cast("double").alias("positive_share"),
                    "reviewers"))


def review_quality_report(reviews: DataFrame) -> DataFrame:
    """Daily data quality of the vendor feed: missing, blank, markup, non-ASCII, repeats."""
    text = F.col("review_str")
    flags = (reviews.groupBy("feed_date")
             .agg(F.count(F.lit(1)).alias("rows"),
                  F.count_if(F.col("cid").isNull()).alias("null_cid"),
                  F.count_if(text.isNull()).alias("null_text"),
                  F.count_if(text == "").alias("empty_text"),
                  F.count_if(text.rlike(r"\A" + WHITESPACE_CLASS + r"+\z")).alias("blank_text"),
                  F.count_if(F.lower(text).contains("<br")).alias("with_markup"),
                  F.count_if(text.rlike("[^\\x00-\\x7F]")).alias("non_ascii")))
    distinct_rows = (reviews.groupBy(*REVIEW_COLUMNS).agg(F.lit(1).alias("_one"))
                     .groupBy("feed_date").agg(F.count(F.lit(1)).alias("_distinct")))
    id_days = reviews.where(F.col("review_id").isNotNull()).select("review_id", "feed_date").distinct()
    first_day = id_days.groupBy("review_id").agg(F.min("feed_date").alias("_first"))
    resent = (id_days.join(first_day, "review_id")
              .groupBy("feed_date")
              .agg(F.count_if(F.col("feed_date") > F.col("_first")).alias("resent_ids")))
    return (flags.join(distinct_rows, "feed_date").join(resent, "feed_date", "left")
            .select("feed_date", "rows", "null_cid", "null_text", "empty_text", "blank_text",
                    "with_markup", "non_ascii",
                    (F.col("rows") - F.col("_distinct")).alias("repeated_rows"),
                    F.coalesce("resent_ids", F.lit(0)).cast("bigint").alias("resent_ids")))


def review_bigram_counts(reviews: DataFrame, k: int = 100) -> DataFrame:
    """The k most frequent adjacent word pairs after stop-word removal, ties kept."""
    w = words(F.col("review_str"))
    rows = reviews.select(w.alias("w")).select(
        F.zip_with(F.slice("w", 1, F.greatest(F.size("w") - 1, F.lit(0))),
                   F.slice("w", 2, F.greatest(F.size("w") - 1, F.lit(0))),
                   lambda a, b: F.concat(a, F.lit(" "), b)).alias("b"))
    counts = _count_items(rows, "b", "bigram")
    return top_k_with_ties(counts, "occurrences", k).select("bigram", "occurrences", "reviews", "rank")


def keyword_review_counts(reviews: DataFrame, keywords=None) -> DataFrame:
    """Reviews and distinct reviewers whose filtered tokens contain each keyword.

    Every listed keyword gets a row; the keyword list is a small literal
    table, so attaching it costs no shuffle of the reviews.
    """
    keywords = list(dict.fromkeys(keywords or DEFAULT_KEYWORDS))
    wanted = F.array(*[F.lit(k) for k in keywords])
    hits = (reviews.select("cid", F.explode(F.array_intersect(
                F.array_distinct(words(F.col("review_str"))), wanted)).alias("keyword"))
            .groupBy("keyword")
            .agg(F.count(F.lit(1)).alias("review_count"),
                 F.count_distinct("cid").alias("customer_count")))
    listed = reviews.sparkSession.range(1).select(F.explode(wanted).alias("keyword"))
    return (listed.join(F.broadcast(hits), "keyword", "left")
            .select("keyword",
                    F.coalesce("review_count", F.lit(0)).cast("bigint").alias("review_count"),
                    F.coalesce("customer_count", F.lit(0)).cast("bigint").alias("customer_count")))


def _row_struct():
    return F.struct(*[F.col(c) for c in REVIEW_COLUMNS])


def dedupe_movie_review(reviews: DataFrame) -> DataFrame:
    """The current version of each review id: latest feed day, then greatest text, cid.

    One aggregate with ``max_by`` (partial on the map side); NULL compares
    lowest in the ordering struct.
    """
    order = F.struct("feed_date", "review_str", "cid")
    return (reviews.where(F.col("review_id").isNotNull())
            .groupBy("review_id").agg(F.max_by(_row_struct(), order).alias("_r"))
            .select(*[F.col("_r." + c).alias(c) for c in REVIEW_COLUMNS]))


def first_review_version(reviews: DataFrame) -> DataFrame:
    """The first appearance of each review id: earliest feed day, then smallest text, cid."""
    order = F.struct("feed_date", "review_str", "cid")
    return (reviews.where(F.col("review_id").isNotNull())
            .groupBy("review_id").agg(F.min_by(_row_struct(), order).alias("_r"))
            .select(*[F.col("_r." + c).alias(c) for c in REVIEW_COLUMNS]))


def _purchase_ids(purchases: DataFrame) -> DataFrame:
    return (purchases.where(F.col("customer_id").isNotNull())
            .select(F.col("customer_id").cast("bigint").alias("customer_id")).distinct())


def reviewers_without_purchases(reviews: DataFrame, purchases: DataFrame) -> DataFrame:
    """Reviewers (non-NULL cid) with no purchase row, with their review tallies."""
    tallies = review_score_per_customer(classify_reviews(reviews))
    return (tallies.join(_purchase_ids(purchases), "customer_id", "left_anti")
            .select("customer_id", "review_score", "review_count"))


def buyers_without_reviews(purchases: DataFrame, reviews: DataFrame) -> DataFrame:
    """Buyers who never reviewed, with spend and line count: review-request targets."""
    cids = (reviews.where(F.col("cid").isNotNull())
            .select(F.col("cid").cast("bigint").alias("customer_id")).distinct())
    return amount_spent_per_customer(purchases).join(cids, "customer_id", "left_anti")


def positive_review_share_by_country(reviews: DataFrame, purchases: DataFrame) -> DataFrame:
    """Positive share of reviews by the reviewer's home country (NULL when unknown).

    Reviews are tallied per reviewer before the join, so a prolific reviewer
    is one row on the join, and the join is one-to-one.
    """
    tallies = review_score_per_customer(classify_reviews(reviews))
    located = tallies.join(customer_home_country(purchases), "customer_id", "left")
    return (located.groupBy("country")
            .agg(F.count(F.lit(1)).alias("reviewers"),
                 F.sum("review_count").cast("bigint").alias("reviews"),
                 F.sum("review_score").cast("bigint").alias("positive"))
            .withColumn("positive_share", F.col("positive").cast("double") / F.col("reviews")))


def _similar_set_candidates(sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs of word sets (review_id, ws) that may reach the Jaccard threshold; no such pair is missing.

    Similar sets differ in few words.  With the vocabulary cut into one part more than
    that, they agree on all words of some part, so sets meet by the words of a part.  The
    number of parts depends on the size: a set meets those of its own size class and of
    the next one, behind which no set is similar.  Each differing word flips one bit of a
    128-bit sketch at most, so most sets that meet by chance are told apart without their words.
    """
    width = max(1 / threshold, 1.1)
    sketch = "aggregate(filter(h, x -> (x & 64) = {}), 0L, (bits, x) -> bits ^ shiftleft(1L, int(x & 63)))"
    own = F.floor(F.log(F.size("h").cast("double")) / math.log(width) + 1e-9).cast("int")
    parts = F.floor(F.pow(F.lit(width), F.col("class") + 1) * (1 / threshold - 1) + 1e-6).cast("int") + 1
    keyed = (sets.select("review_id", F.transform("ws", lambda w: F.xxhash64(w)).alias("h"))
             .select("review_id", "h", F.size("h").alias("size"), own.alias("own"),
                     F.expr(sketch.format(0)).alias("low"), F.expr(sketch.format(64)).alias("high"))
             .select("*", F.explode(F.array("own", F.col("own") - 1)).alias("class"))
             .withColumn("parts", parts)
             .select("*", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
             .select(F.expr("xxhash64(class, part, aggregate(h, 0L, (a, x) -> if(pmod(shiftright(x, 7), parts) = part, a ^ x, a)))")
                     .alias("key"), "review_id", "size", (F.col("own") == F.col("class")).alias("lower"), "low", "high"))
    a, b = keyed.alias("a"), keyed.alias("b")
    differing = F.bit_count(F.col("a.low").bitwiseXOR(F.col("b.low"))) + F.bit_count(F.col("a.high").bitwiseXOR(F.col("b.high")))
    return (a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.review_id") < F.col("b.review_id"))
                   & (F.col("a.lower") | F.col("b.lower"))
                   & (differing <= (F.col("a.size") + F.col("b.size")) * ((1 - threshold) / (1 + threshold)) + 1e-6))
            .select(F.col("a.review_id").alias("review_id_a"), F.col("b.review_id").alias("review_id_b"))
            .distinct())


def near_duplicate_reviews(reviews: DataFrame, threshold: float = 0.8, min_words: int = 5) -> DataFrame:
    """All pairs of distinct current reviews whose word sets have Jaccard >= threshold.

    Sets that may be similar enough are compared exactly, so no pair is missed.
    Reviews with the same word set are compared as one and only paired in the result.
    """
    checkpoint_root(reviews.sparkSession)
    current = dedupe_movie_review(reviews)
    sets = current.select(F.col("review_id").alias("member"),
                          F.array_sort(F.array_distinct(F.filter(tokenize(F.col("review_str")), lambda w: w != F.lit(""))))
                          .alias("ws")).checkpoint().where(F.size("ws") >= min_words)
    # Words hold no blanks, so joined by blanks they tell sets apart.
    sets = sets.withColumn("digest", F.unhex(F.sha2(F.concat_ws(" ", "ws"), 256)))
    # The smallest id stands for all reviews with its word set.
    first = sets.groupBy("digest").agg(F.min("member").alias("review_id"), F.count(F.lit(1)).alias("n"))
    members = sets.select("member", "digest").join(first, "digest").select("member", "review_id", "n").checkpoint()
    sets = (sets.join(members.where("member = review_id").select("member"), "member", "left_semi")
            .select(F.col("member").alias("review_id"), "ws"))
    cand = _similar_set_candidates(sets, threshold)
    sa = sets.select(F.col("review_id").alias("review_id_a"), F.col("ws").alias("wa"))
    sb = sets.select(F.col("review_id").alias("review_id_b"), F.col("ws").alias("wb"))
    scored = (cand.join(sa, "review_id_a").join(sb, "review_id_b")
              .select("review_id_a", "review_id_b",
                      (F.size(F.array_intersect("wa", "wb")).cast("double")
                       / F.size(F.array_union("wa", "wb")).cast("double")).alias("jaccard")))
    near = scored.where(F.col("jaccard") >= threshold)
    alike = members.where("n > 1 AND member = review_id").select(
        F.col("review_id").alias("review_id_a"), F.col("review_id").alias("review_id_b"), F.lit(1.0).alias("jaccard"))
    a = members.select(F.col("review_id").alias("review_id_a"), F.col("member").alias("a"))
    b = members.select(F.col("review_id").alias("review_id_b"), F.col("member").alias("b"))
    return (near.unionByName(alike).join(a, "review_id_a").join(b, "review_id_b")
            .where((F.col("review_id_a") != F.col("review_id_b")) | (F.col("a") < F.col("b")))
            .select(F.least("a", "b").alias("review_id_a"), F.greatest("a", "b").alias("review_id_b"), "jaccard"))


# DuckDB statements stating what the reports above return.  Whitespace is the
# class [ \t\n\x0B\f\r], spelled out.
_TOKEN_COUNT_SQL = (
    "CASE WHEN review_str IS NULL THEN NULL "
    "WHEN regexp_full_match(review_str, '[ \\t\\n\\x0B\\f\\r]+') THEN 0 "
    "ELSE len(regexp_split_to_array(regexp_replace(review_str, '[ \\t\\n\\x0B\\f\\r]+$', ''), "
    "'[ \\t\\n\\x0B\\f\\r]')) END")

_LABEL_SQL = (
    "CASE WHEN list_contains(regexp_split_to_array(lower(review_str), '[ \\t\\n\\x0B\\f\\r]'), "
    "'good') THEN '1' ELSE '0' END")

REVIEW_LENGTH_STATS_SQL = f"""
WITH t AS (SELECT feed_date, review_str, {_TOKEN_COUNT_SQL} AS n FROM movie_review)
SELECT feed_date, COUNT(*) AS reviews, COUNT(*) FILTER (WHERE review_str IS NULL) AS null_texts,
       CAST(AVG(n) AS DOUBLE) AS mean_tokens, CAST(quantile_cont(n, 0.5) AS DOUBLE) AS median_tokens,
       CAST(MAX(n) AS INT) AS max_tokens
FROM t GROUP BY feed_date
"""

REVIEWS_PER_FEED_DAY_SQL = f"""
SELECT feed_date, COUNT(*) AS reviews, COUNT(*) FILTER (WHERE {_LABEL_SQL} = '1') AS positive,
       CAST(COUNT(*) FILTER (WHERE {_LABEL_SQL} = '1') AS DOUBLE) / COUNT(*) AS positive_share,
       COUNT(DISTINCT cid) AS reviewers
FROM movie_review GROUP BY feed_date
"""

REVIEW_QUALITY_REPORT_SQL = """
WITH f AS (SELECT feed_date, COUNT(*) AS rows,
                  COUNT(*) FILTER (WHERE cid IS NULL) AS null_cid,
                  COUNT(*) FILTER (WHERE review_str IS NULL) AS null_text,
                  COUNT(*) FILTER (WHERE review_str = '') AS empty_text,
                  COUNT(*) FILTER (WHERE regexp_full_match(review_str, '[ \\t\\n\\x0B\\f\\r]+')) AS blank_text,
                  COUNT(*) FILTER (WHERE contains(lower(review_str), '<br')) AS with_markup,
                  COUNT(*) FILTER (WHERE regexp_matches(review_str, '[^\\x00-\\x7F]')) AS non_ascii
           FROM movie_review GROUP BY feed_date),
d AS (SELECT feed_date, COUNT(*) AS n FROM (SELECT DISTINCT * FROM movie_review) GROUP BY 1),
i AS (SELECT DISTINCT review_id, feed_date FROM movie_review WHERE review_id IS NOT NULL),
m AS (SELECT review_id, MIN(feed_date) AS first_day FROM i GROUP BY 1),
r AS (SELECT i.feed_date, COUNT(*) FILTER (WHERE i.feed_date > m.first_day) AS resent_ids
      FROM i JOIN m USING (review_id) GROUP BY 1)
SELECT f.*, f.rows - d.n AS repeated_rows, COALESCE(r.resent_ids, 0) AS resent_ids
FROM f JOIN d USING (feed_date) LEFT JOIN r USING (feed_date)
"""

DEDUPE_MOVIE_REVIEW_SQL = """
SELECT cid, review_str, review_id, feed_date FROM (
  SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY feed_date DESC,
         review_str DESC NULLS LAST, cid DESC NULLS LAST) AS rn
  FROM movie_review WHERE review_id IS NOT NULL) WHERE rn = 1
"""

FIRST_REVIEW_VERSION_SQL = """
SELECT cid, review_str, review_id, feed_date FROM (
  SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY feed_date ASC,
         review_str ASC NULLS FIRST, cid ASC NULLS FIRST) AS rn
  FROM movie_review WHERE review_id IS NOT NULL) WHERE rn = 1
"""

REVIEWERS_WITHOUT_PURCHASES_SQL = f"""
SELECT CAST(cid AS BIGINT) AS customer_id,
       CAST(COUNT(*) FILTER (WHERE {_LABEL_SQL} = '1') AS BIGINT) AS review_score,
       COUNT(*) AS review_count
FROM movie_review
WHERE cid IS NOT NULL
  AND cid NOT IN (SELECT customer_id FROM user_purchase WHERE customer_id IS NOT NULL)
GROUP BY 1
"""

BUYERS_WITHOUT_REVIEWS_SQL = """
SELECT CAST(customer_id AS BIGINT) AS customer_id,
       CAST(COALESCE(SUM(quantity * unit_price), 0) AS DECIMAL(38,9)) AS amount_spent,
       COUNT(*) AS line_count
FROM user_purchase
WHERE customer_id IS NOT NULL
  AND customer_id NOT IN (SELECT cid FROM movie_review WHERE cid IS NOT NULL)
GROUP BY 1
"""

POSITIVE_REVIEW_SHARE_BY_COUNTRY_SQL = f"""
WITH c AS (SELECT customer_id, lower(trim(country, ' ')) AS country, COUNT(*) AS n
           FROM user_purchase WHERE customer_id IS NOT NULL GROUP BY 1, 2),
h AS (SELECT customer_id, country FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, country ASC NULLS LAST) AS rn
        FROM c) WHERE rn = 1),
r AS (SELECT m.cid, h.country, {_LABEL_SQL} AS lbl
      FROM movie_review m LEFT JOIN h ON m.cid = h.customer_id WHERE m.cid IS NOT NULL)
SELECT country, COUNT(DISTINCT cid) AS reviewers, COUNT(*) AS reviews,
       COUNT(*) FILTER (WHERE lbl = '1') AS positive,
       CAST(COUNT(*) FILTER (WHERE lbl = '1') AS DOUBLE) / COUNT(*) AS positive_share
FROM r GROUP BY country
"""

_TOKENS_SQL = (
    "CASE WHEN review_str IS NULL THEN NULL "
    "WHEN regexp_full_match(review_str, '[ \\t\\n\\x0B\\f\\r]+') THEN CAST([] AS VARCHAR[]) "
    "ELSE regexp_split_to_array(regexp_replace(lower(review_str), '[ \\t\\n\\x0B\\f\\r]+$', ''), "
    "'[ \\t\\n\\x0B\\f\\r]') END")

REVIEW_TOKEN_PREVIEW_SQL = f"""
SELECT review_id, review_str, {_TOKENS_SQL} AS review_token,
       CAST(len({_TOKENS_SQL}) AS INT) AS tokens
FROM movie_review
ORDER BY review_id ASC NULLS LAST, feed_date ASC, review_str ASC NULLS FIRST
LIMIT 5
"""

# The default keywords contain no stop word, so a keyword is present exactly
# when it is a token of the review.
KEYWORD_REVIEW_COUNTS_SQL = f"""
WITH k(keyword) AS (VALUES ('good'), ('great'), ('bad'), ('boring'), ('excellent'), ('awful')),
t AS (SELECT cid, {_TOKENS_SQL} AS toks FROM movie_review)
SELECT k.keyword, COUNT(t.toks) AS review_count, COUNT(DISTINCT t.cid) AS customer_count
FROM k LEFT JOIN t ON list_contains(t.toks, k.keyword)
GROUP BY k.keyword
"""

_STOP_SQL = "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in english_stop_words()) + "]"
_WORDS_SQL = f"list_filter({_TOKENS_SQL}, lambda x: x <> '' AND NOT list_contains({_STOP_SQL}, x))"

REVIEW_TOKENS_SQL = f"""
WITH t AS (SELECT review_id, feed_date, cid, {_TOKENS_SQL} AS review_token FROM movie_review)
SELECT review_id, feed_date, cid, review_token, CAST(len(review_token) AS INT) AS tokens,
       list_filter(review_token, lambda w: NOT list_contains({_STOP_SQL}, lower(w))) AS filtered
FROM t
"""

REVIEW_WORD_FREQUENCIES_SQL = f"""
WITH t AS (SELECT row_number() OVER () AS rid, review_str, {_WORDS_SQL} AS ws FROM movie_review),
w AS (SELECT rid, unnest(ws) AS word FROM t),
n AS (SELECT COUNT(*) FILTER (WHERE review_str IS NOT NULL) AS n FROM t)
SELECT word, COUNT(*) AS occurrences, COUNT(DISTINCT rid) AS reviews,
       ln((CAST((SELECT n FROM n) AS DOUBLE) + 1) / (COUNT(DISTINCT rid) + 1)) AS idf
FROM w GROUP BY word
"""

TOP_REVIEW_WORDS_BY_LABEL_SQL = f"""
WITH t AS (SELECT {_LABEL_SQL} AS positive_review, {_WORDS_SQL} AS ws FROM movie_review),
w AS (SELECT positive_review, unnest(ws) AS word FROM t),
c AS (SELECT positive_review, word, COUNT(*) AS occurrences FROM w GROUP BY 1, 2),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY positive_review ORDER BY occurrences DESC) AS INT) AS rank
      FROM c)
SELECT * FROM r WHERE rank <= 20
"""

REVIEW_BIGRAM_COUNTS_SQL = f"""
WITH t AS (SELECT row_number() OVER () AS rid, {_WORDS_SQL} AS ws FROM movie_review),
b AS (SELECT rid, unnest(list_transform(range(1, len(ws)), lambda i: ws[i] || ' ' || ws[i + 1])) AS bigram
      FROM t WHERE len(ws) >= 2),
c AS (SELECT bigram, COUNT(*) AS occurrences, COUNT(DISTINCT rid) AS reviews FROM b GROUP BY 1),
r AS (SELECT *, CAST(rank() OVER (ORDER BY occurrences DESC) AS INT) AS rank FROM c)
SELECT * FROM r WHERE rank <= 100
"""
