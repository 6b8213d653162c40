"""Tokenizing, stop words and the keyword label."""

from __future__ import annotations

import random
import re

from pyspark.ml.feature import StopWordsRemover, Tokenizer
from pyspark.sql import functions as F

from custpulse.functions.text import (
    contains_keyword, positive_label, remove_stop_words, token_count, tokenize)

WS = "[ \t\n\x0b\f\r]"

# (review_str, review_token, tokens, filtered, positive_review)
GOLDEN = [
    ("A GOOD film", ["a", "good", "film"], 3, ["good", "film"], "1"),
    ("good.", ["good."], 1, ["good."], "0"),
    ("not good", ["not", "good"], 2, ["good"], "1"),
    ("goodness me", ["goodness", "me"], 2, ["goodness"], "0"),
    ("good good", ["good", "good"], 2, ["good", "good"], "1"),
    ("good<br />film", ["good<br", "/>film"], 2, ["good<br", "/>film"], "0"),
    ("a  b", ["a", "", "b"], 3, ["", "b"], "0"),
    (" good", ["", "good"], 2, ["", "good"], "1"),
    ("good  ", ["good"], 1, ["good"], "1"),
    ("so\tgood\nyes", ["so", "good", "yes"], 3, ["good", "yes"], "1"),
    ("so good", ["so good"], 1, ["so good"], "0"),
    ("good\x0bfilm\r\n", ["good", "film"], 2, ["good", "film"], "1"),
    ("", [""], 1, [""], "0"),
    ("   ", [], 0, [], "0"),
    (None, None, None, None, "0"),
]


def python_tokens(s):
    if s is None:
        return None
    if re.fullmatch(WS + "+", s):
        return []
    return re.split(WS, re.sub(WS + "+$", "", s.lower()))


def test_golden_cases(spark):
    df = spark.createDataFrame([(g[0],) for g in GOLDEN], "review_str string")
    tok = tokenize(F.col("review_str"))
    rows = df.select("review_str", tok.alias("t"), token_count(tok).alias("n"),
                     remove_stop_words(tok).alias("f"),
                     positive_label(F.col("review_str")).alias("p")).collect()
    got = {r["review_str"]: (r["t"], r["n"], r["f"], r["p"]) for r in rows}
    for text, toks, n, filtered, label in GOLDEN:
        assert got[text] == (toks, n, filtered, label), text


def test_tokens_match_spark_ml_on_reviews(spark, data_root):
    texts = (spark.read.parquet(f"{data_root}/sf0.01/movie_review.parquet")
             .where(F.col("review_str").isNotNull()).select("review_str").collect())
    # Spark ML's Tokenizer fails on NULL, so it gets a table with none.
    reviews = spark.createDataFrame([(r[0],) for r in texts], "review_str string")
    ml = Tokenizer(inputCol="review_str", outputCol="ml_tokens").transform(reviews)
    ml = StopWordsRemover(inputCol="ml_tokens", outputCol="ml_filtered").transform(ml)
    ours = ml.select(tokenize(F.col("review_str")).alias("t"), "ml_tokens",
                     remove_stop_words(tokenize(F.col("review_str"))).alias("f"), "ml_filtered")
    bad = ours.where((F.col("t") != F.col("ml_tokens")) | (F.col("f") != F.col("ml_filtered"))).count()
    assert bad == 0


def test_keyword_shortcut_equals_long_form_on_random_text(spark):
    # Made-up strings over an alphabet rich in whitespace, case and punctuation.
    rng = random.Random(7)
    alphabet = [" ", "\t", "\n", "\x0b", "\f", "\r", " ", "g", "G", "o", "O", "d", ".", "x"]
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 14))) for _ in range(3000)]
    texts += ["good", "GOOD", " good ", "good\t", "x good.", " good"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    rows = df.select("s", contains_keyword(F.col("s")).alias("hit"),
                     tokenize(F.col("s")).alias("t")).collect()
    for r in rows:
        expected = "good" in python_tokens(r["s"])
        assert r["hit"] == expected, repr(r["s"])
        assert r["t"] == python_tokens(r["s"]), repr(r["s"])


def test_plan_of_label_stays_in_codegen(spark):
    df = spark.createDataFrame([("good film",)], "review_str string")
    plan = df.select(positive_label(F.col("review_str"))).__getattribute__("_jdf") \
        .queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan


def test_review_tokens_job_against_spark_ml(spark, data_root):
    from custpulse import jobs
    for tables in ("sf0.01", "odd"):
        out = jobs.review_tokens(spark, f"{data_root}/{tables}").collect()
        src = spark.read.parquet(f"{data_root}/{tables}/movie_review.parquet").count()
        assert len(out) == src
        texts = [(i, r["review_token"], r["tokens"], r["filtered"]) for i, r in enumerate(out)]
        nulls = [t for t in texts if t[1] is None]
        assert all(t[2] is None and t[3] is None for t in nulls)
        # Spark ML's Tokenizer fails on NULL text, so it sees only the rest.
        rebuilt = spark.read.parquet(f"{data_root}/{tables}/movie_review.parquet") \
            .where(F.col("review_str").isNotNull()).select("review_str").collect()
        df = spark.createDataFrame([(r[0],) for r in rebuilt], "review_str string")
        ml = Tokenizer(inputCol="review_str", outputCol="t").transform(df)
        ml = StopWordsRemover(inputCol="t", outputCol="f").transform(ml)
        want = sorted((tuple(r["t"]), len(r["t"]), tuple(r["f"])) for r in ml.collect())
        got = sorted((tuple(t[1]), t[2], tuple(t[3])) for t in texts if t[1] is not None)
        assert got == want


def test_stop_words_equal_spark_ml_default(spark):
    from custpulse.functions.text import ENGLISH_STOP_WORDS
    assert list(ENGLISH_STOP_WORDS) == StopWordsRemover.loadDefaultStopWords("english")
    assert len(ENGLISH_STOP_WORDS) == 181 and "not" in ENGLISH_STOP_WORDS and "good" not in ENGLISH_STOP_WORDS
