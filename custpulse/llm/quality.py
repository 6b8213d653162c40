"""Document quality: plain rules, then an isolation forest on their statistics.

The forest knows what good documents look like.  Random splits separate an unusual
document from them after few steps, so a short path marks it as an anomaly.  The limit
between usual and anomalous comes from all labelled documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from custpulse.llm.common import documents, stored

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_SPACE = " \t\n\v\f\r"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
BASE_FAILED = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines, and words in repeated
    runs of three.  A null text has none."""
    text = text or ""
    words = _WORD.findall(text)
    lines = [line for line in text.split("\n") if line.strip(_SPACE)]
    runs = list(zip(words, words[1:], words[2:]))
    times = Counter(runs)
    repeated = 0
    if len(times) < len(runs):
        covered = np.zeros(len(words), bool)
        twice = np.fromiter((times[run] > 1 for run in runs), bool, len(runs))
        for shift in range(3):
            covered[shift:shift + len(runs)] |= twice
        repeated = int(covered.sum())
    return (len(words), sum(map(len, words)), sum(map(text.count, "#*$%&|<>")), len(lines) - len(set(lines)), repeated)


def _features(counts: np.ndarray) -> np.ndarray:
    """Shares that don't depend on a document's length, and the logarithm of its length."""
    words, chars, symbols, lines, repeated = counts.astype(np.float64).T
    some = np.maximum(words, 1)
    return np.column_stack([np.log1p(words), chars / some, symbols / some, lines / some, repeated / some])


class IsolationForest:
    """Random trees, each over a small sample, as arrays of nodes."""

    def __init__(self, rows: np.ndarray, trees: int = 100, sample: int = 256, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.depth = max(1, int(np.ceil(np.log2(max(2, min(sample, len(rows)))))))
        size = 2 ** (self.depth + 1)
        self.feature = np.zeros((trees, size), np.int64)
        self.limit = np.full((trees, size), np.inf)
        self.path = np.zeros((trees, size))
        low, high = rows.min(axis=0), rows.max(axis=0)
        margin = 0.5 * (high - low) + 1e-3
        for tree in range(trees):
            held = {1: (rows[rng.choice(len(rows), min(sample, len(rows)), replace=False)], low - margin, high + margin)}
            for node in range(1, size):
                if node not in held:
                    continue
                own, a, b = held.pop(node)
                depth = node.bit_length() - 1
                self.path[tree, node] = depth + self.usual(len(own))
                if len(own) <= 1 or depth == self.depth:
                    continue
                # Splits fall anywhere in the node's box, so places without rows are cut off early.
                k = int(rng.integers(rows.shape[1]))
                cut = rng.uniform(a[k], b[k])
                self.feature[tree, node], self.limit[tree, node] = k, cut
                below, upper, lower = own[:, k] < cut, b.copy(), a.copy()
                upper[k] = lower[k] = cut
                held[2 * node], held[2 * node + 1] = (own[below], a, upper), (own[~below], lower, b)
        self.split = np.isfinite(self.limit)
        self.scale = self.usual(min(sample, len(rows))) or 1.0

    @staticmethod
    def usual(n: int) -> float:
        """Mean path length of an unsuccessful search among n rows."""
        return 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n if n > 2 else float(n == 2)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """From 0 to 1; higher is more anomalous."""
        total, each = np.zeros(len(rows)), np.arange(len(rows))
        for feature, limit, split, path in zip(self.feature, self.limit, self.split, self.path):
            node = np.ones(len(rows), np.int64)
            for _ in range(self.depth):
                node = np.where(split[node], 2 * node + (rows[each, feature[node]] >= limit[node]), node)
            total += path[node]
        return 2 ** (-total / len(self.path) / self.scale)


def judge(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000, lost: float = 0.005) -> DataFrame:
    """Add the counts, base_failed, anomaly (0 to 1) and kept to the documents.

    ``docs`` needs doc_id and text; text is dropped, other columns are kept.  ``labels``
    needs doc_id and quality (1 good, 0 bad).  The forest grows on at most
    ``sample_rows`` good documents that pass the rules, chosen by a hash.  The limit is
    the one that best separates all labelled documents among those that lose at most the
    share ``lost`` of the good ones.  Without good labelled documents the rules alone
    decide.  Null and empty texts have no words and fail the rules.
    """
    added = [*COUNTS, "base_failed", "anomaly", "kept"]
    kept = [c for c in docs.columns if c != "text" and c not in added]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([text_counts(t.as_py()) for t in batch.column(batch.num_columns - 1)], np.int64).reshape(-1, 5)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *map(pa.array, found.T)], [*batch.schema.names[:-1], *COUNTS])

    rows = docs.select(*kept, F.col("text").cast("string").alias("text"))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema[:-1]), *(f"{c} bigint" for c in COUNTS)])
    counted = stored(rows.mapInArrow(count, schema).withColumn("base_failed", F.expr(BASE_FAILED)), "quality-counts")

    known = labels.where("quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality#"))
    labelled = stored(counted.where("NOT base_failed").join(known, "doc_id").select("doc_id", *COUNTS, "quality#"), "quality-labelled")
    good = (labelled.where("`quality#` = 1").orderBy(F.xxhash64("doc_id"), *COUNTS).limit(sample_rows).select(*COUNTS).toPandas())
    if good.empty:
        return counted.select(*kept, *COUNTS, "base_failed", F.lit(None).cast("double").alias("anomaly"),
                              (~F.col("base_failed")).alias("kept"))
    forest = docs.sparkSession.sparkContext.broadcast(IsolationForest(_features(good.to_numpy())))

    @F.pandas_udf("double")
    def anomaly(*counts: pd.Series) -> pd.Series:
        return pd.Series(forest.value.score(_features(np.column_stack(counts))))

    # How many good and bad documents lie in each thousandth of the score.
    bins = (labelled.groupBy(F.ceil(1000 * anomaly(*COUNTS)).alias("bin"), "quality#").agg(F.count(F.lit(1)).alias("n")).toPandas())
    above = np.array([np.bincount(b["bin"].astype(int), b["n"], 1002)[::-1].cumsum()[::-1]
                      for b in (bins[bins["quality#"] == q] for q in (0, 1))])
    share = above / np.maximum(above[:, :1], 1)
    limit = int(np.where(share[1] <= lost, share[0] - share[1], -1).argmax())
    verdict = F.ceil(1000 * F.col("anomaly")) < limit
    return (counted.withColumn("anomaly", anomaly(*COUNTS))
            .select(*kept, *COUNTS, "base_failed", "anomaly", (~F.col("base_failed") & verdict).alias("kept")))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule counts of each document and whether to keep it."""
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")
    return judge(documents(spark, tables_dir).select("doc_id", "text"), labels)
