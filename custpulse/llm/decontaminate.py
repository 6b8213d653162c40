"""Finding passages of benchmark items in training documents.

Everything here is DataFrame work.  A window that repeats an item nearly shares most of
its five-word shingles, so a scan of all shingles against those of the benchmark gives
every pair of document and item that can be similar enough.  For these, the shared
shingles' positions give the exact similarity of each window that can be the best.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from custpulse.llm.common import documents, limited_broadcast, stored

SHINGLE = 5


def _words(text: str) -> Column:
    """Lower-case runs of letters and digits."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _shingles(words: str) -> Column:
    """Hash of each run of five words; ``words`` must hold five or more."""
    return F.expr(f"transform(sequence(1, size({words}) - {SHINGLE - 1}), i -> xxhash64(slice({words}, i, {SHINGLE})))")


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8,
                      broadcast_rows: int = 1_000_000) -> DataFrame:
    """Pairs of document and benchmark item where the document holds a near copy.

    ``docs`` needs doc_id and text, ``benchmark`` item_id and text; other columns are
    ignored.  A near copy is a window as long as the item, or the whole of a shorter
    document, whose shingles have a Jaccard similarity of ``similarity`` or more with the
    item's; a shingle counts as often as it occurs.  Returns, for each pair, the best
    window: doc_id, item_id, similarity, first_word (from 0), n_words and text_key (a hash
    that tells documents sharing an id apart).  Letter case and punctuation don't count.
    Items and documents of fewer than five words, empty or null, match nothing.  Equal
    rows of ``docs`` give one pair; each benchmark row is an item of its own.
    """
    items = stored(benchmark.select("item_id", _words("text").alias("words")).where(F.size("words") >= SHINGLE)
                   .select(F.monotonically_increasing_id().alias("item"), "item_id", _shingles("words").alias("shingles")),
                   "benchmark-items")
    known = (items.select("item", F.size("shingles").alias("length"), F.posexplode("shingles").alias("at", "shingle"))
             .groupBy("item", "length", "shingle").agg(F.min("at").alias("at"), F.count(F.lit(1)).cast("int").alias("times")))
    pair = ["doc_id", "text_key", "item"]
    # The window's number of shingles, and the least it shares with the item if it's similar.
    window = F.least("length", "size")
    least = (F.col("length") + window) * (similarity / (1 + similarity)) - 1e-6

    hits = (docs.select("doc_id", F.col("text").cast("string").alias("text"))
            .select("doc_id", F.xxhash64("text").alias("text_key"), _words("text").alias("words"))
            .where(F.size("words") >= SHINGLE)
            .select("doc_id", "text_key", (F.size("words") - SHINGLE + 1).alias("size"),
                    F.posexplode(_shingles("words")).alias("pos", "shingle"))
            .join(limited_broadcast(known, broadcast_rows), "shingle"))
    # A shingle that the item has n times counts in a window unless n equal ones stand before
    # it there: ``back`` is the position of the n-th one before.
    placed = F.expr("""transform(places, (p, i) -> struct(p AS pos, at AS at, IF(i >= times, places[i - times], -1) AS back))""")
    near = (hits.repartition(*pair).groupBy(*pair, "length", "size", "shingle", "at", "times")
            .agg(F.sort_array(F.collect_set("pos")).alias("places"))
            .groupBy(*pair, "length", "size").agg(F.sort_array(F.flatten(F.collect_list(placed))).alias("hits"))
            .where(F.size("hits") >= least)
            .withColumn("window", window).withColumn("least", least))
    # The best window starts at a shared shingle or ends with the document.  Of equal ones the
    # first counts, so a window laid as the item lies over a shared shingle is tried as well.
    # A window over a hit holds only hits at most ``window`` places from it in the list.
    tried = F.expr("""flatten(transform(hits, (h, i) -> transform(
        array_distinct(array(least(h.pos, size - window), greatest(0, least(h.pos - h.at, size - window)))),
        s -> struct(size(filter(slice(hits, greatest(1, i + 1 - window), 2 * window + 1),
                                x -> x.pos >= s AND x.pos < s + window AND x.back < s)) AS shared, -s AS back))))""")
    found = (near.withColumn("best", F.array_max(tried)).where(F.col("best.shared") >= F.col("least"))
             .join(items.select("item", "item_id"), "item"))
    return found.select("doc_id", "item_id", (F.col("best.shared") / (F.col("length") + F.col("window") - F.col("best.shared"))).alias("similarity"),
                        (-F.col("best.back")).alias("first_word"), (F.col("window") + SHINGLE - 1).alias("n_words"), "text_key")


def without_benchmark(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    bad = benchmark_matches(docs, benchmark, **options).select("doc_id", "text_key").distinct()
    bad = limited_broadcast(stored(bad, "benchmark-documents"), 1_000_000).alias("bad")
    return docs.alias("d").join(bad, F.col("d.doc_id").eqNullSafe(F.col("bad.doc_id"))
                                & (F.xxhash64(F.col("d.text").cast("string")) == F.col("bad.text_key")), "left_anti")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a near copy of a benchmark item, and where."""
    benchmark = spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")
    return benchmark_matches(documents(spark, tables_dir), benchmark).drop("text_key")
