"""Grouping spelling variants: words one letter apart, joined by pairs of trie nodes.

All words form a trie, and all reversed words another.  A word cut at one place is then a
pair of numbers: the node of what stands before the cut and the node of what stands after
it.  A word that skips one letter at the cut has such a pair too.  Two words differ by

* one replaced letter, if both have the same pair with a skipped letter;
* one inserted or deleted letter, if the pair of one with a skipped letter is the pair of
  the other without.

The numbers stand for exact strings, so nothing is left to verify, and a pair is shared by
no more words than there are letters.

Both tries are numbered by sorting.  A word brings the nodes beyond what it shares with the
word before it.  Each range of the sorted words numbers its own nodes; the path that goes on
from the range before is known from one row per range.
"""

from __future__ import annotations

from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from custpulse.llm.common import stored

_RANGE_BITS = 40


def letter_runs(text: Column, min_length: int = 1) -> Column:
    """All maximal runs of at least so many Latin letters, A-Z in lower case."""
    runs = F.regexp_extract_all(text, F.lit(f"[A-Za-zÀ-ÿ]{{{min_length},}}+"), 0)
    return F.transform(runs, lambda run: F.when(run.rlike("[A-Z]"), F.translate(
        run, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")).otherwise(run))


def number_nodes(words: DataFrame, text: str, nodes: str) -> DataFrame:
    """Add the numbers of a text's trie nodes, from the root to the whole text.

    Equal beginnings of different texts have equal numbers, and no others.  The texts must
    be distinct and not null.
    """
    spark = words.sparkSession
    schema = T.StructType([*words.schema.fields, T.StructField("range#", T.LongType()),
                           T.StructField("local#", T.ArrayType(T.LongType()))])

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, path, used = "", [], 0
        number = TaskContext.get().partitionId()
        for batch in batches:
            paths = []
            for word in batch.column(text).to_pylist():
                shared = len(commonprefix((before, word))) + 1 if path else 0
                new = len(word) + 1 - shared
                path = [*path[:shared], *range(used, used + new)]
                used += new
                before = word
                paths.append(path)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([number] * len(paths), pa.int64()), pa.array(paths, pa.list_(pa.int64()))],
                names=[*batch.schema.names, "range#", "local#"])

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    swept = stored(words.repartitionByRange(parts, text).sortWithinPartitions(text).mapInArrow(sweep, schema), "trie")

    # One row per range.  A range's first word has the numbers 0, 1, 2 ... there.
    ranges = (swept.groupBy("range#").agg(F.min(text).alias("first"), F.max(text).alias("last"),
                                          F.max_by("local#", text).alias("path")).orderBy("range#").collect())
    inherited, before, path = [], None, []
    for r in ranges:
        known = path[:len(commonprefix((before, r.first))) + 1] if before is not None else []
        inherited.append((r["range#"], known))
        before = r.last
        path = [known[n] if n < len(known) else (r["range#"] << _RANGE_BITS) + n for n in r.path]
    carried = F.broadcast(spark.createDataFrame(inherited, "`range#` bigint, `known#` array<bigint>"))
    numbers = F.transform("local#", lambda n: F.coalesce(
        F.get("known#", n.cast("int")), F.shiftleft("range#", _RANGE_BITS) + n))
    return swept.join(carried, "range#").select(*words.columns, numbers.alias(nodes))


def near_words(words: DataFrame) -> DataFrame:
    """For each word id with near words: how many there are, and the most frequent of them.

    ``words`` holds word, n, and the node numbers ``before`` and ``after`` of the trie and of
    the trie of reversed words; a word's own number is the last of ``before``.  ``best`` is
    a struct of n and the negated number, so that of equally frequent words the first in code
    point order is the greatest.  A pair's most frequent word finds no ``best`` in that pair,
    for the others aren't more frequent than itself.
    """
    size = F.length("word")
    after = F.reverse("after")
    whole = words.select(F.element_at("before", -1).alias("id"), "n", F.lit(0).alias("kind"),
                         F.inline(F.arrays_zip(F.col("before").alias("p"), after.alias("s"))).alias("p", "s"))
    cut = (words.select(F.element_at("before", -1).alias("id"), "n", "word", F.posexplode(
        F.arrays_zip(F.slice("before", F.lit(1), size).alias("p"), F.slice(after, F.lit(2), size).alias("s")))
        .alias("at", "pair"))
        # Deleting any letter of "oo" gives the same word: only the first one counts.
        .select("id", "n", F.when((F.col("at") > 0) & (F.substring("word", F.col("at") + 1, F.lit(1)) ==
                                                       F.substring("word", F.col("at"), F.lit(1))), 2)
                .otherwise(1).alias("kind"), "pair.p", "pair.s"))
    pair = Window.partitionBy("p", "s")
    word, kind = F.struct("n", (-F.col("id")).alias("rank")), F.col("kind")
    found = whole.unionAll(cut).select(
        "id", "n", "kind", F.count_if(kind > 0).over(pair).alias("cut"), F.count_if(kind == 1).over(pair).alias("shorter"),
        F.max(F.when(kind > 0, word)).over(pair).alias("best_cut"),
        F.max(F.when(kind == 1, word)).over(pair).alias("best_shorter"),
        F.max(F.when(kind == 0, word)).over(pair).alias("whole"))
    near = (F.when(kind == 0, F.col("shorter"))
            .otherwise(F.col("cut") - 1 + F.when((kind == 1) & F.col("whole").isNotNull(), 1).otherwise(0)))
    best = (F.when(kind == 0, F.col("best_shorter"))
            .when(kind == 1, F.greatest("best_cut", "whole")).otherwise(F.col("best_cut")))
    return (found.select("id", near.alias("near"), F.when(best["rank"] != -F.col("id"), best).alias("best"))
            .where("near > 0").groupBy("id").agg(F.sum("near").alias("n_near"), F.max("best").alias("best")))


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow each word's form to the last one: id and root, from id and form.

    Every step doubles the length of the ways followed.  A form is at least twice as
    frequent as its word, so no way has more than 63 links and six steps are enough.
    """
    roots = forms.select("id", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("id").alias("root"), F.col("root").alias("next"))
        longer = stored(roots.join(further, "root", "left").select("id", F.coalesce("next", "root").alias("root"),
                                                                   F.col("next").isNotNull().alias("moved")), "roots")
        roots = longer.drop("moved")
        if longer.where("moved").isEmpty():
            return roots


def spelling_forms(words: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """The usual form of each word, from a table with one row per occurrence (column word).

    Words are near if they differ by one inserted, deleted or replaced letter.  A word's form
    is its most frequent near word, if at least twice as frequent; ties go to the first in
    code point order.  Following forms leads to its root, the word itself if it has no form.
    Returned per word: word, form, root, n, n_near and form_n.

    Null words, words below ``min_length`` letters and below ``min_count`` occurrences are
    left out.  Other columns don't matter, and an empty table gives no rows.
    """
    counted = (words.where(F.length("word") >= max(min_length, 1)).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
               .where(F.col("n") >= min_count))
    numbered = number_nodes(counted, "word", "before")
    numbered = number_nodes(numbered.withColumn("backwards", F.reverse("word")), "backwards", "after").drop("backwards")
    near = stored(near_words(numbered), "near-words")

    names = stored(numbered.select(F.element_at("before", -1).alias("id"), "word", "n"), "words")
    usual = names.join(near, "id", "left").select("id", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                                  F.when(F.col("best.n") >= 2 * F.col("n"), F.col("best")).alias("best"))
    forms = stored(usual.select("*", (-F.col("best.rank")).alias("form")), "forms")
    roots = last_forms(forms.where("form IS NOT NULL"))

    def named(name: str) -> DataFrame:
        return names.select(F.col("id").alias(f"{name}_id"), F.col("word").alias(name))

    linked = (forms.where("form IS NOT NULL").select("id", "word", "n", "n_near", F.col("form").alias("form_id"),
                                                     F.col("best.n").alias("form_n"))
              .join(roots.withColumnRenamed("root", "root_id"), "id")
              .join(named("form"), "form_id").join(named("root"), "root_id"))
    columns = ["word", "form", "root", "n", "n_near", "form_n"]
    alone = forms.where("form IS NULL").select("word", F.lit(None).cast("string").alias("form"), F.col("word").alias("root"),
                                               "n", "n_near", F.lit(None).cast("bigint").alias("form_n"))
    return linked.select(*columns).unionAll(alone)
