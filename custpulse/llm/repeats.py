"""Removing long byte strings that occur more than once in a corpus, exactly.

A string of the given length may start at nearly every byte, far too many to compare one
by one.  So most are settled in groups of neighbours, by hashes:

* Runs: neighbouring strings that share the part, a third as long, with the smallest hash.
* Blocks: of runs not settled, 16 neighbours each, counted from that part's place.

All strings of a group contain its core, and all lie within its extent.  If an extent
occurs twice, so do all its strings.  If a core occurs once, none of them does.  Otherwise
the group is split, and so is one copy of each other extent with that core, for its
strings may be the partners.  Hashes are counted where they arise first, so a string that
half the corpus repeats costs no task more than others.

The strings of blocks not settled are sorted and merged byte by byte (``sorted_runs``).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from custpulse.llm.common import documents, stored
from custpulse.llm.sorted_runs import repeated_strings

_LEAST_LENGTH = 64
_BLOCK = 16
_BASE = 0x9E3779B97F4A7C15
_NODES = ("text_key bigint, doc_id bigint, place int, first int, last int, core bigint, extent bigint, "
          "loose boolean, inner boolean")


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(31)) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ x >> np.uint64(33)


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    return _mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


class _Hashes:
    """Hashes of any stretches of one text, from sums over its beginning."""

    powers = np.ones(1, np.uint64)
    inverses = np.ones(1, np.uint64)

    def __init__(self, data: bytes):
        n = len(data) + 1
        if len(self.powers) < n:
            size = max(n, 1 << 17)
            for name, factor in (("powers", _BASE), ("inverses", pow(_BASE, -1, 1 << 64))):
                steps = np.full(size, factor, np.uint64)
                steps[0] = 1
                setattr(_Hashes, name, np.multiply.accumulate(steps))
        self.sums = np.zeros(n, np.uint64)
        np.cumsum(_byte_values()[np.frombuffer(data, np.uint8)] * self.powers[:n - 1], out=self.sums[1:])

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[stop] - self.sums[start]) * self.inverses[start] + (stop - start).astype(np.uint64))


def _runs(data: bytes, length: int) -> tuple:
    """First and last string of each run, its smallest hash, where that lies first and
    how often the run contains it; and the text's hashes."""
    hashes = _Hashes(data)
    part = length // 3
    at = np.arange(len(data) - part + 1)
    grams = hashes.of(at, at + part)
    least, width = grams, 1
    span = length - part + 1
    while 2 * width <= span:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    least = np.minimum(least[:len(least) - (span - width)], least[span - width:])
    first = np.append(0, np.flatnonzero(least[1:] != least[:-1]) + 1)
    last = np.append(first[1:], len(least)) - 1
    smallest = least[first]
    hits = [np.flatnonzero(grams[a:b + span] == v) for a, b, v in zip(first.tolist(), last.tolist(), smallest)]
    return first, last, smallest, first + [h[0] for h in hits], np.array([len(h) for h in hits]), hashes


def _groups(data: bytes, places: list, level: int, length: int) -> tuple:
    """The runs of one text, or the blocks of the runs that begin at ``places``.

    Returns first, last, core, extent, loose, inner.  A run that contains its
    smallest hash twice is loose: it has no one place to count blocks from.  It is inner if
    it repeats a string within itself.
    """
    first, last, smallest, anchor, times, hashes = _runs(data, length)
    if level == 0:
        loose = times > 1
        inner = np.zeros(len(first), bool)
        for k in np.flatnonzero(loose):
            at = np.arange(first[k], last[k] + 1)
            inner[k] = len(np.unique(hashes.of(at, at + length))) < len(at)
        return first, last, smallest, hashes.of(first, last + length), loose, inner
    chosen = np.isin(first, places)
    first, last, smallest, anchor = (x[chosen] for x in (first, last, smallest, anchor))
    low = (first - anchor) // _BLOCK
    size = (last - anchor) // _BLOCK - low + 1
    number = np.repeat(low - np.cumsum(np.append(0, size[:-1])), size) + np.arange(size.sum())
    start = np.repeat(anchor, size) + _BLOCK * number
    own = np.repeat(smallest, size)
    stop = start + _BLOCK - 1
    core = _mixed(hashes.of(np.minimum(stop, len(data)), np.minimum(start + length, len(data))) + own + np.uint64(1))
    inside = (start >= 0) & (stop + length <= len(data))
    extent = hashes.of(np.maximum(start, 0), np.minimum(stop + length, len(data)))
    # A block that the text's ends cut has an extent like no other.
    extent = np.where(inside, extent, _mixed(extent + hashes.sums[-1] + start.astype(np.uint64)))
    return start, stop, core, extent, *[np.zeros(len(start), bool)] * 2


def _level(rows: DataFrame, level: int, length: int) -> tuple[DataFrame, DataFrame]:
    """The groups of a level, and how often each pair of core and extent occurs."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                doc_id, key, data, places = (batch.column(k)[row].as_py() for k in range(4))
                if not data or len(data) < length:
                    continue
                first, last, core, extent, loose, inner = _groups(data, places, level, length)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([key] * len(first), pa.int64()), pa.array([doc_id] * len(first), pa.int64()), pa.array(first, pa.int32()),
                     pa.array(np.maximum(first, 0), pa.int32()), pa.array(np.minimum(last, len(data) - length), pa.int32()),
                     *(pa.array(x.view(np.int64)) for x in (core, extent)), pa.array(loose), pa.array(inner)],
                    ["text_key", "doc_id", "place", "first", "last", "core", "extent", "loose", "inner"])

    groups = stored(rows.mapInArrow(find, _NODES).withColumn("id", F.monotonically_increasing_id()), f"repeats-{level}")
    classes = groups.groupBy("core", "extent").agg(
        F.count(F.lit(1)).alias("n"), F.min("id").alias("id"), F.max("loose").alias("loose"), F.max("inner").alias("inner"))
    return groups, stored(classes, f"repeats-classes-{level}")


def _settled(groups: DataFrame, classes: DataFrame) -> DataFrame:
    """Groups whose whole extent occurs more than once."""
    return groups.join(classes.where("n > 1").select("core", "extent"), ["core", "extent"]).select("text_key", "first", "last")


def _unsettled(groups: DataFrame, classes: DataFrame) -> DataFrame:
    """One group of each extent, if its core has several or it repeats a string within itself."""
    shared = (classes.groupBy("core").agg(F.count(F.lit(1)).alias("k"), F.max("loose").alias("loose"), F.max("inner").alias("inner"))
              .where("k > 1 OR inner").select("core", "loose"))
    ones = classes.select("core", "id").join(shared, "core").select("id", "loose")
    return groups.drop("loose").join(ones, "id").select("doc_id", "text_key", "place", "first", "last", "loose")


def _bounded(rows: DataFrame, column: str, most: int = 2_000_000) -> DataFrame:
    """Broadcast a table if the entries of its array column are few enough."""
    total = rows.agg(F.coalesce(F.sum(F.size(column) + 4), F.lit(0))).first()[0]
    return F.broadcast(rows) if total <= most else rows


def _joined(spans: DataFrame, length: int) -> DataFrame:
    """Join spans of a text whose strings overlap or touch."""
    before = Window.partitionBy("text_key").orderBy("first", "last")
    reach = F.max("last").over(before.rowsBetween(Window.unboundedPreceding, -1))
    number = F.sum(F.coalesce((F.col("first") > F.col("reach") + length).cast("int"), F.lit(0))).over(
        before.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (spans.withColumn("reach", reach).withColumn("number", number).groupBy("text_key", "number")
            .agg(F.min("first").alias("first"), F.max("last").alias("last")))


def without_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Cut from each text every byte that a repeated string of ``length`` bytes covers.

    ``docs`` needs doc_id and text; other columns are kept.  Texts are UTF-8 bytes, and
    text comes back as binary, since a cut may fall within a character.  A string is
    repeated if it also starts anywhere else, in the same text or another, overlaps
    included; all are judged on the input.  n_bytes, n_removed and n_spans (stretches cut)
    are added.  Null and empty texts come back empty; equal rows repeat each other.
    """
    if length < _LEAST_LENGTH:
        raise ValueError(f"strings must have {_LEAST_LENGTH} bytes or more")
    kept = [c for c in docs.columns if c not in ("text", "n_bytes", "n_removed", "n_spans")]
    key = F.xxhash64(F.col("text").cast("string"))
    data = F.col("text").cast("string").cast("binary")
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), key.alias("text_key"), data.alias("text"))
    def holding(places: DataFrame) -> DataFrame:
        """The texts with places, and these as an array."""
        return (texts.alias("t").join(_bounded(places, "places").alias("s"), F.col("t.doc_id").eqNullSafe(F.col("s.doc_id"))
                                      & (F.col("t.text_key") == F.col("s.text_key")))
                .select("t.doc_id", "t.text_key", "text", "places"))

    runs, run_classes = _level(texts.withColumn("places", F.expr("CAST(array() AS array<int>)")), 0, length)
    mixed_runs = stored(_unsettled(runs, run_classes), "repeats-runs-to-split")
    starts = mixed_runs.where("NOT loose").groupBy("doc_id", "text_key").agg(F.collect_list("place").alias("places"))
    blocks, block_classes = _level(holding(stored(starts, "repeats-run-starts")), 1, length)
    stretches = mixed_runs.where("loose").unionByName(_unsettled(blocks, block_classes))
    stretches = stretches.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("first", "last")).alias("places"))
    single = repeated_strings(holding(stored(stretches, "repeats-stretches")), length)

    spans = _settled(runs, run_classes).unionByName(_settled(blocks, block_classes)).unionByName(
        single.select("text_key", F.col("place").alias("first"), F.col("place").alias("last"))).distinct()
    spans = _joined(spans, length)
    spans = stored(spans.groupBy("text_key").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("spans")), "repeats-spans")
    cut = _cutter(length)
    joined = docs.alias("d").join(_bounded(spans, "spans").alias("s"), key == F.col("s.text_key"), "left")
    rows = joined.select(*(F.col(f"d.`{c}`") for c in kept), data.alias("text"), F.col("s.spans").alias("spans#"))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema[:-2]),
                        "text binary, n_bytes bigint, n_removed bigint, n_spans bigint"])
    return rows.mapInArrow(cut, schema)


def _cutter(length: int) -> Callable:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = [], []
            for text, spans in zip(*batch.columns[-2:]):
                text, parts, end, n = text.as_py() or b"", [], 0, 0
                for span in spans.as_py() or []:
                    if n == 0 or span["first"] > end:
                        parts.append(text[end:span["first"]])
                        n += 1
                    end = max(end, span["last"] + length)
                texts.append(b"".join([*parts, text[end:]]))
                counts.append((len(text), len(text) - len(texts[-1]), n))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-2], pa.array(texts, pa.binary()), *(pa.array(c, pa.int64()) for c in zip(*counts))] if texts else
                [*batch.columns[:-2], pa.array([], pa.binary()), *[pa.array([], pa.int64())] * 3],
                [*batch.schema.names[:-1], "n_bytes", "n_removed", "n_spans"])
    return cut


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of each document without strings of 400 bytes that occur elsewhere."""
    found = without_repeats(documents(spark, tables_dir).select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256"))
