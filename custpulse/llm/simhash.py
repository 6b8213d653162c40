"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Equal fingerprints are merged first, so copies cost one row.  A fingerprint is cut
into radius + 2 blocks.  Two of them within the radius agree in at least two blocks,
so they meet in a bucket of some pair of blocks.  Within sorted buckets the
fingerprints are compared as vertical bit planes: one step compares every row with the
row a fixed distance below it, and adds the differing bits with carry-save counters.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from custpulse.llm.common import documents, stored
from custpulse.operators.baskets import connected_components

_WIDTH = 64
_SEED = 42


def _fingerprint(text: bytes | None, shingle_words: int) -> int:
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    size = min(shingle_words, len(words))
    starts = [0, *ends[:len(words) - size].tolist()]
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], _SEED)
                       for a, b in zip(starts, (ends[size - 1:] - 1).tolist())], "<u8")
    ones = np.zeros(_WIDTH, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add the SimHash of the text as a bigint column ``fingerprint``.

    Letters A-Z are lower-cased, words end at ASCII white space and shingles are
    hashed with XXH64.  A text with fewer words is one shingle; a text without words,
    or null, has fingerprint 0.  All other columns are kept.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [_fingerprint(t.as_py(), shingle_words) for t in batch.column(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(marks, pa.int64())],
                                             [*batch.schema.names[:-1], "fingerprint"])

    kept = [c for c in docs.columns if c not in ("text", "fingerprint")]
    rows = docs.select(*kept, F.col("text").cast("binary").alias("text"))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema[:-1]), "fingerprint bigint"])
    return rows.mapInArrow(add, schema)


def close_pairs(marks: np.ndarray, buckets: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that join all rows of a bucket which close fingerprints connect.

    ``buckets`` is sorted.  Rows already joined aren't compared again, so the links
    are as many as the rows at most, however many pairs are close.
    """
    n, links = len(marks), []
    words = -(-n // 64) + 1
    bits = np.zeros((_WIDTH, words * 64), np.uint8)
    bits[:, :n] = np.unpackbits(marks.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").T
    planes = np.packbits(bits, axis=1, bitorder="little").view("<u8")
    counters = radius.bit_length()
    group = np.arange(n)
    for step in range(1, n):
        same = buckets[:-step] == buckets[step:]
        if not same.any():
            break
        open_ = same & (group[:-step] != group[step:])
        if not open_.any():
            continue
        skip, shift = divmod(step, 64)
        below = np.zeros_like(planes)
        below[:, :words - skip] = planes[:, skip:] >> np.uint64(shift)
        if shift:
            below[:, :words - skip - 1] |= planes[:, skip + 1:] << np.uint64(64 - shift)
        differ = planes ^ below
        # Counters start so that they overflow at radius + 1 differing bits.
        start = (1 << counters) - radius - 1
        count = [np.full(words, -(start >> k & 1) & (2 ** 64 - 1), np.uint64) for k in range(counters)]
        far = ~np.packbits(np.pad(open_, (0, words * 64 - len(open_))), bitorder="little").view("<u8")
        for k in range(_WIDTH):
            carry = differ[k]
            for c in count:
                c ^= carry
                carry = carry & ~c
            far |= carry
            if k % 8 == 7 and (far == 2 ** 64 - 1).all():
                break
        else:
            near = np.unpackbits((~far).view(np.uint8), bitorder="little")[:n - step]
            for a in np.flatnonzero(near).tolist():
                if group[a] != group[a + step]:
                    links.append((a, a + step))
                    group[group == group[a + step]] = group[a]
    return links


def fingerprint_links(marks: DataFrame, radius: int, block_rows: int = 2048) -> DataFrame:
    """Links between distinct fingerprints that connect all those within the radius.

    A bucket with more than ``block_rows`` rows is dealt into blocks, and each pair of
    blocks is compared in a group of its own, so no bucket has to fit in one task.
    """
    edges = np.linspace(0, _WIDTH, radius + 3).astype(int).tolist()
    masks = [(((1 << b) - 1) ^ ((1 << a) - 1)) | (((1 << d) - 1) ^ ((1 << c) - 1))
             for (a, b), (c, d) in combinations(list(zip(edges, edges[1:])), 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*(F.struct(F.lit(k).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
                     for k, m in enumerate(signed)))
    rows = marks.select("fingerprint", F.explode(keys).alias("key")).select("fingerprint", "key.table", "key.bits")
    sizes = (rows.groupBy("table", "bits").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
             .select("table", "bits", F.ceil(F.col("n") / block_rows).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    dealt = (rows.join(sizes, ["table", "bits"]).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("fingerprint", F.xxhash64("table", "bits", F.least("own", "other"),
                                               F.greatest("own", "other")).alias("bucket")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(marks: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
            found = np.array(close_pairs(marks, buckets, radius), np.int64).reshape(-1, 2)
            return pa.RecordBatch.from_arrays([pa.array(marks[found[:, 0]]), pa.array(marks[found[:, 1]])], ["a", "b"])

        held = [np.zeros(0, np.int64)] * 2
        for batch in batches:
            marks, buckets = (np.concatenate([h, c.to_numpy(zero_copy_only=False)]) for h, c in zip(held, batch.columns))
            # Whole buckets only; the last one may go on in the next batch.
            cut = int(np.searchsorted(buckets, buckets[-1]))
            at = 0
            while at < cut:
                to = cut if cut - at <= 2 * block_rows else max(
                    int(np.searchsorted(buckets, buckets[at + 2 * block_rows])), int(np.searchsorted(buckets, buckets[at], "right")))
                yield links(marks[at:to], buckets[at:to])
                at = to
            held = [marks[cut:], buckets[cut:]]
        if len(held[0]):
            yield links(*held)

    return (dealt.repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(compare, "a bigint, b bigint").distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """Add fingerprint and component (bigint) and component_id to the documents.

    ``docs`` needs doc_id and text; text is dropped, other columns are kept.  Documents
    whose fingerprints differ in at most ``radius`` bits are linked, and component_id is
    the smallest doc_id that links reach.  It is null where all of these are null;
    component, the smallest fingerprint reached, always names the group.
    Rows that share an id or a text stay separate rows.
    """
    kept = [c for c in docs.columns if c not in ("fingerprint", "component", "component_id")]
    marked = stored(fingerprints(docs.select(*kept), shingle_words), "simhash-fingerprints")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "simhash-distinct")
    links = stored(fingerprint_links(distinct, radius), "simhash-links")
    labels = connected_components(links, "a", "b").select(F.col("node").alias("fingerprint"), "label")
    grouped = distinct.join(labels, "fingerprint", "left").withColumn("label", F.coalesce("label", "fingerprint"))
    firsts = grouped.groupBy("label").agg(F.min("first_id").alias("component_id"))
    components = grouped.join(firsts, "label").select("fingerprint", F.col("label").alias("component"), "component_id")
    return marked.join(components, "fingerprint").select(*marked.columns, "component", "component_id")


def one_of_each_group(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """The documents without near copies: of each group the row with the smallest id stays.

    All columns are kept.  Null ids come last; ties go by a hash of the text, and of rows
    equal in id and text one stays.
    """
    key = F.xxhash64(F.col("text").cast("string"))
    groups = (near_duplicates(docs.select("doc_id", "text", key.alias("text_key")), shingle_words, radius)
              .groupBy("component", "doc_id", "text_key").agg(F.count(F.lit(1)).alias("n")))
    first = F.min(F.struct(F.isnull("doc_id").alias("none"), "doc_id", "text_key", "n")).alias("first")
    firsts = stored(groups.groupBy("component").agg(first).select("first.*"), "simhash-firsts")

    def chosen(condition: str) -> DataFrame:
        own = firsts.where(condition).alias("f")
        return docs.alias("d").join(own, F.col("d.doc_id").eqNullSafe(F.col("f.doc_id"))
                                    & (F.xxhash64(F.col("d.text").cast("string")) == F.col("f.text_key")), "left_semi")

    return chosen("n = 1").unionByName(chosen("n > 1").dropDuplicates(["doc_id", "text"]))


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint and the group of near copies it belongs to."""
    found = near_duplicates(documents(spark, tables_dir).select("doc_id", "text"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
