"""Packing documents into training sequences of a fixed length with little padding.

Which documents share a sequence depends on their lengths alone.  So the plan is made
from the number of pieces of each length, a table that never outgrows the sequence
length, and every piece finds its place from its length and its number among the
pieces of that length.  One plan covers the whole corpus at any size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from custpulse.llm.common import documents, stored
from custpulse.llm.encoding import encoder, tokenizer_text

_PIECES = ("doc_id bigint, piece int, start bigint, length bigint, tokens binary, part int, nth bigint")


def best_two_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Fill sequences of ``capacity``: a list of (repetitions, [(length, uses), ...]).

    Each sequence is filled greedily, always with the longest piece that still fits.
    Then its shortest piece gives way to two unpacked ones if these fill the gap it
    leaves more tightly.  As long as every length it uses is in stock, the next
    sequence would be filled alike, so alike sequences are planned at once.
    """
    stock = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        stock[length] = n
    plan = []
    while stock.any():
        left, room, used = stock.copy(), capacity, {}
        while room and (fits := np.flatnonzero(left[:room + 1])).size:
            length = int(fits[-1])
            n = int(min(room // length, left[length]))
            used[length] = n
            left[length] -= n
            room -= n * length
        if room and left.any():
            short = min(used)
            gap = room + short
            first = np.flatnonzero(left[:gap])
            # The longest stocked length up to x, for each x.
            upto = np.maximum.accumulate(np.where(left > 0, np.arange(capacity + 1), 0))
            second = upto[gap - first]
            twice = (second == first) & (left[first] < 2)
            second = np.where(twice, upto[np.maximum(second - 1, 0)], second)
            total = np.where(second > 0, first + second, 0)
            if total.size and total.max() > short:
                best = int(total.argmax())
                used[short] -= 1
                for length in (int(first[best]), int(second[best])):
                    used[length] = used.get(length, 0) + 1
        used = {length: n for length, n in used.items() if n}
        times = min(int(stock[length]) // n for length, n in used.items())
        for length, n in used.items():
            stock[length] -= times * n
        plan.append((times, sorted(used.items(), reverse=True)))
    return plan


def encode_pieces(docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int) -> DataFrame:
    """Encode every text, end it with ``end_id`` and cut only what exceeds ``capacity``.

    ``docs`` needs doc_id and text; other columns are ignored.  Null and empty texts
    are the end id alone; repeated rows are packed as often as they occur.  Returns a
    stored table: doc_id, piece, start, length, tokens (little-endian unsigned 32-bit
    ids), and part and nth, which number the pieces of a length within a task.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_json)
        end = np.array([end_id], "<u4").tobytes()
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = []
                for doc_id, text in zip(*(c.to_pylist() for c in batch.slice(at, 1000).columns)):
                    raw = encode.encode(text) + end
                    for piece, start in enumerate(range(0, len(raw), 4 * capacity)):
                        own = raw[start:start + 4 * capacity]
                        rows.append((doc_id, piece, start // 4, len(own) // 4, own, part, seen[len(own) // 4]))
                        seen[len(own) // 4] += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(),
                                                                 pa.binary(), pa.int32(), pa.int64()))],
                    ["doc_id", "piece", "start", "length", "tokens", "part", "nth"])

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return stored(rows.mapInArrow(pieces, _PIECES), "packing-pieces")


def place_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give each piece a sequence_id and its offset there, in place of part and nth.

    Needs length, part and nth of :func:`encode_pieces`; all other columns are kept.
    """
    by_part = pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = by_part.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    # At most one row for each length up to the capacity.
    counts = {r["length"]: r["n"] for r in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}

    runs, sequence, ranks = [], 0, dict.fromkeys(counts, 0)
    for times, used in best_two_fit(counts, capacity):
        offset = 0
        for length, n in used:
            runs.append((length, ranks[length], sequence, n, offset))
            ranks[length] += times * n
            offset += length * n
        sequence += times
    runs = np.array(sorted(runs), np.int64).reshape(-1, 5)
    first_run = np.searchsorted(runs[:, 0], np.arange(capacity + 2))

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        size, nth, run = length.to_numpy(), rank.to_numpy(), np.zeros(len(length), np.int64)
        for own in np.unique(size):
            here, a, b = size == own, first_run[own], first_run[own + 1]
            run[here] = a + np.searchsorted(runs[a:b, 1], nth[here], side="right") - 1
        _, first, sequence, uses, offset = runs[run].T
        return pd.DataFrame({"sequence_id": sequence + (nth - first) // uses,
                             "offset": offset + (nth - first) % uses * size})

    return (pieces.join(bases, ["part", "length"])
            .withColumn("place", place("length", F.col("base") + F.col("nth")))
            .select(*(c for c in pieces.columns if c not in ("part", "nth")), "place.sequence_id", "place.offset"))


def pack_documents(docs: DataFrame, tokenizer_json: str, end_id: int = 0, capacity: int = 2048) -> DataFrame:
    """Every piece of every document with its tokens and its place in a sequence."""
    return place_pieces(encode_pieces(docs, tokenizer_json, end_id, capacity), capacity)


def packed_piece_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens and report each piece's place,
    its length and a checksum of its ids."""
    pieces = encode_pieces(documents(spark, tables_dir), tokenizer_text("word_bpe_49k.json"), 0, 2048)
    digests = pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens")
    return place_pieces(digests, 2048).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
