"""Token ids of a corpus as compressed shards that can be searched without decoding.

Documents are range-partitioned by id, encoded in that order and written as shards
of whole documents.  Each shard is one row of a Parquet dataset and holds a wavelet
matrix, so one compressed file gives single tokens, counts and places of an id.
Spark's writer commits each task's file once, so a lost executor leaves no half shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from custpulse.config import work_dir
from custpulse.llm.common import documents
from custpulse.llm.encoding import encoder, tokenizer_text
from custpulse.llm.wavelet import WaveletMatrix

_SHARD = ("part int, shard int, part_start bigint, n_tokens bigint, doc_ids array<bigint>, "
          "lengths array<bigint>, matrix binary")


def write_token_shards(docs: DataFrame, path: str, tokenizer_json: str, end_id: int,
                       shard_tokens: int = 1 << 22) -> None:
    """Encode every text, end it with ``end_id`` and write the shards to ``path``.

    ``docs`` needs doc_id and text; other columns are ignored.  Shards follow
    ascending doc_id, nulls first; rows that share an id stay separate rows, ordered
    by text.  A null or empty text is the end id alone.  A shard is closed once it
    holds ``shard_tokens`` ids; a longer document makes a longer shard.
    """
    order = [F.col("doc_id").asc_nulls_first(), F.col("tie")]
    rows = (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .withColumn("tie", F.xxhash64("text"))
            .repartitionByRange(*order).sortWithinPartitions(*order, "text"))

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_json)
        bits = max(encode.tokenizer.get_vocab_size() - 1, end_id).bit_length()
        end = np.array([end_id], "<u4").tobytes()
        part, done, shard = TaskContext.get().partitionId(), 0, 0
        ids, texts, held = [], [], 0

        def close() -> pa.RecordBatch:
            values = np.frombuffer(b"".join(texts), "<u4")
            return pa.RecordBatch.from_arrays([
                pa.array([part], pa.int32()), pa.array([shard], pa.int32()), pa.array([done], pa.int64()),
                pa.array([len(values)], pa.int64()), pa.array([ids], pa.list_(pa.int64())),
                pa.array([[len(t) // 4 for t in texts]], pa.list_(pa.int64())),
                pa.array([WaveletMatrix.build(values, bits).to_bytes()], pa.binary()),
            ], ["part", "shard", "part_start", "n_tokens", "doc_ids", "lengths", "matrix"])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(doc_id)
                texts.append(encode.encode(text.as_py()) + end)
                held += len(texts[-1]) // 4
                if held >= shard_tokens:
                    yield close()
                    ids, texts, done, held, shard = [], [], done + held, 0, shard + 1
        if ids:
            yield close()

    rows.mapInArrow(shards, _SHARD).write.option("compression", "zstd").parquet(path)


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the shards: doc_id, start (ids before it in the corpus) and
    tokens, its ids as little-endian unsigned 32-bit integers, with the end id."""
    shards = spark.read.schema(_SHARD).parquet(path)
    # One row for each written partition.
    totals = shards.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, start, doc_ids, lengths = (batch.column(c)[row].as_py() for c in range(4))
                raw = WaveletMatrix.from_bytes(batch.column(4)[row].as_py()).decode().astype("<u4").tobytes()
                ends = np.cumsum([0, *lengths])
                for at in range(0, len(doc_ids), 2000):
                    here = slice(at, at + 2000)
                    cuts = ends[at:at + 2001]
                    yield pa.RecordBatch.from_arrays([
                        pa.array([part] * len(doc_ids[here]), pa.int32()), pa.array(doc_ids[here], pa.int64()),
                        pa.array(start + cuts[:-1], pa.int64()),
                        pa.array([raw[4 * a:4 * b] for a, b in zip(cuts, cuts[1:])], pa.binary()),
                    ], ["part", "doc_id", "part_start", "tokens"])

    held = shards.select("part", "part_start", "doc_ids", "lengths", "matrix").mapInArrow(
        unpack, "part int, doc_id bigint, part_start bigint, tokens binary")
    return (held.join(F.broadcast(starts), "part")
            .select("doc_id", (F.col("before") + F.col("part_start")).alias("start"), "tokens"))


def token_shard_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the documents as token shards and report each one as read back from them:
    its place in the corpus, its length and a checksum of its ids."""
    path = f"{work_dir(spark, 'token-shards')}/shards"
    write_token_shards(documents(spark, tables_dir), path, tokenizer_text("byte_bpe_50k.json"), end_id=2)
    return read_token_shards(spark, path).select(
        "doc_id", "start", (F.length("tokens") / 4).cast("bigint").alias("n_tokens"),
        F.crc32("tokens").alias("ids_crc32"))
