"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, tables_dir) and works on what the one before it kept.
Between stages the documents are written to Parquet and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from custpulse.llm.common import documents, stored
from custpulse.llm.decontaminate import without_benchmark
from custpulse.llm.encoding import tokenizer_text
from custpulse.llm.language import in_known_languages
from custpulse.llm.packing import pack_documents
from custpulse.llm.secrets import without_secrets
from custpulse.llm.simhash import one_of_each_group


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters or in no language of the corpus."""
    return in_known_languages(docs)


def near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return one_of_each_group(docs)


def benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return without_benchmark(docs, spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet"))


def secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark."""
    return without_secrets(docs, "doc_id", "source")


def sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 2048."""
    return pack_documents(docs, tokenizer_text("word_bpe_49k.json"), end_id=0, capacity=2048)


STAGES = [
    ("known_languages", known_languages),
    ("near_copies", near_copies),
    ("benchmark_passages", benchmark_passages),
    ("secrets", secrets),
    ("sequences", sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table: every packed piece with its tokens."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
