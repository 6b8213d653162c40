"""Helpers shared by the corpus operators: intermediate tables and input columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from custpulse.config import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table below the shared checkpoint folder and read it back.

    Cuts the lineage: later steps read the files, so a lost executor repeats
    one read, not the work that led to it, and nothing is computed twice.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark, name)}/table"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def limited_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark a table for broadcasting if its counted rows are few enough.

    Beyond ``max_rows`` the table is returned as it is and the join shuffles.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
