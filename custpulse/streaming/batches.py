"""Exactly-once micro-batch outputs for ``foreachBatch`` sinks.

Each micro-batch writes its output under ``<path>/batch_id=<id>`` with
overwrite.  Structured Streaming replays a batch with the same id and the
same input after a failure, so a replay replaces its own folder and never
adds a second copy; reading ``<path>`` sees every committed batch once.

A stream that runs for months would leave too many small folders to list and
read.  After a run, ``merge_batches`` writes what has come so far into one
folder ``<path>/upto=<id>``, which stands for all batches up to that one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def numbered_folders(spark: SparkSession, path: str, name: str, finished: bool = False) -> list[int]:
    """The numbers n of the folders ``<path>/<name>=<n>``, ascending (a directory listing).

    ``finished`` leaves out folders whose write didn't end.
    """
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    numbers = []
    for status in fs.listStatus(root):
        label, _, number = status.getPath().getName().partition("=")
        if status.isDirectory() and label == name and (not finished or fs.exists(status.getPath().suffix("/_SUCCESS"))):
            numbers.append(int(number))
    return sorted(numbers)


def _folders(spark: SparkSession, path: str, before: int | None) -> list[str]:
    """The folders that together hold every batch (with an id below ``before``) once."""
    def earlier(numbers: list[int]) -> list[int]:
        return [n for n in numbers if before is None or n < before]

    merged = earlier(numbered_folders(spark, path, "upto", finished=True))[-1:]
    single = [n for n in earlier(numbered_folders(spark, path, "batch_id")) if not merged or n > merged[0]]
    return [f"{path}/upto={n}" for n in merged] + [f"{path}/batch_id={n}" for n in single]


def read_batches(spark: SparkSession, path: str, schema, before: int | None = None) -> DataFrame:
    """All batch outputs under ``path`` (optionally only those of ids < before)."""
    folders = _folders(spark, path, before)
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def merge_batches(spark: SparkSession, path: str, schema, more_than: int = 50) -> None:
    """Write all batches into one folder once there are more than so many since the last time.

    Only for a stopped stream: a batch that may still be replayed must stay by itself.
    """
    if len(_folders(spark, path, None)) > more_than:
        last = numbered_folders(spark, path, "batch_id")[-1]
        read_batches(spark, path, schema).write.mode("overwrite").parquet(f"{path}/upto={last}")


def run_available(query_builder, checkpoint: str):
    """Start a stream that processes everything available, then stops."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q
