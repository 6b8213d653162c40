"""Streams over tables that are appended to, and now and then written anew.

A file stream takes each new file once.  It never notices that files taken
earlier are gone or replaced, as after a full refresh of the table, and would add
the new rows to those of the old table.  So each run first compares the table's
files with those of earlier runs, by path, modification time and length:

* all are still there: the stream goes on in its folder and takes what is new;
* some are not: the stream begins again in a new folder ``refresh=<n>``.

The files are listed by Spark and compared by a join, however many there are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custpulse.streaming.batches import numbered_folders

_FILE = ["path", "modificationTime", "length"]
_FILES_SEEN = "path string, modificationTime timestamp, length bigint"


def table_files(spark: SparkSession, path: str) -> DataFrame:
    """Path, modification time and length of a table's files; their content isn't read."""
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select(*_FILE)


def current_folder(spark: SparkSession, table: str, out: str) -> str:
    """The folder below ``out`` for the table as it is now; notes the files seen there."""
    number = max(numbered_folders(spark, out, "refresh"), default=0)
    files = table_files(spark, table)
    seen = f"{out}/refresh={number}/table_files"
    if numbered_folders(spark, seen, "run"):
        known = spark.read.schema(_FILES_SEEN).option("recursiveFileLookup", "true").parquet(seen)
        both = known.withColumn("known", F.lit(1)).join(files.withColumn("here", F.lit(1)), _FILE, "full")
        gone, new = both.agg(F.count_if(F.col("here").isNull()), F.count_if(F.col("known").isNull())).first()
        if not gone:
            if new:
                files = both.where("known IS NULL").select(*_FILE)
                files.write.mode("overwrite").parquet(f"{seen}/run={numbered_folders(spark, seen, 'run')[-1] + 1}")
            return f"{out}/refresh={number}"
        number += 1
    files.write.mode("overwrite").parquet(f"{out}/refresh={number}/table_files/run=0")
    return f"{out}/refresh={number}"


def follow_table(spark: SparkSession, table: str, out: str, run: Callable[[str], DataFrame]) -> DataFrame:
    """Run a stream job over a table in the folder that fits the table's present files.

    ``run`` takes the folder, where the job keeps its output and progress, and returns
    the result.  If the table is written anew in the meantime, the job runs again.
    """
    folder = current_folder(spark, table, out)
    while True:
        result = run(folder)
        now = current_folder(spark, table, out)
        if now == folder:
            return result
        folder = now
