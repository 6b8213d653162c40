"""Parallel extraction of a relational table over JDBC, staged as Parquet.

The table is read as several range queries on a numeric split column, one
Spark task each.  The first range also takes rows whose split value is NULL
and the first and last ranges are open-ended, so rows outside the chosen
bounds are read exactly once and none is lost or doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _quote(column: str) -> str:
    return '"' + column.replace('"', '""') + '"'


def range_predicates(column: str, lower: int, upper: int, partitions: int) -> list[str]:
    """WHERE clauses that split the table into ``partitions`` disjoint ranges.

    Together they cover every row: NULL split values go to the first range,
    values below ``lower`` to the first and values at or above the last
    boundary to the last.
    """
    if partitions < 1 or upper < lower:
        raise ValueError("need partitions >= 1 and upper >= lower")
    col = _quote(column)
    if partitions == 1:
        return ["1 = 1"]
    step = max(1, -(-(upper - lower) // partitions))
    bounds = [lower + i * step for i in range(1, partitions)]
    bounds = sorted(set(b for b in bounds if b <= upper)) or [upper]
    preds = [f"{col} < {bounds[0]} OR {col} IS NULL"]
    preds += [f"{col} >= {a} AND {col} < {b}" for a, b in zip(bounds, bounds[1:])]
    preds.append(f"{col} >= {bounds[-1]}")
    return preds


def read_table_parallel(spark: SparkSession, url: str, table: str, split_column: str,
                        lower: int, upper: int, partitions: int,
                        properties: dict[str, str] | None = None, fetch_size: int = 10000) -> DataFrame:
    """Read ``table`` as ``partitions`` parallel range queries."""
    props = {"fetchsize": str(fetch_size), **(properties or {})}
    return spark.read.jdbc(url, table, predicates=range_predicates(split_column, lower, upper, partitions),
                           properties=props)


def extract_to_parquet(spark: SparkSession, url: str, table: str, split_column: str,
                       lower: int, upper: int, partitions: int, out_path: str,
                       properties: dict[str, str] | None = None) -> DataFrame:
    """Stage the whole table as Parquet (replacing the previous extract) and read it back."""
    df = read_table_parallel(spark, url, table, split_column, lower, upper, partitions, properties)
    df.write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def write_table_jdbc(df: DataFrame, url: str, table: str, mode: str = "append",
                     properties: dict[str, str] | None = None, batch_size: int = 10000,
                     partitions: int | None = None) -> None:
    """Bulk-load rows into a database table with batched inserts per partition.

    Each partition commits on its own, so validate the rows before calling this
    (as the typed purchase load does); ``partitions`` bounds the number of
    concurrent connections.
    """
    out = df.coalesce(partitions) if partitions else df
    props = {"batchsize": str(batch_size), **(properties or {})}
    out.write.jdbc(url, table, mode=mode, properties=props)
