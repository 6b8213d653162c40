"""Running sums and previous-row values per key, without one task per key.

``Window.partitionBy(key)`` sends every row of a key to one task, so a key
holding a third of the data becomes a third of the job on one core.  The
ordered scan here splits keys instead:

1. ``repartitionByRange(keys + order)`` cuts the sorted order into ranges of
   similar size; a heavy key spans several consecutive ranges.  Each row keeps
   the number of its range as a column.
2. Window functions run within (range, key), so no task sorts more than its
   ranges.  Their result is checkpointed.
3. Only a range's first and last key can go on in another range.  Their first
   and last rows, at most two of each per range, give every range what the
   earlier ranges hold of its first key: one small row per range.
4. That row is added to the range's rows of that key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custpulse.config import checkpoint_root

_NULL = "\x00<null>"
_KEY = "_scan_key"
_RANGE = "_scan_range"


def _key_text(keys: list[str]) -> Column:
    """The key as one string that is never NULL."""
    return F.concat_ws("\x01", *[F.coalesce(F.col(k).cast("string"), F.lit(_NULL)) for k in keys])


def ordered_scan(df: DataFrame, keys: list[str], order: list, sum_cols=(), lag_cols=(), last_cols=(),
                 change_cols=(), gap: tuple[str, dt.timedelta] | None = None,
                 partitions: int | None = None) -> DataFrame:
    """Per key, in ``order`` (column names or Columns such as ``col(x).desc()``):

    * ``run_<c>``: inclusive cumulative sum of integer column c (NULL as 0);
    * ``prev_<c>``: c on the previous row of the same key (NULL on the first);
    * ``last_<c>``: c on the latest row up to this one where it isn't NULL, for
      as-of joins: the rows to be found carry a value, the others NULL;
    * ``run_changes`` (when change_cols is given): 1 on a key's first row, plus
      one for every row where some change column differs from the previous
      row: a run number for runs of equal values, or a dense rank;
    * with ``gap=(c, delta)`` a run also starts where timestamp c is more than
      delta after the previous row's (sessions: equal gaps stay in the run).

    Rows of one key tied in ``order`` are scanned in an arbitrary order, and
    a range cannot split equal (key, order) values: make ``order`` unique
    within a key (add an id column) so that any key can be spread.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    order = [F.col(o) if isinstance(o, str) else o for o in order]
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    breaks = list(dict.fromkeys([*change_cols, *([gap[0]] if gap else [])]))
    carried = list(dict.fromkeys([*lag_cols, *breaks]))
    sums = [*sum_cols, *(["changes"] if breaks else [])]

    def differs(now, before) -> Column:
        """Whether a row starts a new run after the row before it."""
        found = F.lit(False)
        for c in change_cols:
            found = found | ~now(c).eqNullSafe(before(c))
        if gap:
            found = found | F.coalesce(now(gap[0]) - before(gap[0]) > F.lit(gap[1]), F.lit(False))
        return found

    rows = Window.partitionBy(_RANGE, _KEY).orderBy(*order)
    upto = rows.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranged = (df.withColumn(_KEY, _key_text(keys)).repartitionByRange(n, *keys, *order)
              .withColumn(_RANGE, F.spark_partition_id()).repartitionById(n, F.col(_RANGE)))
    local = ranged.select("*", (F.row_number().over(rows) == 1).alias("_first"),
                          F.lead(F.lit(1)).over(rows).isNull().alias("_last"),
                          *[F.lag(c).over(rows).alias(f"_prev_{c}") for c in carried],
                          *[F.last(c, ignorenulls=True).over(upto).alias(f"_latest_{c}") for c in last_cols])
    added = {c: F.coalesce(F.col(c).cast("bigint"), F.lit(0)) for c in sum_cols}
    if breaks:
        added["changes"] = (F.col("_first") | differs(F.col, lambda c: F.col(f"_prev_{c}"))).cast("bigint")
    local = local.select("*", *[F.sum(value).over(upto).alias(f"_run_{c}") for c, value in added.items()]).checkpoint()

    # The first and the last key of each range, with their first and last rows there.
    key = F.struct(*keys)
    head = F.struct(_KEY, *[F.col(c).alias(f"head_{c}") for c in breaks])
    tail = F.struct(F.lit(True).alias("goes_on"), *[F.col(f"_run_{c}").alias(f"sum_{c}") for c in sums],
                    *[F.col(c).alias(f"tail_{c}") for c in carried],
                    *[F.col(f"_latest_{c}").alias(f"latest_{c}") for c in last_cols])
    at_first, at_last = F.when(F.col("_first"), key), F.when(F.col("_last"), key)
    edges = (local.where("_first OR _last").groupBy(_RANGE)
             .agg(F.array_distinct(F.array(
                 F.struct(F.min_by(head, at_first).alias("h"), F.min_by(tail, at_last).alias("t")),
                 F.struct(F.max_by(head, at_first).alias("h"), F.max_by(tail, at_last).alias("t")))).alias("e"))
             .select(_RANGE, F.inline("e")).select(_RANGE, "h.*", "t.*"))

    ranges = Window.partitionBy(_KEY).orderBy(_RANGE)
    earlier = ranges.rowsBetween(Window.unboundedPreceding, -1)
    edges = edges.select("*", F.lag("goes_on").over(ranges).alias("_continued"),
                         *[F.lag(f"tail_{c}").over(ranges).alias(f"_before_{c}") for c in carried])
    if breaks:
        # A range counts its first row as the start of a run, also where the run goes on.
        same = F.col("_continued").isNotNull() & ~differs(lambda c: F.col(f"head_{c}"), lambda c: F.col(f"_before_{c}"))
        edges = (edges.withColumn("_same", same.cast("bigint"))
                 .withColumn("sum_changes", F.col("sum_changes") - F.col("_same")))
    carry = {c: F.sum(f"sum_{c}").over(earlier) - (F.col("_same") if c == "changes" else F.lit(0)) for c in sums}
    carries = (edges.select(_RANGE, _KEY, "_continued", *[F.col(f"_before_{c}") for c in carried],
                            *[value.alias(f"_carry_{c}") for c, value in carry.items()],
                            *[F.last(f"latest_{c}", ignorenulls=True).over(earlier).alias(f"_earlier_{c}") for c in last_cols])
               .where("_continued"))

    # At most one row per range: only its first key can have begun before it.
    joined = local.join(F.broadcast(carries), [_RANGE, _KEY], "left")
    return joined.select(
        *df.columns,
        *[(F.col(f"_run_{c}") + F.coalesce(f"_carry_{c}", F.lit(0))).alias(f"run_{c}") for c in sums],
        *[F.when(F.col("_first") & F.col("_continued"), F.col(f"_before_{c}"))
          .otherwise(F.col(f"_prev_{c}")).alias(f"prev_{c}") for c in lag_cols],
        *[F.coalesce(f"_latest_{c}", f"_earlier_{c}").alias(f"last_{c}") for c in last_cols])
