"""Running sums within groups, computed without putting a whole group in one task.

A plain window ``sum(...) OVER (PARTITION BY file ORDER BY line_no)`` sends
every line of a file to one task; a file holding a third of the data would
stall the job.  Here the integer order column is cut into fixed-width
buckets:

1. each bucket's total is an ordinary aggregation (partial sums per task);
2. a window over the bucket totals, one row per bucket, gives each bucket's
   starting value;
3. a window within each ``(group, bucket)``, at most ``bucket_width`` distinct
   order values, gives each row's place in its bucket.

The result is exact.  Step 2 holds one row per bucket of a group, which is
``bucket_width`` times fewer rows than the group itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_WIDTH = 1 << 16


def _bucket(order: str, bucket_width: int):
    # Never null, so joins on it infer no null filter and both branches of a prefix sum
    # stay identical up to their shared shuffle.
    return F.coalesce(F.floor(F.col(order) / F.lit(bucket_width)).cast("long"), F.lit(0).cast("long"))


def _join_on_group(rows: DataFrame, starts: DataFrame, group: list[str]) -> DataFrame:
    """Join per-bucket starts back to the rows; group keys match null-safely."""
    renamed = starts
    for i, g in enumerate(group):
        renamed = renamed.withColumnRenamed(g, f"_g{i}")
    cond = rows["_bucket"] == renamed["_bucket"]
    for i, g in enumerate(group):
        cond = cond & rows[g].eqNullSafe(renamed[f"_g{i}"])
    return rows.join(renamed, cond, "inner").drop(renamed["_bucket"]).drop(*[f"_g{i}" for i in range(len(group))])


def exclusive_prefix_sum(
    df: DataFrame,
    group: Sequence[str],
    order: str,
    value: Column,
    out: str = "prefix",
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the same ``group`` with smaller ``order``.

    ``order`` must be an integer column, unique within each group (de-duplicate first).
    """
    group = list(group)
    rows = df.withColumn("_bucket", _bucket(order, bucket_width)).withColumn("_value", value.cast("long"))
    totals = rows.groupBy(*group, "_bucket").agg(F.sum("_value").alias("_total"))
    before_bucket = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(*group, "_bucket", F.coalesce(F.sum("_total").over(before_bucket), F.lit(0)).alias("_start"))
    within = Window.partitionBy(*group, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("_within", F.coalesce(F.sum("_value").over(within), F.lit(0)))
    return (
        _join_on_group(placed, starts, group)
        .withColumn(out, (F.col("_start") + F.col("_within")).cast("long"))
        .drop("_bucket", "_value", "_start", "_within")
    )


def rank_within_groups(
    df: DataFrame,
    group: Sequence[str],
    order: str,
    out: str = "rank",
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Add ``out``: the 1-based position of each row among its group's rows by ``order``.

    ``order`` must be an integer column, unique within each group.
    """
    ranked = exclusive_prefix_sum(df, group, order, F.lit(1), out, bucket_width)
    return ranked.withColumn(out, F.col(out) + 1)


def first_rows_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: str,
    limit: int,
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """The first ``limit`` rows of each group by ``order`` (integer, unique within a group).

    Buckets whose start already lies past the limit are dropped before any row of them
    is ranked, so the cost beyond the bucket totals is bounded by ``limit`` per group.
    """
    group = list(group)
    rows = df.withColumn("_bucket", _bucket(order, bucket_width))
    totals = rows.groupBy(*group, "_bucket").agg(F.count(F.lit(1)).alias("_total"))
    before_bucket = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(
        *group, "_bucket", F.coalesce(F.sum("_total").over(before_bucket), F.lit(0)).alias("_start")
    ).filter(F.col("_start") < limit)
    within = Window.partitionBy(*group, "_bucket").orderBy(order)
    return (
        _join_on_group(rows, starts, group)
        .withColumn("_pos", F.col("_start") + F.row_number().over(within))
        .filter(F.col("_pos") <= limit)
        .drop("_bucket", "_start", "_pos")
    )
