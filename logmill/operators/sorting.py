"""Total, composite-key and secondary sorts, range boundaries and ordered groups.

Orders are Spark's: strings compare by their UTF-8 bytes, case-sensitively,
and nulls come first in ascending order.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logmill.session import checkpoint_root


def _cols(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def uniform_draw(seed: int, *cols: str | Column) -> Column:
    """A repeatable draw in ``[0, 1)`` per row from a 64-bit hash of ``seed`` and ``cols``."""
    h = F.xxhash64(F.lit(int(seed)), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))


def sort_by(df: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Ascending order on the composite key ``keys`` (earlier keys first)."""
    return df.orderBy(*_cols(keys))


def total_sort(df: DataFrame, keys: str | Sequence[str], num_partitions: int, group_keys: Sequence[str] | None = None) -> DataFrame:
    """Range-partition into ``num_partitions`` sorted partitions, ordered across partitions.

    Partition boundaries come from Spark's sampled range partitioner on ``group_keys``
    (default: ``keys``), so rows that agree on ``group_keys`` never span two partitions.
    """
    keys = _cols(keys)
    by = list(group_keys) if group_keys else keys
    return df.repartitionByRange(num_partitions, *by).sortWithinPartitions(*keys)


def range_boundaries(
    df: DataFrame,
    key: str,
    num_partitions: int = 2,
    fraction: float = 0.2,
    max_samples: int = 10000,
    seed: int = 0,
    draw_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Estimate up to ``num_partitions - 1`` keys that cut ``df`` into even key ranges.

    Rows are drawn with probability ``fraction`` (a repeatable hash of ``seed`` and
    ``draw_cols``, default all columns) and at most ``max_samples`` of them are kept,
    those with the smallest draws.  Of the ``s`` sampled keys in ascending order,
    boundary ``i`` is the one at position ``floor(i * s / n) + 1``; repeated candidates
    are dropped.  A key equal to a boundary belongs to the range above it.
    Returns ``boundary_id INT`` (1, 2, ...) and ``key`` in ascending order.
    """
    draw_cols = list(draw_cols or df.columns)
    drawn = df.select(F.col(key).alias("key"), uniform_draw(seed, *draw_cols).alias("_u")).filter(
        F.col("key").isNotNull()
    )
    total = drawn.count()
    # A threshold that keeps a few standard deviations more than max_samples rows, so that
    # the exact cut below runs on a small set whatever the table's size.
    margin = max_samples + 6 * math.sqrt(max_samples) + 64
    threshold = min(fraction, margin / total) if total else fraction
    sample = drawn.filter(F.col("_u") < threshold)
    if threshold < fraction and sample.count() < max_samples:
        sample = drawn.filter(F.col("_u") < fraction)
    sample = sample.orderBy("_u").limit(max_samples)
    s = sample.count()
    n = num_partitions
    picks = sorted({math.floor(i * s / n) + 1 for i in range(1, n)} & set(range(1, s + 1)))
    ranked = sample.withColumn("_pos", F.row_number().over(Window.orderBy("key", "_u")))
    chosen = ranked.filter(F.col("_pos").isin(picks)).select("key").distinct()
    return chosen.select(F.row_number().over(Window.orderBy("key")).cast("int").alias("boundary_id"), "key")


def part_for_boundaries(key: Column, boundaries: Sequence[str]) -> Column:
    """Range number of each key: how many boundaries are at or below it."""
    part = F.lit(0)
    for b in boundaries:
        part = part + F.when(key >= F.lit(b), 1).otherwise(0)
    return part.cast("int")


def sort_by_boundaries(df: DataFrame, key: str, boundaries: Sequence[str], sort_keys: Sequence[str] | None = None) -> DataFrame:
    """Add ``part`` from sorted ``boundaries`` and shuffle each range to its own task, sorted.

    Ranges hold contiguous keys, so writing with ``partitionBy("part")`` gives one sorted
    file per range, ordered across ranges.
    """
    sort_keys = list(sort_keys or [key])
    return (
        df.withColumn("part", part_for_boundaries(F.col(key), boundaries))
        .repartitionById(len(boundaries) + 1, F.col("part"))
        .sortWithinPartitions("part", *sort_keys)
    )


def sorted_ranges(
    df: DataFrame, key: str, boundaries: Sequence[str], spread_by: Sequence[str], piece_rows: int = 1 << 18
) -> list[DataFrame]:
    """The ranges between sorted ``boundaries``, each as one partition in ascending order of ``key``.

    Many tasks sort pieces of about ``piece_rows`` rows, which are checkpointed; the task of a range
    only strings its pieces together, so its memory does not grow with the range.  Rows of a
    frequent key are spread over pieces by ``spread_by``, columns that are left out of the result.
    Every range reads through the sorted pieces once.
    """
    checkpoint_root(df.sparkSession)
    part = part_for_boundaries(F.col(key), boundaries)
    pieces = (
        df.withColumns({"_part": part, "_spread": F.xxhash64(*spread_by)})
        .drop(*spread_by)
        .repartitionByRange(df.count() // piece_rows + 1, "_part", key, "_spread")
        .sortWithinPartitions("_part", key)
        .drop("_spread")
        .checkpoint()
    )
    return [pieces.filter(F.col("_part") == i).drop("_part").coalesce(1) for i in range(len(boundaries) + 1)]


def secondary_sort(
    df: DataFrame, group_by: str | Sequence[str], order_by: str | Sequence[str], num_partitions: int
) -> DataFrame:
    """Each group in one partition, its rows contiguous and ordered by ``order_by``.

    Adds ``partition`` (0 to ``num_partitions - 1``) and ``pos``, the row's 0-based place in
    its partition.  The sort spills to disk, so a group larger than memory still works.
    """
    group_by = _cols(group_by)
    order_by = _cols(order_by)
    ordered = df.repartition(num_partitions, *group_by).sortWithinPartitions(*group_by, *order_by)
    partition = F.spark_partition_id()
    pos = F.monotonically_increasing_id() - F.shiftleft(partition.cast("long"), 33)
    return ordered.withColumn("partition", partition.cast("int")).withColumn("pos", pos)


def global_rank(df: DataFrame, order_by: Sequence[str], out: str = "rank") -> DataFrame:
    """Add ``out``: each row's 1-based position in the ascending order ``order_by``.

    The order must be total (include a unique column).  Rows are range-partitioned and
    sorted once, and the sorted rows are checkpointed to the session's checkpoint folder;
    each partition's starting rank is the count of rows in earlier partitions, a table of
    one row per partition that is copied to every task.
    """
    checkpoint_root(df.sparkSession)
    ordered = (
        df.orderBy(*order_by)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33))
        .checkpoint(eager=True)
    )
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    return (
        ordered.join(F.broadcast(starts), "_part")
        .withColumn(out, (F.col("_start") + F.col("_pos") + 1).cast("long"))
        .drop("_part", "_pos", "_start")
    )


def ordered_values(
    df: DataFrame, group_by: str | Sequence[str], value: str, out: str = "values"
) -> DataFrame:
    """One row per group with ``out``, the group's ``value``s sorted ascending (nulls first), repeats kept.

    Repeated values are counted before the shuffle and expanded after the sort, so
    the data moved is one row per distinct (group, value).
    """
    group_by = _cols(group_by)
    counted = df.groupBy(*group_by, value).agg(F.count(F.lit(1)).alias("_n"))
    entries = F.sort_array(F.collect_list(F.struct(F.col(value).alias("v"), F.col("_n").alias("n"))))
    return counted.groupBy(*group_by).agg(
        F.flatten(F.transform(entries, lambda e: F.array_repeat(e["v"], e["n"].cast("int")))).alias(out)
    )


def ordered_sequence(
    df: DataFrame,
    group_by: str | Sequence[str],
    order_by: Sequence[str],
    value: str,
    out: str = "values",
    chunk_col: str | None = None,
    chunk_width: int = 1 << 14,
) -> DataFrame:
    """One row per group with ``out``, the group's ``value``s in ``order_by`` order, repeats kept.

    Rows are first gathered and sorted in chunks (by ``order_by``'s leading columns and
    ``chunk_col`` cut into ``chunk_width`` ranges), so sorting is spread over many tasks;
    the final step only concatenates sorted chunks.
    """
    group_by = _cols(group_by)
    order_by = list(order_by)
    chunk_keys = [c for c in order_by if c != chunk_col]
    chunk = (
        [F.floor(F.col(chunk_col) / F.lit(chunk_width)).cast("long").alias("_chunk")] if chunk_col else [F.lit(0).alias("_chunk")]
    )
    sort_cols = [c for c in order_by if c not in chunk_keys]
    pieces = (
        df.select(*group_by, *chunk_keys, *chunk, *sort_cols, value)
        .groupBy(*group_by, *chunk_keys, "_chunk")
        .agg(F.sort_array(F.collect_list(F.struct(*sort_cols, F.col(value).alias("_v")))).alias("_piece"))
    )
    ordered = F.sort_array(F.collect_list(F.struct(*chunk_keys, "_chunk", "_piece")))
    return pieces.groupBy(*group_by).agg(
        F.flatten(F.transform(ordered, lambda c: F.transform(c["_piece"], lambda e: e["_v"]))).alias(out)
    )


def ordered_groups(
    df: DataFrame, group_by: str | Sequence[str], order_by: Sequence[str], value: str, out: str = "values"
) -> DataFrame:
    """One row per group with its ``value``s ordered by ``order_by`` (see :func:`ordered_sequence`).

    When the order is the value itself, :func:`ordered_values` moves less data.
    """
    order_by = list(order_by)
    if order_by == [value]:
        return ordered_values(df, group_by, value, out)
    return ordered_sequence(df, group_by, order_by, value, out)
