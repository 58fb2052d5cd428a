"""Fixed-size random samples per group (per file, per split) without collecting groups.

Each row gets a repeatable random priority from a hash of the seed and the
row's position (its group and order value), and a group's sample is its ``k``
rows of smallest priority.  This is distributed reservoir sampling (Vitter,
ACM TOMS 1985): every size-``k`` subset is equally likely.  Because the limit
is a ``row_number() <= k`` filter, Spark keeps only ``k`` rows per group in
each task before the shuffle, so a group holding a third of the table sends
``k`` rows per task, not its whole content.

Only positions are de-duplicated, cut off and drawn.  The other columns, such as
long lines of text, are then fetched for the few drawn positions, so they never
cross a shuffle before the draw.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logmill.operators.joins import checked_broadcast
from logmill.operators.prefix import first_rows_per_group


def _cols(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def draw(positions: DataFrame, group_by: str | Sequence[str], order_by: str, k: int, seed: int = 0) -> DataFrame:
    """``min(k, rows)`` random rows of each group; ``positions`` must not repeat ``(group_by, order_by)``."""
    group_by = _cols(group_by)
    priority = F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in group_by], F.col(order_by))
    w = Window.partitionBy(*group_by).orderBy(priority, F.col(order_by))
    return positions.withColumn("_draw", F.row_number().over(w)).filter(F.col("_draw") <= k).drop("_draw")


def rows_at(df: DataFrame, positions: DataFrame, on: Sequence[str]) -> DataFrame:
    """The rows of ``df`` at ``positions``, one for each, with the further columns of ``positions``.

    Few positions are copied to every task, so ``df`` is only filtered where it is read.
    """
    few, _ = checked_broadcast(positions.withColumnsRenamed({c: f"_at_{c}" for c in on}))
    same = [F.col(c).eqNullSafe(F.col(f"_at_{c}")) for c in on]
    return df.join(few, reduce(and_, same)).drop(*[f"_at_{c}" for c in on]).dropDuplicates(list(on))


def sample_per_group(
    df: DataFrame,
    group_by: str | Sequence[str],
    order_by: str,
    k: int,
    max_records: int | None = 100000,
    seed: int = 0,
) -> DataFrame:
    """From each group's first ``max_records`` rows by ``order_by``, draw ``min(k, rows read)``.

    ``order_by`` is an integer position (such as a line number).  Rows with the same
    group and position are one row.  ``max_records=None`` reads every row.  ``k = 0`` gives
    no rows.  The same seed gives the same rows.
    """
    group_by = _cols(group_by)
    if k <= 0:
        return df.limit(0)
    on = [*group_by, order_by]
    positions = df.select(*on).distinct()
    if max_records is not None:
        positions = first_rows_per_group(positions, group_by, order_by, max_records)
    return rows_at(df, draw(positions, group_by, order_by, k, seed), on)


def sample_total(
    df: DataFrame,
    group_by: str | Sequence[str],
    order_by: str,
    n: int = 1000,
    max_records: int | None = 100000,
    seed: int = 0,
) -> DataFrame:
    """About ``n`` rows in total, the budget shared equally among groups whatever their size.

    Each group's quota is ``ceil(n / groups)``, so the total may exceed ``n`` by up to
    ``groups - 1`` rows.
    """
    group_by = _cols(group_by)
    groups = df.select(*group_by).distinct().count()
    if groups == 0:
        return df.limit(0)
    quota = math.ceil(n / groups)
    return sample_per_group(df, group_by, order_by, quota, max_records, seed)


# A sample that is kept with its rows' priorities takes in new groups without the old ones:
# the rows of smallest priority of all are among those of each part.


def draw_mergeable(df: DataFrame, on: Sequence[str], n: int, seed: int = 0) -> DataFrame:
    """``n`` random rows of ``df`` with their ``priority`` and ``seed``, for :func:`merge_samples`.

    ``on`` names the columns that tell rows apart; rows that agree in them are one row.
    """
    positions = df.select(*on).distinct().withColumn("priority", F.xxhash64(F.lit(int(seed)), *on))
    drawn = positions.orderBy("priority", *on).limit(n)
    return rows_at(df, drawn, on).withColumn("seed", F.lit(int(seed)).cast("long"))


def merge_samples(a: DataFrame, b: DataFrame, on: Sequence[str], n: int) -> DataFrame:
    """The sample of ``n`` rows of everything that two samples of ``n`` rows or more were drawn from."""
    return a.unionByName(b).dropDuplicates(list(on)).orderBy("priority", *on).limit(n)
