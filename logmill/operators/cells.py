"""Cell tables of a wide-column page table: flatten, resolve versions, merge exports.

A cell is ``(row_key, family, qualifier, ts, cell_type, value)``; a column
is ``(row_key, family, qualifier)``.  Binary values compare as unsigned
bytes, which is Spark's order for ``BINARY``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELL_COLUMNS = ["row_key", "family", "qualifier", "ts", "cell_type", "value"]
COLUMN_KEY = ["row_key", "family", "qualifier"]
CELL_KEY = ["row_key", "family", "qualifier", "ts", "cell_type"]

PUT = "Put"
DELETE_COLUMN = "DeleteColumn"


def explode_cells(rows: DataFrame) -> DataFrame:
    """One row per element of each row's ``cells`` array; rows without cells give nothing."""
    return rows.select("row_key", F.inline("cells")).select(*CELL_COLUMNS)


def latest_visible(cells: DataFrame) -> DataFrame:
    """Per column, the newest ``Put`` not hidden by a ``DeleteColumn`` of the same or a later ts.

    One aggregation: the greatest ``(ts, value)`` among a column's Puts is visible exactly
    when its ts exceeds every DeleteColumn ts (if it is hidden, so are all older Puts).
    Returns ``row_key, family, qualifier, ts, value``.
    """
    newest_put = F.max(F.when(F.col("cell_type") == PUT, F.struct("ts", "value")))
    last_delete = F.max(F.when(F.col("cell_type") == DELETE_COLUMN, F.col("ts")))
    resolved = cells.groupBy(*COLUMN_KEY).agg(newest_put.alias("_put"), last_delete.alias("_del"))
    visible = F.col("_put").isNotNull() & (F.col("_del").isNull() | (F.col("_put.ts") > F.col("_del")))
    return resolved.filter(visible).select(*COLUMN_KEY, F.col("_put.ts").alias("ts"), F.col("_put.value").alias("value"))


def changed_columns(cells: DataFrame, since: Column, until: Column) -> DataFrame:
    """Columns whose visible value differs between two times: ``row_key, family, qualifier, old_value, new_value``.

    The value at a time is what :func:`latest_visible` gives for the cells up to it; null if there is none.  Both
    come from one aggregation.  Cells without a ts are left out, and other missing bytes count as empty.
    """
    no_bytes = F.lit(b"")
    known = cells.filter("ts is not null").select(
        *[F.coalesce(c, no_bytes).alias(c) for c in COLUMN_KEY], "ts", "cell_type", F.coalesce("value", no_bytes).alias("value")
    )

    def at(moment: Column, name: str) -> list[Column]:
        there = F.col("ts") <= moment
        put = F.max(F.when(there & (F.col("cell_type") == PUT), F.struct("ts", "value")))
        return [put.alias(f"_{name}_put"), F.max(F.when(there & (F.col("cell_type") == DELETE_COLUMN), F.col("ts"))).alias(f"_{name}_del")]

    def visible(name: str) -> Column:
        hidden = F.col(f"_{name}_put.ts") <= F.col(f"_{name}_del")
        return F.when(~F.coalesce(hidden, F.lit(False)), F.col(f"_{name}_put.value")).alias(f"{name}_value")

    both = known.groupBy(*COLUMN_KEY).agg(*at(since, "old"), *at(until, "new"))
    return both.select(*COLUMN_KEY, visible("old"), visible("new")).filter(~F.col("old_value").eqNullSafe(F.col("new_value")))


def merge_cells(cells: DataFrame) -> DataFrame:
    """One row per distinct cell coordinate with the greatest value; idempotent and order-free."""
    return cells.groupBy(*CELL_KEY).agg(F.max("value").alias("value")).select(*CELL_COLUMNS)
