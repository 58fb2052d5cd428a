"""Stacking separately parsed inputs into one table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tagged_union(inputs: Mapping[int, DataFrame], tag_col: str = "dataset") -> DataFrame:
    """``UNION ALL`` of the inputs by column name, each row tagged with its input's key.

    Columns missing from an input are null on its rows.  No shuffle is involved.
    """
    frames = [df.withColumn(tag_col, F.lit(tag).cast("int")) for tag, df in inputs.items()]
    result = frames[0]
    for df in frames[1:]:
        result = result.unionByName(df, allowMissingColumns=True)
    return result
