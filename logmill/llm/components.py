"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmill.llm.storage import stored


def _state(links: DataFrame) -> tuple:
    return tuple(links.select(F.count(F.lit(1)), F.sum(F.hash("a", "b").cast("long"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every vertex of ``links(a, b)``; the component is its smallest id.

    Each round points the larger neighbours of a vertex, then its smaller ones, at the
    smallest id next to it, until every component is a star around its smallest id.  The
    number of rounds grows with the logarithm of the longest path.  Only links move between
    tasks: a vertex with very many links is summed up per task before the shuffle.
    """
    pairs = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    pairs = stored(pairs, "links")
    state = _state(pairs)
    while True:
        both = pairs.union(pairs.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        # A vertex smaller than all its neighbours keeps them; the others hand theirs on.
        hooked = larger.filter("a <> b").distinct()
        least = hooked.groupBy("a").agg(F.min("b").alias("m"))
        smaller = hooked.join(least, "a")
        handed = smaller.filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        pairs = stored(handed.union(least.select("a", F.col("m").alias("b"))).distinct(), "links")
        now = _state(pairs)
        if now == state:
            break
        state = now
    members = pairs.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return members.union(pairs.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
