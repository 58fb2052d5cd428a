"""Ranks of the vertices of a link graph, where a link from a high-ranked vertex counts more."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmill.session import run_dir

#: Steps between two writes; each is one join and one aggregation.
STEPS_PER_WRITE = 6


def _written(df: DataFrame, name: str) -> DataFrame:
    path = f"{run_dir(df.sparkSession, 'link-ranks')}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def link_ranks(vertices: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 5e-5) -> DataFrame:
    """``(id, n_links, rank)`` for each of the distinct ``vertices(id)``, from ``links(source, target, n)``.

    ``n_links`` counts the links from other vertices; links within a vertex don't count.  Ranks add up to 1.  For N
    vertices, each has ``(1 - damping) / N`` and ``damping`` times what it receives: a vertex gives its rank away in
    equal parts over its links, or over all N vertices if it has none.  Every rank is within ``tolerance`` of
    this solution, in proportion to the rank.  No vertices give no rows.

    What vertices without links give away reaches all alike, so it scales every rank by the same factor.  The steps
    leave it out: a weight is 1 and ``damping`` times the weights received, and the last division turns weights into
    ranks.  After a few steps all weights are scaled so that those that still grow and those that shrink balance, which
    saves most of the steps.  If no weight changes by more than some share of 1 in a step, all are within about that share of
    their final values.
    """
    vertices = _written(vertices.select("id"), "vertices")
    between = _written(links.filter("source <> target").groupBy("source", "target").agg(F.sum("n").alias("n")), "links")
    given = between.groupBy("source").agg(F.sum("n").alias("given"))
    shares = _written(between.join(given, "source").select("source", "target", (F.col("n") / F.col("given")).alias("share")), "shares")

    # Vertices that no link reaches keep the weight 1 and are left out.
    reached = shares.select(F.col("target").alias("id")).distinct()
    weights = reached.select("id", F.lit(1.0).alias("weight"), F.lit(1.0).alias("change"))
    n_vertices, scale, largest = vertices.count(), 0.0, None
    while largest is None or largest > tolerance / 4:
        # Scaling what the last step started from changes that step's result and its change like this.
        weights = weights.select("id", (scale * F.col("weight") + 1 - scale).alias("weight"), (scale * F.col("change") + 1 - scale).alias("change"))
        for step in range(STEPS_PER_WRITE):
            left_out = F.lit(0.0 if step else 1 - scale)
            sent = shares.join(weights.withColumnRenamed("id", "source"), "source", "left")
            weights = sent.groupBy(F.col("target").alias("id")).agg(
                (1 + damping * F.sum(F.col("share") * F.coalesce("weight", F.lit(1.0)))).alias("weight"),
                (damping * F.sum(F.col("share") * F.coalesce("change", left_out))).alias("change"),
            )
        weights = _written(weights, "weights")
        sums = [F.max(F.abs("change")), F.sum("change"), F.sum(F.col("weight") - 1)]
        largest, change, above_one = weights.agg(*[F.coalesce(c, F.lit(0.0)) for c in sums]).first()
        scale = n_vertices / (n_vertices - change) if n_vertices else 1.0

    received = between.groupBy(F.col("target").alias("id")).agg(F.sum("n").alias("n_links"))
    rank = F.coalesce("weight", F.lit(1.0)) / F.lit(n_vertices + above_one)
    ranked = vertices.join(received, "id", "left").join(weights, "id", "left")
    return ranked.select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"), rank.alias("rank"))
