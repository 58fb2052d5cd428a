"""Mixing overlapping sources to target sizes with as little repetition as possible.

Documents are summed by membership pattern, the set of sources that they belong to.  A minimum-cost
flow then routes each pattern's words to the sources' targets; every further use of the same
documents costs more than the one before.  At last, documents are drawn in a seeded order until each
pattern has given what the flow asks for.  Only the sums by pattern reach Spark's driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logmill.operators.prefix import exclusive_prefix_sum

#: Sums by source or pattern that may be gathered; more means that the column doesn't name sources.
MOST_GROUPS = 100_000
_BUCKET = 1 << 50


def count_words(text: Column) -> Column:
    """Words parted by ASCII whitespace; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _gathered(df: DataFrame) -> list:
    rows = df.limit(MOST_GROUPS + 1).collect()
    if len(rows) > MOST_GROUPS:
        raise ValueError(f"more than {MOST_GROUPS} sources or combinations of sources")
    return rows


def source_sizes(docs: DataFrame) -> dict[str | None, int]:
    """The summed ``size`` of ``docs(source, size)`` by source."""
    return {r["source"]: r["size"] or 0 for r in _gathered(docs.groupBy("source").agg(F.sum("size").alias("size")))}


def share_targets(sizes: Mapping[str | None, int], weights: Sequence[float], most_uses: int = 3) -> dict[str | None, float]:
    """Share the sum of ``sizes`` among the sources by weight.

    ``weights`` apply to the sources in code point order, null last, from the start again where
    they run out.  No target exceeds ``most_uses`` times its source's size; what lies above is
    shared anew among the others.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    targets: dict[str | None, float] = {}
    left, open_sources = float(sum(sizes.values())), set(names)
    while open_sources:
        unit = left / sum(weight[s] for s in open_sources)
        full = {s for s in open_sources if unit * weight[s] > most_uses * sizes[s]}
        if not full:
            return targets | {s: unit * weight[s] for s in open_sources}
        targets |= {s: float(most_uses * sizes[s]) for s in full}
        left -= sum(targets[s] for s in full)
        open_sources -= full
    return targets


def _path(start: int, members: Sequence[Sequence], flow: list[dict], quota: dict) -> list[tuple] | None:
    """The shortest way from pattern ``start`` to a source with quota left, as ``(pattern, source)`` steps.

    It may take a source's quota over from a pattern that can serve another source instead.
    """
    came, queue = {start: None}, [start]
    for p in queue:
        for s in members[p]:
            if quota.get(s, 0) > 0:
                steps = [(p, s)]
                while came[p] is not None:
                    p, shared = came[p]
                    steps.append((p, shared))
                return steps[::-1]
            for q in range(len(members)):
                if q not in came and flow[q].get(s, 0) > 0:
                    came[q] = (p, s)
                    queue.append(q)
    return None


def route(patterns: Sequence[tuple[Sequence, int]], targets: Mapping, most_uses: int = 3) -> list[dict]:
    """Minimum-cost flow from ``(sources, size)`` patterns to the targets: ``{source: words}`` for each pattern.

    Every path's cost is that of its pattern's use, so the cheapest paths are those of the
    first uses: each round opens one more use of every pattern and fills what it can.
    """
    members = [sources for sources, _ in patterns]
    flow: list[dict] = [{} for _ in patterns]
    quota = {s: round(t) for s, t in targets.items()}
    for _ in range(most_uses):
        for start, (_, size) in enumerate(patterns):
            while size > 0 and (steps := _path(start, members, flow, quota)):
                # Between two steps the later pattern gives up what the earlier one takes over.
                given_up = [flow[steps[i + 1][0]][steps[i][1]] for i in range(len(steps) - 1)]
                words = min(size, quota[steps[-1][1]], *given_up)
                for i, (p, s) in enumerate(steps):
                    flow[p][s] = flow[p].get(s, 0) + words
                    if i + 1 < len(steps):
                        flow[steps[i + 1][0]][s] -= words
                quota[steps[-1][1]] -= words
                size -= words
    return flow


def mix_sources(docs: DataFrame, targets: Mapping[str | None, float], most_uses: int = 3, seed: int = 0) -> DataFrame:
    """Choose how often each document of ``docs(doc_id, size, sources)`` is used to reach the targets.

    ``sources`` is an array: a document may belong to several sources, and each of its uses
    counts for one of them.  Returns ``doc_id``, ``size``, ``sources`` and ``uses``, an array with the
    source that each use counts for (empty: not taken; at most ``most_uses`` entries).  What a
    source gets differs from its target by about half a document for each of its patterns, or more
    where its documents don't suffice.  The same rows and seed give the same choice.

    A null source is a source like others.  Null, empty or unlisted ``sources`` and a null or
    zero ``size`` give no use.  Rows that repeat an id are chosen one by one.
    """
    spark = docs.sparkSession
    sources = F.array_sort(F.array_distinct("sources"))
    rows = docs.select("doc_id", F.coalesce(F.col("size").cast("long"), F.lit(0)).alias("size"), "sources").withColumns(
        {"pattern": F.coalesce(F.to_json(sources), F.lit("")), "order": F.xxhash64(F.lit(seed), "doc_id", "size")}
    )
    sums = _gathered(rows.groupBy("pattern").agg(F.first(sources).alias("sources"), F.sum("size").alias("total")).orderBy("pattern"))
    flows = route([(r["sources"] or [], r["total"]) for r in sums], targets, most_uses)
    plan = []
    for r, flow in zip(sums, flows, strict=True):
        ends, end = [], 0
        for source in sorted(flow, key=lambda s: (s is None, s or "")):
            if flow[source]:
                ends.append((source, end, end := end + flow[source]))
        plan.append((r["pattern"], r["total"], ends))
    schema = "pattern string, total long, spans array<struct<source:string,start:long,end:long>>"
    placed = exclusive_prefix_sum(rows, ["pattern"], "order", F.col("size"), "before", _BUCKET)

    def used_by(use: Column) -> Column:
        # A document goes to the source that the middle of its words falls to.
        middle = use * F.col("total") + F.col("before") + F.col("size") / 2
        return F.filter("spans", lambda span: (span["start"] <= middle) & (middle < span["end"]))

    uses = F.flatten(F.transform(F.sequence(F.lit(0), F.lit(most_uses - 1)), used_by)).getField("source")
    none = F.array().cast("array<string>")
    return placed.join(F.broadcast(spark.createDataFrame(plan, schema)), "pattern").select(
        "doc_id", "size", "sources", F.when(F.col("size") > 0, uses).otherwise(none).alias("uses")
    )
