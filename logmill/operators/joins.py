"""Inner equi-joins on one key, each with a different physical strategy.

All joins return the key once, then the left columns, then the right columns.
Null keys never match.  The strategies mirror the classic MapReduce joins:

* :func:`lookup_join` - replicated join against a lookup where the last row per
  key wins, so every fact matches at most once;
* :func:`broadcast_join` - many-to-many join that copies the small side to every
  task, after measuring that it is small;
* :func:`repartition_join` - both sides shuffled on the key, hash join;
* :func:`sort_merge_join` - both sides shuffled and sorted; only the buffered
  side's rows of the current key are held in memory;
* :func:`bucketed_join` - merge join of two tables stored bucketed and sorted
  alike, with no shuffle of either;
* :func:`semi_join` / :func:`semi_join_reduced` - cut a table down to the keys
  another one uses, then optionally join the reduced side back by broadcast.

Skewed keys: with adaptive execution on (the default), Spark splits an
oversized shuffle partition of the streamed side into several tasks and
replicates the matching partition of the other side, so a key holding a third
of the rows does not land in a single task.  :func:`salted_join` does the same
explicitly, whatever the runtime statistics: it finds the hot keys with one
partial aggregation and spreads them over a fixed number of salts.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Default ceiling for copying a join side to every task.
DEFAULT_BROADCAST_LIMIT_BYTES = 128 * 1024 * 1024
#: Limit for lists of ids.  Their rows are so narrow that hash tables and copies take the driver several times the measured size.
ID_BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024


def _keys(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def _non_null(df: DataFrame, keys: list[str]) -> DataFrame:
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.filter(cond)


def _row_bytes(df: DataFrame) -> Column:
    """Approximate in-memory size of one row: bytes of strings and binaries, nested fields as text, 8 per other field."""
    parts: list[Column] = [F.lit(16)]
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.StringType, T.BinaryType)):
            parts.append(F.coalesce(F.octet_length(F.col(field.name)), F.lit(0)) + F.lit(8))
        elif isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
            parts.append(F.coalesce(F.octet_length(F.to_json(F.struct(field.name))), F.lit(8)))
        else:
            parts.append(F.lit(8))
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return total.cast("long")


def measured_bytes(df: DataFrame) -> int:
    """Size of ``df`` in bytes, measured with one aggregation over its rows."""
    value = df.select(F.sum(_row_bytes(df)).alias("b")).first()["b"]
    return int(value or 0)


def checked_broadcast(df: DataFrame, limit_bytes: int = DEFAULT_BROADCAST_LIMIT_BYTES) -> tuple[DataFrame, bool]:
    """``(df with a broadcast hint, True)`` if it measures at most ``limit_bytes``, else ``(df, False)``.

    Beyond the limit the caller's join falls back to a shuffle join.
    """
    if measured_bytes(df) <= limit_bytes:
        return F.broadcast(df), True
    return df, False


def _suffix_clashes(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    clash = set(left.columns) & set(right.columns) - set(keys)
    for c in clash:
        right = right.withColumnRenamed(c, f"{c}_right")
    return right


def last_per_key(lookup: DataFrame, on: str | Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order_by`` values (the last one written).

    A partial aggregate runs before the shuffle, so each task sends at most one row per key.
    """
    keys = _keys(on)
    rest = [c for c in lookup.columns if c not in keys]
    order = F.struct(*[F.col(c) for c in order_by])
    latest = F.max_by(F.struct(*[F.col(c) for c in rest]), order)
    return _non_null(lookup, keys).groupBy(*keys).agg(latest.alias("_last")).select(*keys, "_last.*")


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    order_by: Sequence[str],
    broadcast_limit_bytes: int = DEFAULT_BROADCAST_LIMIT_BYTES,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Replicated join: each fact joined to the last lookup row of its key (greatest ``order_by``).

    The de-duplicated lookup is broadcast when it measures under the limit; otherwise
    both sides are shuffled on the key.  ``drop`` names lookup columns (such as the
    ordering columns) left out of the result.
    """
    keys = _keys(on)
    latest = last_per_key(lookup, keys, order_by).drop(*drop)
    latest = _suffix_clashes(facts, latest, keys)
    # The kept columns of the whole lookup bound the de-duplicated side from above,
    # and measuring them needs no shuffle.
    if measured_bytes(lookup.select(*latest.columns)) <= broadcast_limit_bytes:
        latest = F.broadcast(latest)
    return facts.join(latest, keys, "inner")


def broadcast_join(
    large: DataFrame,
    small: DataFrame,
    on: str | Sequence[str],
    broadcast_limit_bytes: int = DEFAULT_BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Many-to-many inner join that copies ``small`` to every task when it measures under the limit."""
    keys = _keys(on)
    small = _suffix_clashes(large, small, keys)
    small, _ = checked_broadcast(small, broadcast_limit_bytes)
    return large.join(small, keys, "inner")


def repartition_join(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Both sides shuffled on the key; a hash table is built per task from ``right``'s rows."""
    keys = _keys(on)
    right = _suffix_clashes(left, right, keys)
    return left.join(right.hint("shuffle_hash"), keys, "inner")


def hot_keys(df: DataFrame, on: str | Sequence[str], hot_fraction: float) -> DataFrame:
    """Keys holding at least ``hot_fraction`` of ``df``'s rows.

    One partial aggregation counts rows per key.  At most ``1 / hot_fraction`` keys can
    qualify, so the result is small by construction and safe to broadcast.
    """
    keys = _keys(on)
    if not 0.0 < hot_fraction <= 1.0:
        raise ValueError("hot_fraction must lie in (0, 1]")
    counts = _non_null(df.select(*keys), keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n").alias("t")).first()["t"] or 0
    threshold = max(1, int(total * hot_fraction))
    return counts.filter(F.col("_n") >= threshold).select(*keys)


def salted_join(
    large: DataFrame,
    small: DataFrame,
    on: str | Sequence[str],
    salt_buckets: int = 16,
    hot_fraction: float = 0.01,
) -> DataFrame:
    """Inner join that spreads each hot key of ``large`` over ``salt_buckets`` tasks.

    Rows of ``large`` whose key is hot get a salt from a hash of the whole row; the rows
    of ``small`` with a hot key are copied once per salt.  Other keys keep salt 0, so only
    hot keys' ``small`` rows are replicated.  The result equals ``large.join(small, on)``.
    """
    keys = _keys(on)
    small = _suffix_clashes(large, small, keys)
    hot = F.broadcast(hot_keys(large, keys, hot_fraction).withColumn("_hot", F.lit(True)))
    row_hash = F.xxhash64(*[F.col(c) for c in large.columns])
    salted_large = (
        large.join(hot, keys, "left")
        .withColumn("_salt", F.when(F.col("_hot"), F.pmod(row_hash, F.lit(salt_buckets))).otherwise(F.lit(0)))
        .drop("_hot")
    )
    copies = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salt_buckets - 1))).otherwise(F.array(F.lit(0)))
    salted_small = small.join(hot, keys, "left").withColumn("_salt", F.explode(copies)).drop("_hot")
    return salted_large.join(salted_small, [*keys, "_salt"], "inner").drop("_salt")


def sort_merge_join(streamed: DataFrame, buffered: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Both sides shuffled and sorted on the key; ``streamed`` rows flow past, only the
    ``buffered`` rows of the current key are held (and spill to disk if large)."""
    keys = _keys(on)
    buffered = _suffix_clashes(streamed, buffered, keys)
    return streamed.join(buffered.hint("merge"), keys, "inner")


def write_bucketed(
    df: DataFrame,
    table: str,
    path: str,
    on: str | Sequence[str],
    num_buckets: int,
    mode: str = "overwrite",
    sort_by: Sequence[str] | None = None,
) -> str:
    """Store ``df`` as an external table at ``path``, hash-bucketed by ``on`` and sorted by it (or by ``sort_by``).

    Each bucket is gathered in one task first, so it is one file, not one for every input task.
    """
    keys = _keys(on)
    (
        df.repartition(num_buckets, *keys)
        .write.mode(mode)
        .format("parquet")
        .bucketBy(num_buckets, *keys)
        .sortBy(*(sort_by or keys))
        .option("path", path)
        .saveAsTable(table)
    )
    return table


def bucket_spec(spark: SparkSession, table: str) -> tuple[int | None, tuple[str, ...], tuple[str, ...]]:
    """``(buckets, bucket columns, sort columns)`` of a catalog table."""
    info = {
        r["col_name"]: r["data_type"]
        for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
        if r["col_name"] in ("Num Buckets", "Bucket Columns", "Sort Columns")
    }

    def cols(text: str | None) -> tuple[str, ...]:
        if not text:
            return ()
        return tuple(c.strip().strip("`") for c in text.strip("[]").split(",") if c.strip())

    n = info.get("Num Buckets")
    return (int(n) if n else None, cols(info.get("Bucket Columns")), cols(info.get("Sort Columns")))


def bucketed_join(spark: SparkSession, left_table: str, right_table: str, on: str | Sequence[str]) -> DataFrame:
    """Merge join of two bucketed tables without shuffling either.

    Raises ``ValueError`` unless both tables are bucketed on ``on`` into the same number
    of buckets and sorted alike, because only then are matching keys co-located.
    """
    keys = tuple(_keys(on))
    left_spec = bucket_spec(spark, left_table)
    right_spec = bucket_spec(spark, right_table)
    if left_spec[0] is None or left_spec != right_spec or left_spec[1] != keys:
        raise ValueError(
            f"bucket layouts differ or do not match the key {keys}: {left_table}={left_spec}, "
            f"{right_table}={right_spec}"
        )
    left = spark.table(left_table)
    right = _suffix_clashes(left, spark.table(right_table), list(keys))
    return left.join(right.hint("merge"), list(keys), "inner")


def unique_table_name(prefix: str) -> str:
    """A catalog table name that no other run uses."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def distinct_keys(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Each distinct non-null key once; de-duplicated within each task before the shuffle."""
    keys = _keys(key)
    return _non_null(df.select(*keys), keys).distinct()


def semi_join(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Rows of ``left`` whose key occurs in ``right``, each once per occurrence in ``left``.

    ``right`` is first reduced to its distinct keys, so a hot key crosses the shuffle
    once per task rather than once per row.
    """
    keys = _keys(on)
    return left.join(distinct_keys(right, keys), keys, "left_semi")


def semi_join_reduced(
    dim: DataFrame,
    facts: DataFrame,
    on: str | Sequence[str],
    broadcast_limit_bytes: int = DEFAULT_BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Join ``facts`` to ``dim`` after cutting ``dim`` to the keys ``facts`` uses.

    The reduced side is usually small enough to broadcast, which saves shuffling the
    facts; if it is not, the join shuffles both sides.
    """
    keys = _keys(on)
    reduced = semi_join(dim, facts, keys)
    # ``dim`` bounds the reduced side from above and is measured without touching ``facts``;
    # only when it is too large is the reduced side itself measured.
    if measured_bytes(dim) <= broadcast_limit_bytes:
        reduced = F.broadcast(reduced)
    else:
        reduced, _ = checked_broadcast(reduced, broadcast_limit_bytes)
    return reduced.join(facts, keys, "inner")
