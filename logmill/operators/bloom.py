"""Bloom filters (Bloom, CACM 1970) built, merged, stored and probed as DataFrames.

A filter is a sparse table of 64-bit words::

    word_idx INT, bits BIGINT, num_bits BIGINT, num_hashes INT, hash STRING

Bit ``j`` of word ``w`` is position ``64*w + j``.  Only words with a set bit
are stored, plus word 0 always, so an empty filter still carries its shape.

A key's ``num_hashes`` positions come from one 64-bit hash ``h`` of its UTF-8
text by double hashing (Kirsch and Mitzenmacher, 2006): with ``h1`` the low
and ``h2`` the high 32 bits, position ``i`` is ``(h1 + i*h2) mod num_bits``.
``hash`` names the 64-bit hash: ``xxhash64`` (Spark's, seed 42) or ``md5``
(the first 15 hex digits of the MD5 digest, reproducible in other engines).

Building is one aggregation: each task ORs its keys' bits into at most
``num_bits/64`` words before the shuffle, so the shuffle is tiny whatever the
number of keys.  Probing tests each row's bits against the dense word array,
broadcast as one row, before any shuffle; a filter larger than the broadcast
limit is probed by joining the distinct keys' positions to the word table.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLOOM_SCHEMA = "word_idx INT, bits BIGINT, num_bits BIGINT, num_hashes INT, hash STRING"
BLOOM_COLUMNS = ["word_idx", "bits", "num_bits", "num_hashes", "hash"]
HASHES = ("xxhash64", "md5")

# Largest filter (in bytes of its dense word array) copied to every task when probing.
DEFAULT_PROBE_BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def bloom_size(expected_items: int, fpp: float) -> tuple[int, int]:
    """``(num_bits, num_hashes)`` for ``expected_items`` keys at false-positive rate ``fpp``.

    ``m = -n ln p / (ln 2)^2`` and ``k = round((m / n) ln 2)``, at least 64 bits and one hash.
    """
    if not 0.0 < fpp < 1.0:
        raise ValueError("fpp must lie strictly between 0 and 1")
    n = max(int(expected_items), 1)
    m = max(64, math.ceil(-n * math.log(fpp) / (math.log(2) ** 2)))
    k = max(1, round(m / n * math.log(2)))
    return m, k


def key_hash(key: Column, hash: str = "xxhash64") -> Column:
    """The 64-bit hash of a key's text that chooses its bit positions."""
    text = key.cast("string")
    if hash == "xxhash64":
        return F.xxhash64(text)
    if hash == "md5":
        return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("long")
    raise ValueError(f"unknown hash {hash!r}; expected one of {HASHES}")


def bit_positions(key: Column, num_bits: int | Column, num_hashes: int | Column, hash: str = "xxhash64") -> Column:
    """Array of the key's ``num_hashes`` bit positions in ``[0, num_bits)``."""
    h = key_hash(key, hash)
    h1 = h.bitwiseAND(F.lit(0xFFFFFFFF).cast("long"))
    h2 = F.shiftrightunsigned(h, 32)
    m = num_bits if isinstance(num_bits, Column) else F.lit(int(num_bits)).cast("long")
    k = num_hashes if isinstance(num_hashes, Column) else F.lit(int(num_hashes))
    return F.transform(F.sequence(F.lit(0), k - 1), lambda i: F.pmod(h1 + i.cast("long") * h2, m))


def _shift_left(value: Column, bits: Column) -> Column:
    return F.call_function("shiftleft", value, bits)


def _bit_at(word: Column, bit: Column) -> Column:
    """Bit ``bit`` (0 = lowest) of a 64-bit word, as 0 or 1."""
    return F.call_function("shiftright", word, bit).bitwiseAND(F.lit(1).cast("long"))


def _shape_columns(num_bits: int, num_hashes: int, hash: str) -> list[Column]:
    return [
        F.lit(int(num_bits)).cast("long").alias("num_bits"),
        F.lit(int(num_hashes)).cast("int").alias("num_hashes"),
        F.lit(hash).alias("hash"),
    ]


def bloom_build(
    df: DataFrame,
    key: str | Column,
    num_bits: int = 1000,
    num_hashes: int = 5,
    hash: str = "xxhash64",
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Build a filter over the non-null values of ``key``; one filter per ``group_by`` group if given.

    Repeated keys change nothing, and the filter of a union of inputs is the bitwise OR
    of their filters.
    """
    if hash not in HASHES:
        raise ValueError(f"unknown hash {hash!r}; expected one of {HASHES}")
    key_col = F.col(key) if isinstance(key, str) else key
    groups = [F.col(g) for g in group_by]
    positions = (
        df.filter(key_col.isNotNull())
        .select(*groups, F.explode(bit_positions(key_col, num_bits, num_hashes, hash)).alias("p"))
        .select(
            *groups,
            F.floor(F.col("p") / 64).cast("int").alias("word_idx"),
            _shift_left(F.lit(1).cast("long"), (F.col("p") % 64).cast("int")).alias("mask"),
        )
    )
    if group_by:
        zero = df.select(*groups).distinct()
    else:
        zero = df.sparkSession.range(1).select()
    zero = zero.select(*groups, F.lit(0).alias("word_idx"), F.lit(0).cast("long").alias("mask"))
    words = positions.unionByName(zero).groupBy(*groups, "word_idx").agg(F.bit_or("mask").alias("bits"))
    return words.select(*groups, "word_idx", "bits", *_shape_columns(num_bits, num_hashes, hash))


def bloom_shape(bloom: DataFrame) -> tuple[int, int, str]:
    """``(num_bits, num_hashes, hash)`` of a filter table; raises if rows disagree."""
    shapes = bloom.select("num_bits", "num_hashes", "hash").distinct().limit(2).collect()
    if len(shapes) != 1:
        raise ValueError(f"expected one filter shape, found {[tuple(s) for s in shapes]}")
    s = shapes[0]
    return int(s["num_bits"]), int(s["num_hashes"]), s["hash"]


def bloom_merge(filters: DataFrame | Sequence[DataFrame], how: str = "union", group_col: str | None = None) -> DataFrame:
    """Combine filters of one shape into one filter.

    ``filters`` is a list of filter tables, or one table holding several filters told
    apart by ``group_col``.  ``union`` ORs the words (the filter of all keys);
    ``intersection`` keeps only bits set in every input.  Filters of different
    ``num_bits``, ``num_hashes`` or ``hash`` are rejected with ``ValueError``.
    """
    if how not in ("union", "intersection"):
        raise ValueError("how must be 'union' or 'intersection'")
    if isinstance(filters, DataFrame):
        if group_col is None:
            tagged = filters.withColumn("_fid", F.lit("0"))
        else:
            tagged = filters.withColumn("_fid", F.col(group_col).cast("string"))
    else:
        frames = [f.select(*BLOOM_COLUMNS).withColumn("_fid", F.lit(str(i))) for i, f in enumerate(filters)]
        tagged = frames[0]
        for f in frames[1:]:
            tagged = tagged.unionByName(f)
    num_bits, num_hashes, hash = bloom_shape(tagged)
    if how == "union":
        words = tagged.groupBy("word_idx").agg(F.bit_or("bits").alias("bits"))
    else:
        n_filters = tagged.select("_fid").distinct().count()
        words = (
            tagged.groupBy("word_idx")
            .agg(F.bit_and("bits").alias("b"), F.countDistinct("_fid").alias("n"))
            .select("word_idx", F.when(F.col("n") == n_filters, F.col("b")).otherwise(F.lit(0).cast("long")).alias("bits"))
            .filter((F.col("bits") != 0) | (F.col("word_idx") == 0))
        )
    return words.select("word_idx", "bits", *_shape_columns(num_bits, num_hashes, hash))


def save_bloom(bloom: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Store a filter table as Parquet for later jobs (replacing an existing folder by default)."""
    bloom.select(*BLOOM_COLUMNS).write.mode(mode).parquet(path)


def load_bloom(spark: SparkSession, path: str) -> DataFrame:
    """Load a filter stored by :func:`save_bloom`."""
    return spark.read.schema(BLOOM_SCHEMA).parquet(path)


def dense_filter(bloom: DataFrame, num_bits: int) -> DataFrame:
    """One row ``words ARRAY<BIGINT>``: every word of the filter in order, zeros filled in."""
    n_words = (num_bits + 63) // 64
    spark = bloom.sparkSession
    all_words = spark.range(n_words).select(F.col("id").cast("int").alias("word_idx"))
    filled = all_words.join(bloom.select("word_idx", "bits"), "word_idx", "left").select(
        "word_idx", F.coalesce(F.col("bits"), F.lit(0).cast("long")).alias("bits")
    )
    ordered = F.sort_array(F.collect_list(F.struct("word_idx", "bits")))
    return filled.groupBy().agg(F.transform(ordered, lambda s: s["bits"]).alias("words"))


def _all_bits_set(key: Column, words: Column, num_bits: int, num_hashes: int, hash: str) -> Column:
    """True when every one of the key's bit positions is set in the dense ``words`` array.

    The ``num_hashes`` tests are written out one by one (no higher-order functions), so
    the whole test is compiled into the task's generated code.
    """
    h = key_hash(key, hash)
    h1 = h.bitwiseAND(F.lit(0xFFFFFFFF).cast("long"))
    h2 = F.shiftrightunsigned(h, 32)
    m = F.lit(int(num_bits)).cast("long")
    test = None
    for i in range(num_hashes):
        p = F.pmod(h1 + F.lit(i).cast("long") * h2, m)
        word = F.element_at(words, (F.floor(p / 64) + 1).cast("int"))
        one = _bit_at(word, (p % 64).cast("int")) == 1
        test = one if test is None else test & one
    return test


def bloom_probe(
    df: DataFrame,
    key: str,
    bloom: DataFrame,
    broadcast_limit_bytes: int = DEFAULT_PROBE_BROADCAST_LIMIT_BYTES,
    shape: tuple[int, int, str] | None = None,
) -> DataFrame:
    """Rows of ``df`` whose ``key`` may be in the filter; a member's rows are never dropped.

    All rows of one key are kept or dropped together.  The filter's dense size is known
    from its shape before anything is read.  Up to ``broadcast_limit_bytes`` the word
    array is broadcast as a single row and every row of ``df`` is tested against it by a
    semi-join, before any shuffle; the test reads the key once from its column, however
    the key was derived.  A larger filter is probed by joining the distinct keys'
    positions to the word table.  ``shape`` (from :func:`bloom_shape`) saves a look at
    the filter when already known.
    """
    num_bits, num_hashes, hash = shape or bloom_shape(bloom)
    if ((num_bits + 63) // 64) * 8 <= broadcast_limit_bytes:
        filt = F.broadcast(dense_filter(bloom, num_bits).withColumnRenamed("words", "_bloom_words"))
        cond = _all_bits_set(F.col(key), F.col("_bloom_words"), num_bits, num_hashes, hash)
        return df.join(filt, F.col(key).isNotNull() & cond, "left_semi")
    return _probe_by_join(df, key, bloom, num_bits, num_hashes, hash)


def _probe_by_join(df: DataFrame, key: str, bloom: DataFrame, num_bits: int, num_hashes: int, hash: str) -> DataFrame:
    keys = df.select(F.col(key).alias("_k")).filter(F.col("_k").isNotNull()).distinct()
    positions = keys.select("_k", F.explode(bit_positions(F.col("_k"), num_bits, num_hashes, hash)).alias("p")).select(
        "_k", F.floor(F.col("p") / 64).cast("int").alias("word_idx"), (F.col("p") % 64).cast("int").alias("bit")
    )
    checked = positions.join(bloom.select("word_idx", "bits"), "word_idx", "left").select(
        "_k",
        F.coalesce(_bit_at(F.col("bits"), F.col("bit")), F.lit(0).cast("long"))
        .alias("set"),
    )
    passing = checked.groupBy("_k").agg(F.min("set").alias("all_set")).filter(F.col("all_set") == 1).select("_k")
    return df.join(passing, df[key] == passing["_k"], "left_semi")


def bloom_join(
    left: DataFrame,
    right: DataFrame,
    on: str,
    bloom: DataFrame,
    predicate: Column | None = None,
    exact: bool = True,
    broadcast_limit_bytes: int = DEFAULT_PROBE_BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Inner join of ``left`` and ``right`` on ``on`` with both sides pruned by ``bloom`` first.

    The probes run before the shuffle, so rows the filter rules out are never sent.
    With ``exact`` the ``predicate`` the filter was built from is applied to ``left`` as
    well, and the result equals filtering then joining, whatever the filter's size or
    saturation.  Without it, rows of keys that pass the filter by chance remain.
    """
    if exact and predicate is not None:
        left = left.filter(predicate)
    shape = bloom_shape(bloom)
    left_p = bloom_probe(left, on, bloom, broadcast_limit_bytes, shape)
    right_p = bloom_probe(right, on, bloom, broadcast_limit_bytes, shape)
    return left_p.join(right_p, on, "inner")
