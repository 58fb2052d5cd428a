"""Blocked Bloom filters (Putze, Sanders and Singler, 2007) for key sets too large to copy to every task.

All bits of a key lie in one block of eight 64-bit words, one bit in each word.  So a key is looked up
with a single joined row, however large the filter is.  A table holds one filter for each group::

    <group> STRING, log_blocks INT, block INT, w0 .. w7 BIGINT

A filter has ``2 ** log_blocks`` blocks, and blocks without a key aren't stored.  The leading bits of a key's
hash name its block.  Filters of other groups never change a group's rows, so filters can be added at any time.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logmill.operators.joins import DEFAULT_BROADCAST_LIMIT_BYTES, measured_bytes

WORDS = [f"w{i}" for i in range(8)]
#: More blocks than this would need block numbers beyond 32 bits.
MOST_LOG_BLOCKS = 30
#: Without a broadcast, keys are dealt by this many leading bits of their hash at least.
SPREAD_BITS = 10


def false_positive_rate(keys_per_block: float) -> float:
    """The share of foreign keys that pass if blocks hold ``keys_per_block`` keys on average."""
    most = int(keys_per_block + 12 * math.sqrt(keys_per_block) + 12)
    chance, total = math.exp(-keys_per_block), 0.0
    for n in range(most + 1):
        total += chance * (1 - (63 / 64) ** n) ** 8
        chance *= keys_per_block / (n + 1)
    return total


def keys_per_block(fpp: float) -> float:
    """How many keys a block may hold on average at a false-positive rate of ``fpp``."""
    if not 0.0 < fpp < 1.0:
        raise ValueError("fpp must lie strictly between 0 and 1")
    low, high = 0.0, 600.0
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if false_positive_rate(middle) <= fpp else (low, middle)
    return low


def _leading_bits(hashed: Column, bits: Column) -> Column:
    """The first ``bits`` (0 to 31) bits of a 64-bit hash as a number."""
    return F.call_function("shiftrightunsigned", F.shiftrightunsigned(hashed, 1), F.lit(63) - bits).cast("int")


def _bit(key: Column, word: int) -> Column:
    """Which bit of word ``word`` belongs to a key, from its second hash."""
    return F.shiftrightunsigned(key, 6 * word).bitwiseAND(F.lit(63).cast("long")).cast("int")


def _hashes(key: str) -> list[Column]:
    return [F.xxhash64(F.col(key)).alias("_h"), F.xxhash64(F.col(key), F.lit(1)).alias("_bits")]


def build_filters(df: DataFrame, key: str, group: str, fpp: float = 0.01) -> DataFrame:
    """One filter over the distinct non-null ``key`` values of each ``group``, sized for their number.

    The number of blocks is a power of two, so the rate is at most about ``fpp``.  Tasks combine the words of their
    keys before the shuffle, so a group with a third of all rows is no more work for one task than its filter is.
    """
    keys = df.select(group, key).filter(F.col(key).isNotNull() & F.col(group).isNotNull()).distinct()
    blocks = F.count(F.lit(1)) / F.lit(keys_per_block(fpp))
    log_blocks = F.least(F.greatest(F.ceil(F.log2(blocks)), F.lit(0)), F.lit(MOST_LOG_BLOCKS)).cast("int")
    sizes = keys.groupBy(group).agg(log_blocks.alias("log_blocks"))
    placed = keys.join(sizes, group).select(group, "log_blocks", *_hashes(key))
    one = F.lit(1).cast("long")
    words = [F.bit_or(F.call_function("shiftleft", one, _bit(F.col("_bits"), i))).alias(w) for i, w in enumerate(WORDS)]
    return placed.groupBy(group, "log_blocks", _leading_bits(F.col("_h"), F.col("log_blocks")).alias("block")).agg(*words)


def possible_groups(
    keys: DataFrame, key: str, filters: DataFrame, group: str, broadcast_limit_bytes: int = DEFAULT_BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Each row of ``keys`` with every ``group`` whose filter may hold its ``key``; true members are never missed.

    Filters that measure at most ``broadcast_limit_bytes`` together are copied to every task.  Beyond that, keys
    and blocks meet by the leading bits of the hash.  Small filters have too few blocks to spread the keys over many
    tasks, so each of their blocks is repeated for the finer ranges of hashes that it covers.
    """
    # At most 31 different sizes exist.
    sizes = [r[0] for r in filters.select("log_blocks").distinct().collect()]
    small = measured_bytes(filters) <= broadcast_limit_bytes
    spread = F.greatest(F.col("log_blocks"), F.lit(0 if small else SPREAD_BITS))
    finer = F.call_function("shiftleft", F.lit(1), spread - F.col("log_blocks"))
    ranges = F.sequence(F.col("block") * finer, (F.col("block") + 1) * finer - 1)
    blocks = filters.select(group, F.col("log_blocks").alias("_size"), F.explode(ranges).alias("_range"), *WORDS)

    known = keys.filter(F.col(key).isNotNull()).select("*", *_hashes(key))
    known = known.withColumn("log_blocks", F.explode(F.array(*[F.lit(s) for s in sizes]).cast("array<int>")))
    known = known.withColumn("_place", _leading_bits(F.col("_h"), spread))
    bits_set = [
        F.call_function("shiftright", F.col(w), _bit(F.col("_bits"), i)).bitwiseAND(F.lit(1).cast("long")) == 1 for i, w in enumerate(WORDS)
    ]
    same_block = (F.col("log_blocks") == F.col("_size")) & (F.col("_place") == F.col("_range"))
    found = known.join(F.broadcast(blocks) if small else blocks.hint("merge"), reduce(Column.__and__, bits_set, same_block))
    return found.select(*keys.columns, group)
