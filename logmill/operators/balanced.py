"""A stored join layout whose buckets stay of bounded size, however frequent a key is.

Plain bucketing puts all rows of a key into one bucket, so one task joins the hot key.  Here a frequent key's rows
are dealt over several buckets, and the other side's rows of that key are stored in each of them.  Both tables are
bucketed on the column ``place``, a number that stands for the bucket, so Spark can join them without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logmill.operators.joins import unique_table_name, write_bucketed

#: With these session settings the stored sides are joined where they lie.
JOIN_IN_PLACE = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
#: Rows that a bucket may hold beyond twice its even share; keeps tiny tables from being cut up.
SLACK_ROWS = 100
#: Rare keys are first put into this many groups for each bucket.
GROUPS_PER_BUCKET = 64


def bucket_of(place: Column | str, n_buckets: int) -> Column:
    """The bucket, from 0, that Spark's bucketed tables give to a row with this ``place``."""
    return F.pmod(F.hash(place), F.lit(n_buckets))


def _group_of(key: Column | str, n_buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_buckets * GROUPS_PER_BUCKET)).cast("int")


def plan_places(key_counts: DataFrame, key: str, n_buckets: int) -> tuple[DataFrame, DataFrame]:
    """Where rows go, from ``key_counts(<key>, n)``: ``(<key>, places)`` of frequent keys, ``(_group, place)`` of the rest.

    Keys with more than a sixteenth of a bucket are cut into pieces of a quarter bucket; rarer ones are grouped by hash.
    Pieces and groups, laid end to end, are then cut into even buckets.  Their number depends on that of
    the buckets alone, never on the number of rows or keys.
    """
    total = key_counts.agg(F.sum("n")).first()[0] or 0
    room = total / n_buckets + SLACK_ROWS
    n = F.col("n")
    frequent = key_counts.filter(n > room / 16).withColumn("_pieces", F.ceil(n / (room / 4)).cast("int"))
    numbers = F.explode(F.sequence(F.lit(0), F.col("_pieces") - 1)).alias("_piece")
    pieces = frequent.select(key, F.lit(None).cast("int").alias("_group"), numbers, (n / F.col("_pieces")).alias("n"))
    grouped = key_counts.filter(n <= room / 16).groupBy(_group_of(key, n_buckets).alias("_group")).agg(F.sum("n").cast("double").alias("n"))
    every_group = key_counts.sparkSession.range(n_buckets * GROUPS_PER_BUCKET).select(F.col("id").cast("int").alias("_group"))
    grouped = every_group.join(grouped, "_group", "left").select(
        F.lit(None).cast("string").alias(key), "_group", F.lit(0).alias("_piece"), F.coalesce("n", F.lit(0.0)).alias("n")
    )
    before = F.sum("n").over(Window.orderBy(key, "_group", "_piece").rowsBetween(Window.unboundedPreceding, -1))
    bucket = F.least(F.floor(F.coalesce(before, F.lit(0.0)) * n_buckets / max(total, 1)), F.lit(n_buckets - 1)).cast("int")
    laid = pieces.unionByName(grouped).withColumn("_bucket", bucket)
    # The smallest number that Spark puts into each bucket; 64 tries for a bucket leave none without one.
    places = key_counts.sparkSession.range(n_buckets * 64).select(F.col("id").cast("int").alias("place"))
    places = places.groupBy(bucket_of("place", n_buckets).alias("_bucket")).agg(F.min("place").alias("place"))
    placed = laid.join(F.broadcast(places), "_bucket")
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("_piece", "place"))), lambda p: p["place"])
    keys = placed.filter("_group is null").groupBy(key).agg(in_order.alias("places"))
    return keys, placed.filter("_group is not null").select("_group", "place")


def write_balanced(
    large: DataFrame, small: DataFrame, key: str, spread_by: list[str], n_buckets: int, large_dir: str, small_dir: str, plan_dir: str
) -> tuple[str, str]:
    """Store both sides of a join in the same buckets; return the names of the two catalog tables.

    Each row of ``large`` is stored once.  The columns ``spread_by``, which aren't stored, deal out the rows of a frequent
    key, so they should differ between its rows.  No bucket then gets more than twice its even share and 100 rows.
    Each row of ``small`` is stored once in every bucket with a row of its key in ``large``, or in one bucket if there
    is none.  Null keys are left out.  ``plan_dir`` is a new folder for the counts and the plan made from them.
    """
    spark = large.sparkSession
    large, small = large.filter(F.col(key).isNotNull()), small.filter(F.col(key).isNotNull())
    large.groupBy(key).agg(F.count(F.lit(1)).alias("n")).write.parquet(f"{plan_dir}/counts")
    for name, planned in zip(("keys", "groups"), plan_places(spark.read.parquet(f"{plan_dir}/counts"), key, n_buckets), strict=True):
        planned.coalesce(1).write.parquet(f"{plan_dir}/{name}")
    # Both are bounded by the number of buckets.
    frequent, groups = (F.broadcast(spark.read.parquet(f"{plan_dir}/{name}")) for name in ("keys", "groups"))

    def with_places(rows: DataFrame) -> DataFrame:
        return rows.join(frequent, key, "left").withColumn("_group", _group_of(key, n_buckets)).join(groups, "_group").drop("_group")

    piece = F.pmod(F.xxhash64(*spread_by), F.size("places")).cast("int")
    dealt = with_places(large).withColumn("place", F.when(F.col("places").isNull(), F.col("place")).otherwise(F.get("places", piece)))
    large_table = write_bucketed_by_place(dealt.drop("places", *spread_by), key, n_buckets, large_dir)

    # Which buckets a frequent key really reached: a short list, read from two columns of the stored rows.
    held = spark.table(large_table).join(frequent, key, "left_semi").groupBy(key).agg(F.collect_set("place").alias("_held"))
    copied = with_places(small).drop("places").join(F.broadcast(held), key, "left")
    copied = copied.withColumn("place", F.explode(F.coalesce("_held", F.array("place")))).drop("_held")
    return large_table, write_bucketed_by_place(copied, key, n_buckets, small_dir)


def write_bucketed_by_place(rows: DataFrame, key: str, n_buckets: int, path: str) -> str:
    """Store ``rows`` as a catalog table bucketed on ``place`` and sorted by it and ``key``."""
    return write_bucketed(rows, unique_table_name("balanced"), path, "place", n_buckets, sort_by=["place", key])


def balanced_join(spark: SparkSession, large_table: str, small_table: str, key: str) -> DataFrame:
    """Inner join of two tables stored by :func:`write_balanced`, bucket by bucket.

    Run it under the settings :data:`JOIN_IN_PLACE`.  Without them Spark shuffles both sides, since the buckets
    don't depend on all columns that the join compares.
    """
    return spark.table(large_table).join(spark.table(small_table).hint("merge"), ["place", key]).drop("place")
