"""The stored join layout that deals frequent keys over several buckets."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows, rows_of, tables_dir
from pyspark.sql import functions as F

from logmill.operators.balanced import JOIN_IN_PLACE, balanced_join, bucket_of, write_balanced
from logmill.plans import joins
from logmill.session import session_conf


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("n_buckets", [64, 7])
def test_stored_sides_join_to_all_pairs(spark, scale, n_buckets, scratch_dir):
    stored = joins.balanced_join_store_job(spark, tables_dir(scale), f"{scratch_dir}/out", n_buckets).cache()
    assert_same_rows(spark.read.parquet(f"{scratch_dir}/out/joined"), joins.KEY_VALUE_PAIRS_SQL, scale)
    users, logs = stored.filter("dataset = 0").alias("u"), stored.filter("dataset = 1").alias("l")
    pairs = users.join(logs, ["bucket", "key"]).select("key", "u.value", "l.value")
    assert_same_rows(pairs, joins.KEY_VALUE_PAIRS_SQL, scale)
    sizes = [r["count"] for r in logs.groupBy("bucket").count().collect()]
    assert max(sizes) <= 100 + 2 * sum(sizes) / n_buckets


def test_a_hot_key_is_joined_without_a_shuffle_in_many_buckets(spark, scratch_dir):
    large = spark.range(40_000).select(F.when(F.col("id") % 2 == 0, "hot").otherwise(F.concat(F.lit("k"), F.col("id") % 999)).alias("k"), "id")
    large = large.withColumn("v", F.col("id"))
    small = spark.createDataFrame([("hot", 1), ("hot", 2), ("k1", 3), ("absent", 4), (None, 5)], "k string, s int")
    names = write_balanced(large, small, "k", ["id"], 16, f"{scratch_dir}/l", f"{scratch_dir}/s", f"{scratch_dir}/p")
    with session_conf(spark, **JOIN_IN_PLACE):
        joined = balanced_join(spark, *names, "k")
        assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
    assert rows_of(joined) == rows_of(large.join(small, "k").select("k", "v", "s"))
    stored = spark.table(names[0]).groupBy(bucket_of("place", 16).alias("b"))
    counts = {r.b: (r.n, r.hot) for r in stored.agg(F.count("*").alias("n"), F.count_if(F.col("k") == "hot").alias("hot")).collect()}
    assert set(counts) == set(range(16)) and max(n for n, _ in counts.values()) <= 100 + 2 * 40_000 / 16
    assert sum(hot > 0 for _, hot in counts.values()) >= 8
    assert spark.table(names[1]).filter("k = 'absent'").count() == 1
