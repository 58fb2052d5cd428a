"""Bloom filters: exact bits against a plain re-implementation, laws, probes and joins."""

from __future__ import annotations

import hashlib

import pytest
import xxhash
from conftest import assert_same_rows, rows_of, sql_rows, tables_dir
from fixtures import logs_df, users_df
from pyspark.sql import functions as F

from logmill.operators.bloom import (
    bloom_build,
    bloom_join,
    bloom_merge,
    bloom_probe,
    bloom_size,
    load_bloom,
    save_bloom,
)
from logmill.plans import bloom as bloom_jobs
from logmill.plans import records

NAMES = ["ada", "cy", "dee", "Öberg", "sync_agent", "", "a b", "名前"]


def _signed(v: int) -> int:
    return v - (1 << 64) if v >= 1 << 63 else v


def _hash(name: str, how: str) -> int:
    if how == "xxhash64":
        return _signed(xxhash.xxh64_intdigest(name.encode("utf-8"), seed=42))
    return int(hashlib.md5(name.encode("utf-8")).hexdigest()[:15], 16)


def expected_words(names, m, k, how):
    words = {0: 0}
    for n in names:
        h = _hash(n, how) % (1 << 64)
        h1, h2 = h & 0xFFFFFFFF, h >> 32
        for i in range(k):
            p = (h1 + i * h2) % m
            words[p // 64] = words.get(p // 64, 0) | (1 << (p % 64))
    return {w: _signed(b) for w, b in words.items()}


def _words(bloom):
    return {r.word_idx: r.bits for r in bloom.collect()}


@pytest.mark.parametrize("how", ["xxhash64", "md5"])
def test_build_matches_a_plain_reimplementation(spark, how):
    df = spark.createDataFrame([(n,) for n in NAMES + NAMES], "name STRING")
    bloom = bloom_build(df, "name", 1000, 5, how)
    assert _words(bloom) == expected_words(NAMES, 1000, 5, how)
    assert {(r.num_bits, r.num_hashes, r.hash) for r in bloom.collect()} == {(1000, 5, how)}


def test_no_false_negatives_and_empty_filter_keeps_word_zero(spark):
    keys = spark.range(5000).select(F.concat(F.lit("k"), F.col("id").cast("string")).alias("name"))
    m, k = bloom_size(5000, 0.01)
    bloom = bloom_build(keys, "name", m, k)
    assert bloom_probe(keys, "name", bloom).count() == 5000
    empty = bloom_build(keys.filter(F.lit(False)), "name", 1000, 5)
    assert [(r.word_idx, r.bits, r.num_bits) for r in empty.collect()] == [(0, 0, 1000)]
    assert bloom_probe(keys, "name", empty).count() == 0


def test_false_positive_rate_is_near_its_target(spark):
    members = spark.range(2000).select(F.concat(F.lit("m"), F.col("id").cast("string")).alias("name"))
    others = spark.range(20000).select(F.concat(F.lit("o"), F.col("id").cast("string")).alias("name"))
    m, k = bloom_size(2000, 0.01)
    rate = bloom_probe(others, "name", bloom_build(members, "name", m, k)).count() / 20000
    assert rate < 0.02


def test_probe_by_join_equals_broadcast_probe(spark):
    keys = spark.createDataFrame([(n,) for n in NAMES] + [("x",), ("y",), (None,)], "name STRING")
    bloom = bloom_build(keys.filter(F.col("name") != "x"), "name", 256, 3)
    a = rows_of(bloom_probe(keys, "name", bloom))
    b = rows_of(bloom_probe(keys, "name", bloom, broadcast_limit_bytes=0))
    assert a == b
    assert {(n,) for n in NAMES} <= set(a)


def test_merge_union_equals_single_build_and_shapes_must_match(spark):
    df = spark.createDataFrame([(n, i % 3) for i, n in enumerate(NAMES)], "name STRING, part INT")
    parts = bloom_build(df, "name", 1000, 5, group_by=["part"])
    merged = bloom_merge(parts, "union", group_col="part")
    assert _words(merged) == _words(bloom_build(df, "name", 1000, 5))
    a = bloom_build(df.filter("part = 0"), "name", 1000, 5)
    b = bloom_build(df.filter("part = 1"), "name", 1000, 5)
    inter = _words(bloom_merge([a, b], "intersection"))
    wa, wb = _words(a), _words(b)
    assert inter == {w: wa[w] & wb[w] for w in wa if w in wb and (wa[w] & wb[w] or w == 0)}
    with pytest.raises(ValueError):
        bloom_merge([a, bloom_build(df, "name", 2000, 5)])
    with pytest.raises(ValueError):
        bloom_merge([a, bloom_build(df, "name", 1000, 5, "md5")])


def test_saved_filter_loads_unchanged(spark, scratch_dir):
    df = spark.createDataFrame([(n,) for n in NAMES], "name STRING")
    bloom = bloom_build(df, "name")
    save_bloom(bloom, f"{scratch_dir}/f")
    save_bloom(bloom, f"{scratch_dir}/f")
    loaded = load_bloom(spark, f"{scratch_dir}/f")
    assert rows_of(loaded) == rows_of(bloom)
    assert rows_of(bloom_probe(df, "name", loaded)) == rows_of(df)


@pytest.mark.parametrize("num_bits", [64, 1000, 100000])
def test_exact_bloom_join_equals_filter_then_join(spark, num_bits):
    users = users_df(spark).select("name", "state", F.col("age"))
    logs = logs_df(spark).select("name", "event")
    in_ca = F.lower(F.col("state")) == "ca"
    bloom = bloom_build(users.filter(in_ca), "name", num_bits, 5)
    out = bloom_join(users, logs, "name", bloom, predicate=in_ca, exact=True)
    assert len(out.collect()) == 5
    loose = bloom_join(users, logs, "name", bloom, exact=False)
    assert {r.name for r in loose.collect()} >= {"ada", "cy", "dee"}


def test_probe_runs_before_the_shuffle(spark):
    users = users_df(spark).select("name", "state")
    logs = logs_df(spark).select("name", "event")
    bloom = bloom_build(users, "name")
    out = bloom_join(users, logs.hint("shuffle_hash"), "name", bloom)
    plan = out._jdf.queryExecution().executedPlan().toString()
    below_exchange = plan.split("Exchange", 1)[-1]
    assert "BroadcastNestedLoopJoin" in below_exchange and "xxhash64" in below_exchange
    assert "forall" not in plan


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_bloom_jobs(spark, scale):
    d = tables_dir(scale)
    members = {r[0] for r in sql_rows(records.USERS_IN_CA_SQL, scale)}
    built = _words(bloom_jobs.bloom_filter_build_job(spark, d))
    assert built == expected_words(members, 1000, 5, "xxhash64")
    assert _words(bloom_jobs.bloom_filter_merge(spark, d)) == built
    assert _words(bloom_jobs.bloom_filter_round_trip(spark, d)) == built
    assert_same_rows(bloom_jobs.bloom_join_job(spark, d), bloom_jobs.CA_USER_ACTIVITY_LINE_PAIRS_SQL, scale)
    exact = sql_rows(bloom_jobs.CA_USER_ACTIVITY_LINE_PAIRS_SQL, scale)
    superset = rows_of(bloom_jobs.bloom_join_superset(spark, d))
    assert not exact - superset
    probed = rows_of(bloom_jobs.bloom_probe_activity(spark, d))
    member_logs = {k for k in sql_rows(records.VALID_ACTIVITY_RECORDS_SQL, scale)}
    assert {(n, e, ip) for (_f, _l, n, e, ip) in member_logs if n in members} <= set(probed)
