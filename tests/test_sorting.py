"""Sorting: composite keys, total order across files, secondary sort laws, ranks and groups."""

from __future__ import annotations

import bisect

import pytest
from conftest import assert_same_rows, tables_dir
from fixtures import PEOPLE
from pyspark.sql import functions as F

from logmill.operators.sorting import (
    global_rank,
    ordered_sequence,
    ordered_values,
    range_boundaries,
    secondary_sort,
    sorted_ranges,
    total_sort,
)
from logmill.plans import sorting

SORTED_PEOPLE = [("Bea", "Jones"), ("Dee", "Lee"), ("Al", "Smith"), ("Al", "Smith"), ("Zoe", "Smith"), ("Cy", "smith")]


def people(spark):
    return spark.createDataFrame(PEOPLE, "person_id BIGINT, first_name STRING, last_name STRING")


def test_global_rank_follows_the_composite_key(spark):
    ranked = global_rank(people(spark), ["last_name", "first_name", "person_id"]).orderBy("rank").collect()
    assert [(r.first_name, r.last_name) for r in ranked] == SORTED_PEOPLE
    assert [r.rank for r in ranked] == [1, 2, 3, 4, 5, 6]


def test_total_sort_is_ordered_across_partitions(spark):
    df = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("k"))
    parts = total_sort(df, ["k"], 4).withColumn("p", F.spark_partition_id()).collect()
    keys = [r.k for r in parts]
    assert keys == sorted(keys)
    assert len({r.p for r in parts}) == 4


def test_range_boundaries_with_every_row_sampled(spark):
    df = spark.createDataFrame([(i, f"{ln}") for i, (_f, ln) in enumerate(SORTED_PEOPLE)], "id INT, last STRING")
    b = range_boundaries(df, "last", 2, fraction=1.0, max_samples=1000).collect()
    assert [(r.boundary_id, r.key) for r in b] == [(1, "Smith")]


def test_range_boundaries_are_ascending_distinct_and_capped(spark):
    df = spark.range(100000).select((F.col("id") % 997).cast("string").alias("k"), "id")
    b = [r.key for r in range_boundaries(df, "k", 8, fraction=0.5, max_samples=500, seed=3).orderBy("boundary_id").collect()]
    assert b == sorted(set(b)) and 1 <= len(b) <= 7


def test_secondary_sort_puts_groups_together_in_order(spark):
    df = people(spark)
    rows = secondary_sort(df, "last_name", ["first_name"], 3).collect()
    by_part = {}
    for r in rows:
        by_part.setdefault(r.partition, []).append(r)
    for part_rows in by_part.values():
        part_rows.sort(key=lambda r: r.pos)
        assert [r.pos for r in part_rows] == list(range(len(part_rows)))
        seen = []
        for r in part_rows:
            if not seen or seen[-1] != r.last_name:
                assert r.last_name not in seen
                seen.append(r.last_name)
    smith = sorted((r for r in rows if r.last_name == "Smith"), key=lambda r: r.pos)
    assert len({r.partition for r in smith}) == 1
    assert [r.first_name for r in smith] == ["Al", "Al", "Zoe"]


def test_ordered_values_and_sequences(spark):
    got = {r.last_name: r.v for r in ordered_values(people(spark), "last_name", "first_name", "v").collect()}
    assert got == {"Jones": ["Bea"], "Lee": ["Dee"], "Smith": ["Al", "Al", "Zoe"], "smith": ["Cy"]}
    df = spark.createDataFrame(
        [("b", 3, "x"), ("a", 2, "y"), ("a", 1, "z"), ("a", 70000, "w"), ("a", 2, "y")],
        "file STRING, line_no BIGINT, event STRING",
    ).withColumn("name", F.lit("n"))
    seq = ordered_sequence(df, "name", ["file", "line_no"], "event", "events", chunk_col="line_no").first().events
    assert seq == ["z", "y", "y", "w", "x"]


def test_nulls_sort_first_and_form_one_group(spark):
    df = spark.createDataFrame([(1, None, None), (2, "b", None), (3, None, "X"), (4, "a", None)], "person_id BIGINT, first_name STRING, last_name STRING")
    got = {r.last_name: r.v for r in ordered_values(df, "last_name", "first_name", "v").collect()}
    assert got == {None: [None, "a", "b"], "X": [None]}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_sort_jobs_match_their_sql(spark, scale):
    d = tables_dir(scale)
    assert_same_rows(sorting.sort_person_names(spark, d), sorting.PERSON_RANK_SQL, scale)
    assert_same_rows(sorting.names_by_last_name(spark, d), sorting.FIRST_NAMES_BY_LAST_NAME_SQL, scale)
    assert_same_rows(sorting.user_events_in_order(spark, d), sorting.EVENTS_IN_ORDER_SQL, scale)


def _key(v):
    return (v is not None, (v or "").encode("utf-8"))


def test_total_sort_person_names_is_ordered_across_files(spark):
    rows = sorting.total_sort_person_names(spark, tables_dir("odd"), num_files=4).collect()
    assert len(rows) == spark.read.parquet(f"{tables_dir('odd')}/person_names.parquet").count()
    last_part = {}
    for r in rows:
        last_part.setdefault(r.last_name, set()).add(r.part)
    assert all(len(p) == 1 for p in last_part.values())
    ordered = sorted(rows, key=lambda r: (r.part, _key(r.last_name), _key(r.first_name)))
    keys = [(_key(r.last_name), _key(r.first_name)) for r in ordered]
    assert keys == sorted(keys)


def test_total_sort_job_parts_are_ordered(spark):
    rows = sorting.total_sort_job(spark, tables_dir("odd")).collect()
    src = spark.read.parquet(f"{tables_dir('odd')}/activity_lines.parquet").count()
    assert len(rows) == src
    p0 = [r.key.encode() for r in rows if r.part == 0]
    p1 = [r.key.encode() for r in rows if r.part == 1]
    assert p0 and p1 and max(p0) < min(p1)


def test_secondary_sort_activity_keeps_each_name_contiguous(spark):
    rows = sorting.secondary_sort_activity_by_user(spark, tables_dir("odd"), 16).collect()
    where = {}
    for r in rows:
        where.setdefault(r.name, set()).add(r.partition)
    assert all(len(p) == 1 for p in where.values())
    by_part = {}
    for r in rows:
        by_part.setdefault(r.partition, []).append(r)
    for part_rows in by_part.values():
        part_rows.sort(key=lambda r: r.pos)
        assert [r.pos for r in part_rows] == list(range(len(part_rows)))
        for a, b in zip(part_rows, part_rows[1:]):
            if a.name == b.name:
                assert (a.file, a.line_no) <= (b.file, b.line_no)


def test_ordered_groups(spark):
    from logmill.operators.sorting import ordered_groups

    got = {r.last_name: r.v for r in ordered_groups(people(spark), "last_name", ["first_name"], "first_name", "v").collect()}
    assert got["Smith"] == ["Al", "Al", "Zoe"]
    by_id = {r.last_name: r.v for r in ordered_groups(people(spark), "last_name", ["person_id"], "first_name", "v").collect()}
    assert by_id["Smith"] == ["Zoe", "Al", "Al"]


@pytest.mark.parametrize("n,seed", [(2, 0), (4, 1), (8, 2)])
def test_activity_key_boundaries_cut_even_ranges(spark, n, seed):
    d = tables_dir("sf0.01")
    keys = [r.key for r in spark.read.parquet(f"{d}/activity_lines.parquet").select(
        F.split("line", "\t", 2).getItem(0).alias("key")).collect()]
    encoded = sorted(k.encode("utf-8") for k in keys)
    total = len(encoded)
    bounds = sorting.range_boundaries_activity_keys(spark, d, num_partitions=n, seed=seed).orderBy("boundary_id").collect()
    assert 1 <= len(bounds) <= n - 1
    assert [b.boundary_id for b in bounds] == list(range(1, len(bounds) + 1))

    for i, b in enumerate(bounds, 1):
        key = b.key.encode("utf-8")
        below = bisect.bisect_left(encoded, key) / total
        upto = bisect.bisect_right(encoded, key) / total
        assert key in set(encoded)
        low, high = min(i / n, upto), max(i / n, upto)
        distance = max(low - below, below - high, 0.0)
        assert distance <= 0.03, (i, below, upto)


def test_ranges_are_strung_together_from_sorted_pieces(spark):
    keys = F.when(F.col("id") % 3 == 0, F.lit("often")).otherwise(F.concat(F.lit("k"), F.pmod(F.col("id") * 7919, F.lit(5000))))
    rows = spark.range(20_000).select("id", keys.alias("key"), F.col("id").alias("value"))
    ranges = sorted_ranges(rows, "key", ["k3"], spread_by=["id"], piece_rows=1000)
    found = [r.collect() for r in ranges]
    assert [r.select(F.spark_partition_id()).distinct().count() for r in ranges] == [1, 1]
    assert sorted(r.value for part in found for r in part) == list(range(20_000))
    for part in found:
        assert [r.key for r in part] == sorted(r.key for r in part)
    assert max(r.key for r in found[0]) < "k3" <= min(r.key for r in found[1])
    # The task that holds a range does not sort it.
    assert all("Sort" not in r._jdf.queryExecution().executedPlan().toString() for r in ranges)
