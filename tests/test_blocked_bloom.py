"""Blocked Bloom filters and the file lookup that uses them."""

from __future__ import annotations

import pytest
from conftest import rows_of, tables_dir
from pyspark.sql import functions as F

from logmill.operators.blocked_bloom import build_filters, possible_groups
from logmill.plans import lookups
from logmill.plans.tables import activity_lines, user_lines
from logmill.sources.records import parse_activity_lines, parse_user_lines


@pytest.mark.parametrize("fpp", [0.01, 0.1])
def test_members_are_found_and_few_others(spark, fpp):
    sizes = {"none": 0, "one": 1, "some": 700, "many": 30_000}
    members = [spark.range(n).select(F.lit(g).alias("g"), F.concat(F.lit(g), "id").alias("k")) for g, n in sizes.items()]
    members = members[0].union(members[1]).union(members[2]).union(members[3])
    filters = build_filters(members.union(members), "k", "g", fpp)
    others = spark.range(20_000).select(F.concat(F.lit("other"), "id").alias("k"))
    keys = members.select("k").union(others).union(spark.createDataFrame([(None,)], "k string"))
    copied, joined = (rows_of(possible_groups(keys, "k", filters, "g", limit)) for limit in (1 << 27, 0))
    assert copied == joined
    assert not rows_of(members.select("k", "g")) - copied
    wrong = sum(n for (k, g), n in copied.items() if not k.startswith(g))
    assert wrong <= fpp * 1.1 * 3 * 50_700


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_lookup_misses_no_file(spark, scale, scratch_dir):
    d = tables_dir(scale)
    found = rows_of(lookups.name_file_lookup_job(spark, d, f"{scratch_dir}/filters"))
    names = parse_user_lines(user_lines(spark, d), keep=["name"])[0].distinct()
    records = parse_activity_lines(activity_lines(spark, d), keep=["file", "name"])[0].distinct()
    true = rows_of(records.join(names, "name").select("name", "file"))
    assert max(found.values()) == 1 and not true - found
    pairs = names.count() * records.select("file").distinct().count()
    assert len(found) - len(true) <= 0.02 * (pairs - len(true)) + 10


def test_filters_of_new_files_are_added(spark, scratch_dir):
    lines = activity_lines(spark, tables_dir("sf0.001"))
    first = lines.filter(F.crc32("file") % 2 == 0)
    once = rows_of(lookups.add_file_filters(lines, f"{scratch_dir}/once"))
    early = rows_of(lookups.add_file_filters(first, f"{scratch_dir}/twice"))
    assert 0 < len(early) < len(once)
    assert rows_of(lookups.add_file_filters(lines, f"{scratch_dir}/twice")) == once
