"""Join sizes, unmatched names, sessions and typed pages."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pytest
from conftest import assert_same_rows, rows_of, sql_rows, tables_dir
from pyspark.sql import functions as F

from logmill.plans import activity, exports, joins
from logmill.plans.tables import activity_lines
from logmill.sources.records import parse_activity_lines


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_join_sizes_and_sessions_match_their_sql(spark, scale):
    d = tables_dir(scale)
    assert rows_of(activity.join_skew_report(spark, d)) == sql_rows(activity.JOIN_SIZES_SQL, scale)
    sessions = activity.activity_sessions_job(spark, d)
    seconds = sessions.select("name", F.unix_seconds("session_start"), F.unix_seconds("session_end"), "n_records")
    assert rows_of(seconds) == sql_rows(activity.ACTIVITY_SESSIONS_SQL, scale)


def test_sessions_of_repeated_and_unnumbered_lines(spark, tmp_path):
    # Lines made up for the test.
    rows = [
        ("f", 1, "ann in ip 2024-05-01T10:00:00Z"),
        ("f", 1, "ann in ip 2024-05-01T10:00:00Z"),
        ("g", 1, "ann in ip 2024-05-01T10:00:00Z"),
        ("f", 2, "ann in ip 2024-05-01T10:30:00Z"),
        ("f", 3, "ann in ip 2024-05-01T11:00:01Z"),
        ("f", None, "bob in ip 1969-12-31T23:59:59Z"),
        ("f", None, "bob in ip 1970-01-01T00:00:00Z"),
        (None, None, "bob in ip 1970-01-01T00:00:00Z"),
        ("f", 4, "bob in ip noon"),
        ("f", 5, None),
    ]
    spark.createDataFrame(rows, "file string, line_no long, line string").write.parquet(f"{tmp_path}/activity_lines.parquet")
    sessions = activity.activity_sessions_job(spark, str(tmp_path))
    seconds = sessions.select("name", F.unix_seconds("session_start"), F.unix_seconds("session_end"), "n_records")
    ten = 1714557600
    assert {tuple(r) for r in seconds.collect()} == {("ann", ten, ten + 1800, 3), ("ann", ten + 3601, ten + 3601, 1), ("bob", -1, 0, 3)}


def test_sessions_take_two_shuffles(spark):
    plan = activity.activity_sessions_job(spark, tables_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2


def test_unmatched_and_joined_records_are_all_records(spark):
    d = tables_dir("sf0.001")
    lost = activity.unmatched_activity_job(spark, d).agg(F.sum("n_records")).first()[0] or 0
    valid = parse_activity_lines(activity_lines(spark, d), keep=["name"])[0].count()
    assert lost + joins.replicated_join_job(spark, d).count() == valid


def test_unmatched_names_list_users_equal_but_for_case(spark, tmp_path):
    users = ["Ann 1 CA", "ANN 2 CA", "stra\u00dfe 3 CA", "bob 4 CA", "\u017fam 5 CA"]
    logs = ["ann e ip", "ann e ip", "STRASSE e ip", "stra\u1e9ee e ip", "bob e ip", "SAM e ip", "short"]
    for name, lines in (("user_lines", users), ("activity_lines", logs)):
        rows = [("f", i, line) for i, line in enumerate(lines)]
        spark.createDataFrame(rows, "file string, line_no long, line string").write.parquet(f"{tmp_path}/{name}.parquet")
    found = {r.name: (r.n_records, r.similar_users) for r in activity.unmatched_activity_job(spark, str(tmp_path)).collect()}
    expected = {"ann": (2, ["ANN", "Ann"]), "STRASSE": (1, []), "stra\u1e9ee": (1, ["stra\u00dfe"]), "SAM": (1, ["\u017fam"])}
    assert found == expected


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_typed_pages_equal_their_cells(spark, scale):
    d = tables_dir(scale)
    pages: dict = {}
    for c in exports.latest_page_cells(spark, d).collect():
        pages.setdefault(bytes(c.row_key), {})[bytes(c.family), bytes(c.qualifier)] = None if c.value is None else bytes(c.value)
    typed = exports.typed_pages_job(spark, d).withColumn("ms", F.unix_millis("fetched_at")).collect()
    assert Counter(bytes(r.row_key) for r in typed) == Counter(list(pages))
    for r in typed:
        cells = pages[bytes(r.row_key)]
        for name in ("title", "body", "lang"):
            value = cells.get((b"d", name.encode()))
            assert r[name] == (None if value is None else value.decode("utf-8", "replace"))
        status, fetched = cells.get((b"m", b"status")) or b"", cells.get((b"m", b"fetched")) or b""
        assert r.status == (int.from_bytes(status, "big", signed=True) if len(status) == 4 else None)
        assert r.ms == (int.from_bytes(fetched, "big", signed=True) if len(fetched) == 8 else None)
        assert r.outlinks == [v.decode("utf-8", "replace") for (f, _), v in sorted(cells.items()) if f == b"l"]


def test_activity_table_grows_only_by_new_lines(spark, scratch_dir):
    table, bad = f"{scratch_dir}/table", f"{scratch_dir}/bad"
    lines = spark.read.parquet(f"{tables_dir('odd')}/activity_lines.parquet")
    first = lines.filter("line_no % 3 = 0 or hash(file) % 2 = 0")
    partial = activity.load_activity(first, table, bad).count()
    assert_same_rows(activity.load_activity(lines, table, bad), activity.LOADED_ACTIVITY_SQL, "odd")
    before = sorted(str(p) for p in Path(table).rglob("*.parquet"))
    again = activity.load_activity(first, table, bad)
    assert_same_rows(again, activity.LOADED_ACTIVITY_SQL, "odd")
    assert 0 < partial < again.count()
    assert set(before) <= {str(p) for p in Path(table).rglob("*.parquet")}
    quarantined = spark.read.parquet(bad)
    assert quarantined.count() == quarantined.select("file", "line_no").distinct().count()
    assert quarantined.count() + again.count() == lines.select("file", "line_no").distinct().count()


def test_landing_days_that_do_not_exist(spark):
    files = ["activity/dt=2026-11-14/a.log", "activity/dt=2026-02-30/a.log", "dt=2026-11-14", "xdt=2026-11-14/a", "dt=2026-11-14/a"]
    days = spark.createDataFrame([(f,) for f in files], "file string").select(activity.landing_day("file")).collect()
    assert [str(r[0]) for r in days] == ["2026-11-14", "None", "None", "None", "2026-11-14"]
