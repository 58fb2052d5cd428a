"""Parsing user and activity lines into records, with quarantine."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows, tables_dir
from fixtures import lines_df

from logmill.plans import records
from logmill.sources.records import (
    REASON_BAD_AGE,
    REASON_TOO_FEW_FIELDS,
    parse_activity_lines,
    parse_user_lines,
)


def test_user_lines_parse_and_quarantine(spark):
    lines = [
        "  ada   31\tCA ",
        "ada 007 CA extra",
        "ada +7 CA",
        "ada -3 CA",
        "",
        "ada 31",
        "ada x CA",
        "ada 1.5 CA",
        "ada 2147483648 CA",
        "ada -2147483648 CA",
        "ada NaN CA",
        "ada １２ CA",
        "\u3000ada\u300031\u3000Ca",
        "a\u00a0da 31 CA",
    ]
    valid, bad = parse_user_lines(lines_df(spark, lines))
    got = {(r.line_no, r.name, r.age, r.state) for r in valid.collect()}
    assert got == {
        (1, "ada", 31, "CA"),
        (2, "ada", 7, "CA"),
        (3, "ada", 7, "CA"),
        (4, "ada", -3, "CA"),
        (10, "ada", -2147483648, "CA"),
        (13, "ada", 31, "Ca"),
        (14, "a\u00a0da", 31, "CA"),
    }
    reasons = {r.line_no: r.reason for r in bad.collect()}
    assert reasons == {
        5: REASON_TOO_FEW_FIELDS,
        6: REASON_TOO_FEW_FIELDS,
        7: REASON_BAD_AGE,
        8: REASON_BAD_AGE,
        9: REASON_BAD_AGE,
        11: REASON_BAD_AGE,
        12: REASON_BAD_AGE,
    }


def test_every_line_is_either_a_record_or_quarantined(spark):
    lines = spark.read.parquet(f"{tables_dir('odd')}/activity_lines.parquet")
    valid, bad = parse_activity_lines(lines)
    assert valid.count() + bad.count() == lines.count()


def test_activity_lines_keep_tokens_verbatim(spark):
    lines = ["Ada\tview\t300.12.1.4\t2026-11-14T08:03:11Z\t\"agent x\"", "# a b", "x y", " ", " a b c"]
    valid, bad = parse_activity_lines(lines_df(spark, lines))
    assert {(r.name, r.event, r.ip_address) for r in valid.collect()} == {
        ("Ada", "view", "300.12.1.4"),
        ("#", "a", "b"),
        (" a", "b", "c"),
    }
    assert {r.line_no for r in bad.collect()} == {3, 4}


def test_strict_mode_fails_on_an_invalid_line(spark):
    valid, _ = parse_user_lines(lines_df(spark, ["ada 31 CA", "ada x CA"]), strict=True)
    with pytest.raises(Exception, match="invalid user line"):
        valid.count()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_loaders_match_their_sql(spark, scale):
    assert_same_rows(records.load_user_records(spark, tables_dir(scale)), records.VALID_USER_RECORDS_SQL, scale)
    assert_same_rows(records.load_activity_records(spark, tables_dir(scale)), records.VALID_ACTIVITY_RECORDS_SQL, scale)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_record_queries_match_their_sql(spark, scale):
    d = tables_dir(scale)
    assert_same_rows(records.split_activity_key_value(spark, d), records.ACTIVITY_KEY_VALUE_SQL, scale)
    assert_same_rows(records.users_in_state(spark, d), records.USERS_IN_CA_SQL, scale)
    assert_same_rows(records.tagged_union_users_activity(spark, d), records.TAGGED_USERS_AND_ACTIVITY_SQL, scale)
    assert_same_rows(records.users_with_activity(spark, d), records.USERS_WITH_ACTIVITY_SQL, scale)
    assert_same_rows(records.distinct_log_names_job(spark, d), records.DISTINCT_LOG_NAMES_SQL, scale)
    assert_same_rows(records.write_user_records_delimited(spark, d), records.USER_RECORD_LINES_SQL, scale)


def test_delimited_output_reads_back_into_records(spark, scratch_dir):
    out = f"{scratch_dir}/users"
    written = records.write_user_records_delimited(spark, tables_dir("odd"), out_dir=out)
    back = records.read_user_records_delimited(spark, out)
    assert back.count() == written.count()
    src = records.load_user_records(spark, tables_dir("odd")).select("name", "age", "state")
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


def test_writing_into_an_existing_folder_fails(spark, scratch_dir):
    out = f"{scratch_dir}/users"
    records.write_user_records_delimited(spark, tables_dir("sf0.001"), out_dir=out)
    with pytest.raises(Exception):
        records.write_user_records_delimited(spark, tables_dir("sf0.001"), out_dir=out)


def test_reading_user_and_log_files(spark, scratch_dir):
    from fixtures import LOGS, USERS

    from logmill.sources.records import filter_equals_ignore_case, key_lines, read_user_logs, read_users

    with open(f"{scratch_dir}/users.txt", "w") as fh:
        fh.write("\n".join(USERS + ["bad line"]) + "\n")
    with open(f"{scratch_dir}/logs.txt", "w") as fh:
        fh.write("\n".join(LOGS) + "\n")
    users, bad = read_users(spark, f"{scratch_dir}/users.txt")
    assert users.count() == 6 and bad.count() == 1
    logs, _ = read_user_logs(spark, f"{scratch_dir}/logs.txt")
    assert logs.count() == 7
    assert sorted(r.name for r in filter_equals_ignore_case(users, "state", "CA").collect()) == ["ada", "cy", "dee"]
    keyed = key_lines(spark.createDataFrame([("ada 007 CA extra",), ("x",)], "line STRING")).collect()
    assert [(r.key, r.line) for r in keyed] == [("ada", "ada 007 CA extra"), ("x", "x")]


def test_strict_loading_fails_on_the_landed_dirt(spark, scratch_dir):
    with pytest.raises(Exception, match="invalid lines, listed in"):
        records.load_user_records(spark, tables_dir("odd"), quarantine_dir=f"{scratch_dir}/q", strict=True).count()


def test_quarantine_holds_exactly_the_invalid_lines(spark, scratch_dir):
    from conftest import sql_rows

    d = tables_dir("odd")
    records.load_activity_records(spark, d, quarantine_dir=f"{scratch_dir}/qa")
    bad = spark.read.parquet(f"{scratch_dir}/qa")
    assert set(bad.columns) >= {"file", "line_no", "line", "reason"}
    total = spark.read.parquet(f"{d}/activity_lines.parquet").count()
    valid = sum(sql_rows(records.VALID_ACTIVITY_RECORDS_SQL, "odd").values())
    assert bad.count() == total - valid
