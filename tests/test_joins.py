"""Join strategies: golden rows, agreement between strategies, and plan shapes."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows, rows_of, tables_dir
from fixtures import logs_df, users_df

from logmill.operators.joins import (
    broadcast_join,
    bucketed_join,
    checked_broadcast,
    lookup_join,
    hot_keys,
    repartition_join,
    salted_join,
    semi_join,
    semi_join_reduced,
    sort_merge_join,
    unique_table_name,
    write_bucketed,
)
from logmill.plans import joins


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def _names(df):
    return sorted((r.name, r.age, r.state, r.event) for r in df.select("name", "age", "state", "event").collect())


def test_lookup_join_keeps_the_last_user_per_name(spark):
    users = users_df(spark)
    logs = logs_df(spark).select("name", "event", "ip_address")
    out = lookup_join(logs, users, "name", order_by=["file", "line_no"], drop=["file", "line_no"])
    rows = _names(out)
    assert len(rows) == 6
    assert [r for r in rows if r[0] == "dee"] == [("dee", 19, "TX", "login")]


@pytest.mark.parametrize("strategy", ["broadcast", "repartition", "merge", "reduced"])
def test_many_to_many_strategies_give_seven_rows(spark, strategy):
    users = users_df(spark).select("name", "age", "state")
    logs = logs_df(spark).select("name", "event", "ip_address")
    out = {
        "broadcast": lambda: broadcast_join(logs, users, "name"),
        "repartition": lambda: repartition_join(logs, users, "name"),
        "merge": lambda: sort_merge_join(logs, users, "name"),
        "reduced": lambda: semi_join_reduced(users, logs, "name"),
    }[strategy]()
    rows = _names(out)
    assert len(rows) == 7
    assert sorted(r[1] for r in rows if r[0] == "dee") == [19, 52]
    assert not [r for r in rows if r[0] in ("eli", "zed")]


def test_semi_join_keeps_users_with_logs(spark):
    out = semi_join(users_df(spark), logs_df(spark), "name")
    assert sorted(r.name for r in out.collect()) == ["ada", "bo", "cy", "dee", "dee"]


def test_join_plans_use_the_intended_strategy(spark):
    users = users_df(spark).select("name", "age", "state")
    logs = logs_df(spark).select("name", "event", "ip_address")
    assert "BroadcastHashJoin" in _plan(broadcast_join(logs, users, "name"))
    assert "ShuffledHashJoin" in _plan(repartition_join(logs, users, "name"))
    assert "SortMergeJoin" in _plan(sort_merge_join(logs, users, "name"))


def test_checked_broadcast_falls_back_beyond_its_limit(spark):
    users = users_df(spark)
    _, small = checked_broadcast(users, limit_bytes=10**9)
    _, large = checked_broadcast(users, limit_bytes=1)
    assert small and not large
    logs = logs_df(spark).select("name", "event")
    out = broadcast_join(logs, users.select("name", "age"), "name", broadcast_limit_bytes=1)
    assert len(out.collect()) == 7


def test_bucketed_join_reads_both_sides_without_a_shuffle(spark, scratch_dir):
    users = users_df(spark).select("name", "age")
    logs = logs_df(spark).select("name", "event")
    with_conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    prev = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", with_conf["spark.sql.autoBroadcastJoinThreshold"])
    try:
        u = write_bucketed(users, unique_table_name("u"), f"{scratch_dir}/u", "name", 4)
        lg = write_bucketed(logs, unique_table_name("l"), f"{scratch_dir}/l", "name", 4)
        out = bucketed_join(spark, lg, u, "name")
        plan = _plan(out)
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        assert len(out.collect()) == 7
        other = write_bucketed(users, unique_table_name("u8"), f"{scratch_dir}/u8", "name", 8)
        with pytest.raises(ValueError, match="bucket layouts differ"):
            bucketed_join(spark, lg, other, "name")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", prev)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_join_jobs_match_their_sql(spark, scale):
    d = tables_dir(scale)
    assert_same_rows(joins.replicated_join_job(spark, d), joins.LAST_USER_PER_ACTIVITY_SQL, scale)
    assert_same_rows(joins.broadcast_join_users_activity(spark, d), joins.USER_ACTIVITY_PAIRS_SQL, scale)
    assert_same_rows(joins.reduced_join_users_activity(spark, d), joins.USER_ACTIVITY_PAIRS_SQL, scale)
    assert_same_rows(joins.repartition_join_job(spark, d), joins.USER_ACTIVITY_LINE_PAIRS_SQL, scale)
    assert_same_rows(joins.sorted_repartition_join_job(spark, d), joins.USER_ACTIVITY_LINE_PAIRS_SQL, scale)
    assert_same_rows(joins.composite_join_job(spark, d), joins.KEY_VALUE_PAIRS_SQL, scale)


def test_repartition_and_sorted_joins_agree(spark):
    d = tables_dir("odd")
    assert rows_of(joins.repartition_join_job(spark, d)) == rows_of(joins.sorted_repartition_join_job(spark, d))


def test_replicated_join_output_is_tab_separated_text(spark, scratch_dir):
    out = f"{scratch_dir}/joined"
    result = joins.replicated_join_job(spark, tables_dir("sf0.001"), out_dir=out)
    lines = spark.read.text(out)
    assert lines.count() == result.count()
    assert all(len(r.value.split("\t")) == 5 for r in lines.collect())
    with pytest.raises(Exception):
        joins.replicated_join_job(spark, tables_dir("sf0.001"), out_dir=out)


def test_hot_name_partition_is_split_across_tasks(spark):
    """The service account's activity is a skewed shuffle partition; adaptive execution splits it."""
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4KB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4KB",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    previous = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        from logmill.plans.joins import _user_log_lines

        users, logs, _, _ = _user_log_lines(spark, tables_dir("sf0.01"))
        # A skewed partition is split by groups of map outputs; the small sample table is
        # one file, so spread it over several map tasks as a large input would be.
        logs = logs.repartition(16)
        for join in (repartition_join, sort_merge_join):
            out = join(logs, users, "name")
            out.collect()
            final = out._jdf.queryExecution().executedPlan().toString()
            assert "skew=true" in final, final
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_salted_join_equals_the_plain_join(spark):
    from logmill.plans.joins import _user_log_lines

    users, logs, _, _ = _user_log_lines(spark, tables_dir("odd"))
    hot = {r.name for r in hot_keys(logs, "name", 0.05).collect()}
    assert "sync_agent" in hot and len(hot) <= 20
    salted = salted_join(logs, users, "name", salt_buckets=8, hot_fraction=0.05)
    assert rows_of(salted.select("name", "user_line", "log_line")) == rows_of(
        logs.join(users, "name").select("name", "user_line", "log_line")
    )
    small = logs_df(spark).select("name", "event")
    people = users_df(spark).select("name", "age")
    assert len(salted_join(small, people, "name", 4, 0.2).collect()) == 7


def test_salted_repartition_job_matches_sql(spark):
    d = tables_dir("odd")
    assert_same_rows(joins.repartition_join_job(spark, d, salt_buckets=8), joins.USER_ACTIVITY_LINE_PAIRS_SQL, "odd")


def test_lookup_join_without_broadcast_gives_the_same_rows(spark):
    users = users_df(spark)
    logs = logs_df(spark).select("name", "event", "ip_address")
    small = lookup_join(logs, users, "name", order_by=["file", "line_no"], drop=["file", "line_no"])
    shuffled = lookup_join(
        logs, users, "name", order_by=["file", "line_no"], broadcast_limit_bytes=1, drop=["file", "line_no"]
    )
    assert rows_of(small) == rows_of(shuffled)
