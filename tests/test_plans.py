"""Core queries run entirely inside the JVM: no Python evaluation in their physical plans."""

from __future__ import annotations

import pytest
from conftest import tables_dir

from logmill.plans import bloom, cohorts, exports, joins, records, reports, sampling, sorting

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "PythonUDF", "FlatMapGroupsInPandas")

JVM_QUERIES = [
    records.split_activity_key_value,
    records.users_in_state,
    records.tagged_union_users_activity,
    records.users_with_activity,
    joins.broadcast_join_users_activity,
    joins.reduced_join_users_activity,
    bloom.bloom_probe_activity,
    bloom.bloom_join_superset,
    sorting.names_by_last_name,
    sorting.user_events_in_order,
    sorting.secondary_sort_activity_by_user,
    sorting.secondary_sort_person_names,
    sampling.activity_line_offsets,
    sampling.sample_per_file,
    sampling.sample_total,
    exports.page_export_dump_job,
    exports.latest_page_cells,
    exports.page_changes_job,
    cohorts.weekly_retention_job,
    cohorts.active_users_by_state_job,
    reports.busiest_activity_names,
    reports.activity_by_landing_day,
    reports.user_profile_changes,
    reports.late_activity_lines,
]


@pytest.mark.parametrize("query", JVM_QUERIES, ids=lambda q: q.__name__)
def test_query_plans_have_no_python(spark, query):
    plan = query(spark, tables_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert not [node for node in PYTHON_NODES if node in plan]
    assert "CartesianProduct" not in plan


def test_parsing_filter_reaches_the_scan(spark):
    plan = records.users_in_state(spark, tables_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<line:string>" in plan
