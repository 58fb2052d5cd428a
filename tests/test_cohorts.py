"""Retention and active users against their SQL."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows, tables_dir

from logmill.plans import cohorts


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_reports_match_their_sql(spark, scale):
    d = tables_dir(scale)
    assert_same_rows(cohorts.weekly_retention_job(spark, d), cohorts.WEEKLY_RETENTION_SQL, scale)
    assert_same_rows(cohorts.active_users_by_state_job(spark, d), cohorts.ACTIVE_USERS_SQL, scale)


def test_stretches_of_active_days(spark, tmp_path):
    users = ["ann 1 ca", "bob 2 CA", "cat 3 NY"]
    moments = [("ann", "2026-10-01"), ("ann", "2026-10-03"), ("bob", "2026-10-03"), ("cat", "2026-11-20"), ("eve", "2026-12-30")]
    logs = [f"{name} view - {day}T23:59:59Z" for name, day in moments]
    for table, lines in (("user_lines", users), ("activity_lines", logs)):
        rows = [("f", i, line) for i, line in enumerate(lines)]
        spark.createDataFrame(rows, "file string, line_no long, line string").write.parquet(f"{tmp_path}/{table}.parquet")
    found = {(str(r.day), r.state): tuple(r)[2:] for r in cohorts.active_users_by_state_job(spark, str(tmp_path)).collect()}
    assert found["2026-10-01", "CA"] == (1, 1, 1)
    assert found["2026-10-02", "CA"] == (0, 1, 1)
    assert found["2026-10-03", "CA"] == (2, 2, 2)
    assert found["2026-10-10", "CA"] == (0, 0, 2)
    # The last day counted is that of the last record of a known user.
    assert len(found) == 33 and max(found) == ("2026-11-20", "NY") and ("2026-11-02", "CA") not in found
