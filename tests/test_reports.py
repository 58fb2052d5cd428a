"""Activity reports against their SQL."""

from __future__ import annotations

import pytest
from conftest import rows_of, sql_rows, tables_dir

from logmill.plans import reports


def _rounded(rows):
    return {tuple(round(v, 12) if isinstance(v, float) else v for v in r): c for r, c in rows.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reports_match_their_sql(spark, scale):
    d = tables_dir(scale)
    assert _rounded(rows_of(reports.busiest_activity_names(spark, d))) == _rounded(
        sql_rows(reports.BUSIEST_ACTIVITY_NAMES_SQL, scale)
    )
    assert rows_of(reports.activity_by_landing_day(spark, d)) == sql_rows(reports.ACTIVITY_BY_LANDING_DAY_SQL, scale)
    assert rows_of(reports.user_profile_changes(spark, d)) == sql_rows(reports.USER_PROFILE_CHANGES_SQL, scale)
    late = reports.late_activity_lines(spark, d)
    assert rows_of(late) == sql_rows(reports.LATE_ACTIVITY_LINES_SQL, scale)
    assert all(1 <= r.lag_days <= 10 for r in late.collect())


def test_the_service_account_is_the_busiest_name(spark):
    top = reports.busiest_activity_names(spark, tables_dir("sf0.01"), k=1).first()
    assert top.name == "sync_agent" and 0.05 < top.share < 0.2


def test_the_service_account_changes_profile(spark):
    changes = {r.name: r for r in reports.user_profile_changes(spark, tables_dir("sf0.01")).collect()}
    assert "sync_agent" in changes and changes["sync_agent"].user_lines >= 2
