"""Reports on the landed activity: the busiest names and the shape of each landing day.

The busiest names are the keys that skew every join and sort on the name; the
landing-day report shows how much of a day's activity arrived late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmill.functions.text import TOKEN, leading_tokens, token
from logmill.plans.records import VALID_ACTIVITY_CTE, VALID_USERS_CTE
from logmill.plans.tables import activity_lines, user_lines
from logmill.sources.records import parse_activity_lines, parse_user_lines

ISO_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"
LANDING_DAY = r"dt=([0-9]{4}-[0-9]{2}-[0-9]{2})"

# The 20 names with the most valid activity records, with their share of all records.
BUSIEST_ACTIVITY_NAMES_SQL = f"""WITH {VALID_ACTIVITY_CTE},
counts AS (SELECT name, count(*) AS records FROM valid_activity GROUP BY name)
SELECT name, records, records / (SELECT sum(records) FROM counts) AS share
FROM counts ORDER BY records DESC, name LIMIT 20"""

# Per landing day: valid records, distinct names, records with an event time, and late ones.
ACTIVITY_BY_LANDING_DAY_SQL = f"""WITH timed AS (
  SELECT regexp_extract(file, '{LANDING_DAY}', 1) AS landing_day, t[1] AS name,
         CASE WHEN len(t) >= 4 AND regexp_matches(t[4], '{ISO_TIME}') THEN substr(t[4], 1, 10) END AS event_day
  FROM (SELECT file, regexp_extract_all(line, '{TOKEN}') AS t FROM activity_lines)
  WHERE len(t) >= 3
)
SELECT landing_day, count(*) AS records, count(DISTINCT name) AS names,
       count(event_day) AS timed, count(*) FILTER (WHERE event_day < landing_day) AS late
FROM timed GROUP BY landing_day"""


# Names whose first and last valid user lines, by (file, line_no), differ in age or state.
USER_PROFILE_CHANGES_SQL = f"""WITH {VALID_USERS_CTE},
ends AS (
  SELECT name, count(*) AS user_lines,
         arg_min(age, (file, line_no)) AS first_age, arg_min(state, (file, line_no)) AS first_state,
         arg_max(age, (file, line_no)) AS last_age, arg_max(state, (file, line_no)) AS last_state
  FROM valid_users GROUP BY name
)
SELECT name, user_lines, first_age, first_state, last_age, last_state FROM ends
WHERE first_age <> last_age OR first_state <> last_state"""


# Activity records whose event time is before the day their file landed, with the lag in days.
LATE_ACTIVITY_LINES_SQL = f"""WITH timed AS (
  SELECT file, line_no, t[1] AS name, t[2] AS event,
         CAST(regexp_extract(file, '{LANDING_DAY}', 1) AS DATE) AS landing_day,
         CASE WHEN len(t) >= 4 AND regexp_matches(t[4], '{ISO_TIME}') THEN t[4] END AS event_time
  FROM (SELECT file, line_no, regexp_extract_all(line, '{TOKEN}') AS t FROM activity_lines)
  WHERE len(t) >= 3
)
SELECT file, line_no, name, event, event_time, landing_day,
       date_diff('day', CAST(substr(event_time, 1, 10) AS DATE), landing_day)::INTEGER AS lag_days
FROM timed WHERE CAST(substr(event_time, 1, 10) AS DATE) < landing_day"""


def busiest_activity_names(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` names with the most valid activity records (ties by name), with their share.

    Counting is a partial aggregation, so each task sends one row per name; only the
    per-name counts reach the final top-``k``.
    """
    logs = parse_activity_lines(activity_lines(spark, tables_dir), keep=["name"])[0]
    counts = logs.groupBy("name").agg(F.count(F.lit(1)).alias("records"))
    total = logs.count()
    top = counts.orderBy(F.col("records").desc(), F.col("name")).limit(k)
    return top.select("name", "records", (F.col("records") / F.lit(max(total, 1))).alias("share"))


def activity_by_landing_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing day (from the file path): valid records, distinct names, timed and late records.

    A record is timed when its fourth token is an ISO UTC time, and late when that time's
    date is before the day its file landed.
    """
    lines = activity_lines(spark, tables_dir)
    valid = parse_activity_lines(lines, keep=["file", "line", "name"])[0]
    fourth = token(leading_tokens("line", 4), 3)
    day = F.regexp_extract("file", LANDING_DAY, 1)
    event_day = F.when(fourth.rlike(ISO_TIME), F.substring(fourth, 1, 10))
    rows = valid.select(day.alias("landing_day"), "name", event_day.alias("event_day"))
    # Count per (day, name) first, then per day: distinct names come out of the grouping
    # itself, with no row expansion, and both steps combine within tasks before shuffling.
    per_name = rows.groupBy("landing_day", "name").agg(
        F.count(F.lit(1)).alias("records"),
        F.count("event_day").alias("timed"),
        F.count(F.when(F.col("event_day") < F.col("landing_day"), 1)).alias("late"),
    )
    return per_name.groupBy("landing_day").agg(
        F.sum("records").alias("records"),
        F.count(F.lit(1)).alias("names"),
        F.sum("timed").alias("timed"),
        F.sum("late").alias("late"),
    )


def user_profile_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names whose first and last valid user lines (by file, then line number) differ.

    These are the names where the replicated join's "last line wins" rule matters.  One
    aggregation keeps the first and last profile per name, combined within each task
    before the shuffle.
    """
    users = parse_user_lines(user_lines(spark, tables_dir), keep=["file", "line_no", "name", "age", "state"])[0]
    position = F.struct("file", "line_no")
    profile = F.struct("age", "state")
    ends = users.groupBy("name").agg(
        F.count(F.lit(1)).alias("user_lines"),
        F.min_by(profile, position).alias("first"),
        F.max_by(profile, position).alias("last"),
    )
    return ends.filter(
        (F.col("first.age") != F.col("last.age")) | (F.col("first.state") != F.col("last.state"))
    ).select(
        "name",
        "user_lines",
        F.col("first.age").alias("first_age"),
        F.col("first.state").alias("first_state"),
        F.col("last.age").alias("last_age"),
        F.col("last.state").alias("last_state"),
    )


def late_activity_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid activity records whose event time is before the day their file landed.

    Columns: ``file, line_no, name, event, event_time`` (the ISO token as written),
    ``landing_day`` (from the file path) and ``lag_days``.  A plain filter on the parsed
    lines: no shuffle.  Records with an impossible date, or in a file without a landing day, are
    not late.
    """
    lines = activity_lines(spark, tables_dir)
    valid = parse_activity_lines(lines, keep=["file", "line_no", "line", "name", "event"])[0]
    fourth = token(leading_tokens("line", 4), 3)
    landing = F.regexp_extract("file", LANDING_DAY, 1).try_cast("date")
    event_time = F.when(fourth.rlike(ISO_TIME), fourth)
    rows = valid.select(
        "file", "line_no", "name", "event", event_time.alias("event_time"), landing.alias("landing_day")
    )
    event_day = F.substring("event_time", 1, 10).try_cast("date")
    return rows.filter(event_day < F.col("landing_day")).select(
        "file",
        "line_no",
        "name",
        "event",
        "event_time",
        "landing_day",
        F.datediff(F.col("landing_day"), event_day).cast("int").alias("lag_days"),
    )
