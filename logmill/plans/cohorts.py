"""How many users are active, and how many come back: reports on the event times of the activity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logmill.functions.text import TOKEN
from logmill.operators.joins import last_per_key
from logmill.plans.activity import MOMENT, event_time
from logmill.plans.common import output_dirs, write_quarantine
from logmill.plans.records import VALID_USERS_CTE
from logmill.plans.tables import activity_lines, user_lines
from logmill.sources.records import parse_activity_lines, parse_user_lines

PERIODS = ("daily", "weekly", "monthly")

_TIMED_CTE = f"""timed AS (
  SELECT name, moment FROM (
    SELECT t[1] AS name, {MOMENT} AS moment
    FROM (SELECT regexp_extract_all(line, '{TOKEN}') AS t FROM activity_lines) WHERE len(t) >= 3
  ) WHERE moment IS NOT NULL
)"""

# Names of each first week that are active again in later weeks, and their share.
WEEKLY_RETENTION_SQL = f"""WITH {_TIMED_CTE},
weeks AS (SELECT DISTINCT name, date_trunc('week', moment)::DATE AS week FROM timed),
placed AS (SELECT name, week, min(week) OVER (PARTITION BY name) AS first_week FROM weeks),
counts AS (SELECT first_week, ((week - first_week) // 7)::INTEGER AS weeks_later, count(*) AS n_names FROM placed GROUP BY ALL)
SELECT first_week, weeks_later, n_names, n_names / max(n_names) FILTER (WHERE weeks_later = 0) OVER (PARTITION BY first_week) AS share
FROM counts"""

# Distinct active names of each state in the 1, 7 and 30 days that end with each day.
ACTIVE_USERS_SQL = f"""WITH {VALID_USERS_CTE}, {_TIMED_CTE},
last_user AS (SELECT name, upper(arg_max(state, (file, line_no))) AS state FROM valid_users GROUP BY name),
active AS (SELECT DISTINCT name, state, moment::DATE AS seen FROM timed JOIN last_user USING (name)),
days AS (SELECT unnest(generate_series(min(seen), max(seen), INTERVAL 1 DAY))::DATE AS day FROM active)
SELECT day, state, count(DISTINCT name) FILTER (WHERE seen = day) AS daily_users,
       count(DISTINCT name) FILTER (WHERE seen > day - 7) AS weekly_users, count(DISTINCT name) AS monthly_users
FROM days JOIN active ON seen <= day AND seen > day - 30 GROUP BY day, state"""


def _periods_of_names(records: DataFrame, period: Column) -> DataFrame:
    """``name, periods``: the distinct periods with a record of each name, in order.

    Tasks collect the distinct periods first, so a name with a third of all records is a few short lists in the
    shuffle, no longer than the history has periods.
    """
    timed = records.select("name", event_time("line").alias("at")).filter("at is not null")
    return timed.groupBy("name").agg(F.array_sort(F.collect_set(period)).alias("periods"))


def _utc_day(moment: str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(moment) / 86400).cast("int"))


def weekly_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the names first seen in a week, how many are active in each later one: ``first_week, weeks_later, n_names, share``.

    Weeks begin on Monday, 00:00 UTC.  Late records count in the week of their event time.
    """
    records = parse_activity_lines(activity_lines(spark, tables_dir), keep=["name", "line"])[0]
    weeks = _periods_of_names(records, F.trunc(_utc_day("at"), "week"))
    first = F.get("periods", F.lit(0)).alias("first_week")
    later = weeks.select(first, F.explode("periods").alias("week"))
    counts = later.groupBy("first_week", F.floor(F.datediff("week", "first_week") / 7).cast("int").alias("weeks_later")).agg(
        F.count(F.lit(1)).alias("n_names")
    )
    all_names = F.max(F.when(F.col("weeks_later") == 0, F.col("n_names"))).over(Window.partitionBy("first_week"))
    return counts.withColumn("share", F.col("n_names") / all_names)


def active_users_by_state_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, quarantine_dir: str | None = None
) -> DataFrame:
    """Users of each state active on each day, and in the 7 and the 30 days that end with it.

    A user's state is that of the last line of its name, in upper case.  Days without an active user in 30 days are left
    out.  A name adds one where a stretch of days that counts it begins and takes one off where it ends.  So each
    record day is looked at once, not once for each of the 30 days it counts for.
    """
    _, quarantine = output_dirs(spark, "active_users_by_state_job", out_dir, quarantine_dir)
    users, bad_users = parse_user_lines(user_lines(spark, tables_dir), keep=["file", "line_no", "name", "state"])
    records, bad_records = parse_activity_lines(activity_lines(spark, tables_dir), keep=["name", "line"])
    write_quarantine(bad_users, f"{quarantine}/users")
    write_quarantine(bad_records, f"{quarantine}/activity")

    days = _periods_of_names(records, _utc_day("at"))
    states = last_per_key(users, "name", ["file", "line_no"]).select("name", F.upper("state").alias("state"))
    active = days.join(states, "name").select("state", "periods", F.posexplode("periods").alias("i", "day"))
    active = active.select("state", "day", F.get("periods", F.col("i") + 1).alias("next"))

    def stretch(length: int, name: str) -> list[Column]:
        end = F.least(F.date_add("day", length), F.col("next"))
        return [F.struct(F.col("day"), *_changes(name, 1)), F.struct(end.alias("day"), *_changes(name, -1))]

    changes = active.select("state", F.inline(F.array(*stretch(1, "daily"), *stretch(7, "weekly"), *stretch(30, "monthly"))))
    # From here on there is one row for each state and day.
    by_day = changes.groupBy("state", "day").agg(*[F.sum(c).alias(c) for c in PERIODS], F.max("last_day").alias("last_day"))
    in_order = Window.partitionBy("state").orderBy("day")
    running = [F.sum(c).over(in_order).alias(f"{c}_users") for c in PERIODS]
    last_day = F.max("last_day").over(Window.partitionBy()).alias("last_day")
    levels = by_day.select("state", "day", *running, last_day, F.lead("day").over(in_order).alias("next"))
    until = F.least(F.date_sub("next", 1), "last_day")
    levels = levels.filter((F.col("monthly_users") > 0) & (F.col("day") <= F.col("last_day")))
    return levels.withColumn("day", F.explode(F.sequence("day", until))).select("day", "state", *[f"{c}_users" for c in PERIODS])


def _changes(name: str, change: int) -> list[Column]:
    """The columns of a change by one in the count ``name``; a beginning also marks a day with records."""
    counts = [F.lit(change if c == name else 0).cast("long").alias(c) for c in PERIODS]
    return [*counts, (F.col("day") if change > 0 else F.lit(None).cast("date")).alias("last_day")]
