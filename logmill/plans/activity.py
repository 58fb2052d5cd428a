"""Jobs that relate activity to users and to time: join sizes, unmatched names and sessions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logmill.functions.text import JVM_NON_WS, TOKEN, leading_tokens, token
from logmill.plans.common import output_dirs
from logmill.plans.records import VALID_ACTIVITY_CTE, VALID_USERS_CTE
from logmill.plans.tables import activity_lines, user_lines
from logmill.session import path_exists
from logmill.sources.records import parse_activity_lines, parse_user_lines

UTC_TIME = "[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z"
#: Seconds without an event that a session may hold.
SESSION_GAP = 30 * 60

# Rows of each name on both sides of a join, and the rows that an inner join makes of them.
JOIN_SIZES_SQL = f"""WITH {VALID_USERS_CTE}, {VALID_ACTIVITY_CTE},
u AS (SELECT name, count(*) AS user_rows FROM valid_users GROUP BY name),
a AS (SELECT name, count(*) AS activity_rows FROM valid_activity GROUP BY name)
SELECT name, user_rows, activity_rows, user_rows * activity_rows AS output_rows FROM u JOIN a USING (name)"""

# Sessions of each name, straight from the gaps between its records.
ACTIVITY_SESSIONS_SQL = f"""WITH lines AS (
  SELECT DISTINCT file, line_no, regexp_extract_all(line, '{TOKEN}') AS t FROM activity_lines
), timed AS (
  SELECT t[1] AS name, list_filter(t[4:], lambda x: regexp_full_match(x, '{UTC_TIME}')
    AND try_strptime(x, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL)[1] AS moment
  FROM lines WHERE len(t) >= 3
), placed AS (SELECT name, strptime(moment, '%Y-%m-%dT%H:%M:%SZ') AS moment FROM timed WHERE moment IS NOT NULL
), marked AS (
  SELECT name, moment, coalesce(moment - lag(moment) OVER (PARTITION BY name ORDER BY moment) > INTERVAL 30 MINUTE, true)::INT AS new
  FROM placed
), numbered AS (
  SELECT name, moment, sum(new) OVER (PARTITION BY name ORDER BY moment ROWS UNBOUNDED PRECEDING) AS session FROM marked
)
SELECT name, epoch(min(moment))::BIGINT AS session_start, epoch(max(moment))::BIGINT AS session_end, count(*) AS n_records
FROM numbered GROUP BY name, session"""


MOMENT = f"""list_filter(list_transform(list_filter(t[4:], lambda x: regexp_full_match(x, '{UTC_TIME}')),
    lambda x: try_strptime(x, '%Y-%m-%dT%H:%M:%SZ')), lambda x: x IS NOT NULL)[1]"""

# Each distinct valid line with its landing day and event time.
LOADED_ACTIVITY_SQL = f"""SELECT
  TRY_CAST(nullif(regexp_extract(file, '(?:^|/)dt=([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})/', 1), '') AS DATE) AS landing_day,
  file, line_no, t[1] AS name, t[2] AS event, t[3] AS ip_address, {MOMENT} AS event_time
FROM (SELECT DISTINCT file, line_no, regexp_extract_all(line, '{TOKEN}') AS t FROM activity_lines) WHERE len(t) >= 3"""

# Records of each UTC hour and event, repeated rows included.
HOURLY_EVENTS_SQL = f"""SELECT date_trunc('hour', moment) AS hour, event, count(*) AS n_records FROM (
  SELECT t[2] AS event, {MOMENT} AS moment
  FROM (SELECT regexp_extract_all(line, '{TOKEN}') AS t FROM activity_lines) WHERE len(t) >= 3
) WHERE moment IS NOT NULL GROUP BY ALL"""


def event_time(line: Column | str) -> Column:
    """The first token after the third that is a real UTC time such as ``2024-05-01T10:00:00Z``, else null."""
    tail = token(leading_tokens(line, 3), 3)
    whole_tokens = F.regexp_extract_all(tail, F.lit(f"(?<!{JVM_NON_WS})({UTC_TIME})(?!{JVM_NON_WS})"), F.lit(1))
    return F.get(F.filter(F.transform(whole_tokens, lambda t: t.try_cast("timestamp")), lambda t: t.isNotNull()), F.lit(0))


def fold_case(text: Column) -> Column:
    """``text`` with every character folded by itself, so equal results mean equal but for case.

    Characters whose other case is several characters stay as they are, and so does the dotless i.
    """

    def one(c: Column) -> Column:
        upper = F.when((F.length(F.upper(c)) == 1) & (c != "\u0131"), F.upper(c)).otherwise(c)
        return F.when(F.length(F.lower(upper)) == 1, F.lower(upper)).otherwise(upper)

    every = F.array_join(F.transform(F.split(text, ""), one), "")
    return F.when(text.rlike(r"\A\p{ASCII}*\z"), F.lower(text)).otherwise(every)


def _counts(records: DataFrame, name: str) -> DataFrame:
    return records.groupBy("name").agg(F.count(F.lit(1)).alias(name))


def join_skew_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per name on both sides: its user rows, activity rows, and the rows that an inner join makes of them.

    Each side is counted before the join, so a name with a third of all rows joins as one row.
    """
    users = _counts(parse_user_lines(user_lines(spark, tables_dir), keep=["name"])[0], "user_rows")
    logs = _counts(parse_activity_lines(activity_lines(spark, tables_dir), keep=["name"])[0], "activity_rows")
    return users.join(logs, "name").select(
        "name", "user_rows", "activity_rows", (F.col("user_rows") * F.col("activity_rows")).alias("output_rows")
    )


def unmatched_activity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity names without a user record, the records an inner join loses, and users equal but for case."""
    users = parse_user_lines(user_lines(spark, tables_dir), keep=["name"])[0].distinct()
    logs = _counts(parse_activity_lines(activity_lines(spark, tables_dir), keep=["name"])[0], "n_records")
    similar = users.groupBy(fold_case(F.col("name")).alias("folded")).agg(F.sort_array(F.collect_set("name")).alias("similar_users"))
    lost = logs.join(users, "name", "left_anti").withColumn("folded", fold_case(F.col("name")))
    return lost.join(similar, "folded", "left").select(
        "name", "n_records", F.coalesce("similar_users", F.array().cast("array<string>")).alias("similar_users")
    )


def activity_sessions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions of each name: ``name, session_start, session_end, n_records``.

    A session ends where more than 30 minutes pass without an event.  Records of the same half
    hour always share a session, so one shuffle by name and half hour serves to drop repeated lines and to
    sum up each half hour.  A name with a third of all records is spread by time there, and then sorted as one row
    for each half hour.
    """
    lines = activity_lines(spark, tables_dir).select("file", "line_no", "line")
    records = parse_activity_lines(lines, keep=["file", "line_no", "name", "line"])[0]
    # Event times are whole seconds, which take less room in a shuffle than timestamps.
    timed = records.select("file", "line_no", "name", F.unix_seconds(event_time("line")).alias("at")).filter("at is not null")
    timed = timed.withColumn("slot", F.floor(F.col("at") / SESSION_GAP))
    slots = timed.repartition("name", "slot").distinct().groupBy("name", "slot").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("n")
    )
    in_order = Window.partitionBy("name").orderBy("first")
    gap = F.col("first") - F.lag("last").over(in_order)
    numbered = slots.withColumn("new", F.coalesce(gap > SESSION_GAP, F.lit(True)).cast("int"))
    numbered = numbered.withColumn("session", F.sum("new").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("name", "session").agg(
        F.timestamp_seconds(F.min("first")).alias("session_start"),
        F.timestamp_seconds(F.max("last")).alias("session_end"),
        F.sum("n").alias("n_records"),
    ).drop("session")


ACTIVITY_TABLE_SCHEMA = (
    "file STRING, line_no BIGINT, name STRING, event STRING, ip_address STRING, event_time TIMESTAMP, landing_day DATE"
)
ACTIVITY_TABLE_COLUMNS = ["landing_day", "file", "line_no", "name", "event", "ip_address", "event_time"]


def landing_day(file: Column | str) -> Column:
    """The date in the folder ``dt=YYYY-MM-DD`` of a path; null without one, or if there is no such date."""
    return F.regexp_extract(file, r"(?:^|/)dt=([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1).try_cast("date")


def load_activity(lines: DataFrame, table_dir: str, quarantine_dir: str) -> DataFrame:
    """Add the records of ``lines(file, line_no, line)`` to the activity table in ``table_dir``; return the table.

    The table is Parquet, partitioned by landing day.  A line that it holds already, by ``file`` and
    ``line_no``, adds nothing.  So a load can be repeated, also after one that stopped halfway.  Only the
    days of the arriving files are read, and only their new lines are written.  Invalid lines go to the quarantine,
    partitioned and kept free of repeats in the same way.  Two loads must not run at the same time.
    """
    spark = lines.sparkSession
    key = ["file", "line_no"]
    valid, bad = parse_activity_lines(lines.select(*key, "line"), keep=[*key, "name", "event", "ip_address", "line"])
    valid = valid.withColumn("event_time", event_time("line")).drop("line")
    schemas = {table_dir: ACTIVITY_TABLE_SCHEMA, quarantine_dir: "file STRING, line_no BIGINT, line STRING, reason STRING, landing_day DATE"}
    for (path, schema), rows in zip(schemas.items(), (valid, bad), strict=True):
        rows = rows.withColumn("landing_day", landing_day("file")).dropDuplicates(key)
        if path_exists(spark, path):
            # One value for each day that files landed on: a short list, which prunes the table's folders.
            days = [r[0] for r in lines.select(landing_day("file")).distinct().collect()]
            same_days = F.col("landing_day").isin([d for d in days if d]) | (F.col("landing_day").isNull() if None in days else F.lit(False))
            known = spark.read.schema(schema).parquet(path).filter(same_days).select(*key)
            rows = rows.join(known, key, "left_anti")
        rows.hint("rebalance", "landing_day").write.mode("append").partitionBy("landing_day").parquet(path)
    return spark.read.schema(ACTIVITY_TABLE_SCHEMA).parquet(table_dir).select(*ACTIVITY_TABLE_COLUMNS)


def activity_table_load_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, quarantine_dir: str | None = None
) -> DataFrame:
    """Load all landed activity lines into the typed table in ``out_dir``, where repeated lines add nothing."""
    out, quarantine = output_dirs(spark, "activity_table_load_job", out_dir, quarantine_dir)
    return load_activity(activity_lines(spark, tables_dir), out, quarantine)
