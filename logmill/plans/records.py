"""Jobs that load, select, stack and write the parsed user and activity records.

Each job takes the folder holding the landed tables and returns a DataFrame.
Jobs that write files do so before returning; the DataFrame they return reads
the written output back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmill.functions.text import TOKEN
from logmill.operators.joins import distinct_keys, semi_join
from logmill.operators.union import tagged_union
from logmill.plans.common import output_dirs, read_tsv, write_quarantine
from logmill.plans.tables import activity_lines, user_lines
from logmill.sources.records import filter_equals_ignore_case, parse_activity_lines, parse_user_lines
from logmill.sources.text import read_key_value, write_delimited

# ---------------------------------------------------------------------------
# SQL (DuckDB dialect) for the valid records, over tables registered under
# their own names.  Used by the tests as an independent statement of results.
# ---------------------------------------------------------------------------

VALID_USERS_CTE = f"""valid_users AS (
  SELECT file, line_no, line, t[1] AS name, CAST(t[2] AS INTEGER) AS age, t[3] AS state
  FROM (SELECT file, line_no, line, regexp_extract_all(line, '{TOKEN}') AS t FROM user_lines)
  WHERE len(t) >= 3 AND regexp_matches(t[2], '^[+-]?[0-9]+$') AND TRY_CAST(t[2] AS INTEGER) IS NOT NULL
)"""

VALID_ACTIVITY_CTE = f"""valid_activity AS (
  SELECT file, line_no, line, t[1] AS name, t[2] AS event, t[3] AS ip_address
  FROM (SELECT file, line_no, line, regexp_extract_all(line, '{TOKEN}') AS t FROM activity_lines)
  WHERE len(t) >= 3
)"""

VALID_USER_RECORDS_SQL = f"""WITH {VALID_USERS_CTE}
SELECT file, line_no, name, age, state FROM valid_users"""

VALID_ACTIVITY_RECORDS_SQL = f"""WITH {VALID_ACTIVITY_CTE}
SELECT file, line_no, name, event, ip_address FROM valid_activity"""

ACTIVITY_KEY_VALUE_SQL = """SELECT file, line_no,
  CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, 1, strpos(line, chr(9)) - 1) ELSE line END AS key,
  CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, strpos(line, chr(9)) + 1) ELSE '' END AS value
FROM activity_lines"""

USERS_IN_CA_SQL = f"""WITH {VALID_USERS_CTE}
SELECT name, age, state FROM valid_users WHERE lower(state) = lower('CA')"""

TAGGED_USERS_AND_ACTIVITY_SQL = f"""WITH {VALID_USERS_CTE}, {VALID_ACTIVITY_CTE}
SELECT 0 AS dataset, name, age, state, NULL::VARCHAR AS event, NULL::VARCHAR AS ip_address FROM valid_users
UNION ALL
SELECT 1, name, NULL::INTEGER, NULL::VARCHAR, event, ip_address FROM valid_activity"""

USERS_WITH_ACTIVITY_SQL = f"""WITH {VALID_USERS_CTE}, {VALID_ACTIVITY_CTE}
SELECT name, age, state FROM valid_users u
WHERE EXISTS (SELECT 1 FROM valid_activity a WHERE a.name = u.name)"""

DISTINCT_LOG_NAMES_SQL = f"""WITH {VALID_ACTIVITY_CTE}
SELECT DISTINCT name FROM valid_activity"""

USER_RECORD_LINES_SQL = f"""WITH {VALID_USERS_CTE}
SELECT name || chr(9) || CAST(age AS VARCHAR) || chr(9) || state AS line FROM valid_users"""


def load_user_records(
    spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Parse the user lines into ``file, line_no, name, age, state``.

    Lines that are not ``name age state`` with a 32-bit integer age are written to the
    quarantine folder with their reason; ``strict`` fails the job if there are any.
    """
    valid, bad = parse_user_lines(user_lines(spark, tables_dir))
    _, quarantine = output_dirs(spark, "load_user_records", None, quarantine_dir)
    write_quarantine(bad, quarantine)
    if strict and not spark.read.parquet(quarantine).isEmpty():
        raise ValueError(f"invalid lines, listed in {quarantine}")
    return valid


def load_activity_records(
    spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Parse the activity lines into ``file, line_no, name, event, ip_address``, quarantining short lines."""
    valid, bad = parse_activity_lines(activity_lines(spark, tables_dir))
    _, quarantine = output_dirs(spark, "load_activity_records", None, quarantine_dir)
    write_quarantine(bad, quarantine)
    if strict and not spark.read.parquet(quarantine).isEmpty():
        raise ValueError(f"invalid lines, listed in {quarantine}")
    return valid


def split_activity_key_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity lines as key/value text: ``file, line_no, key, value`` split at the first tab."""
    return read_key_value(activity_lines(spark, tables_dir))


def users_in_state(spark: SparkSession, tables_dir: str, state: str = "CA") -> DataFrame:
    """Valid users whose state equals ``state`` ignoring letter case (no trimming)."""
    users = parse_user_lines(user_lines(spark, tables_dir), keep=["name", "age", "state"])[0]
    return filter_equals_ignore_case(users, "state", state)


def tagged_union_users_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid user records (dataset 0) stacked on valid activity records (dataset 1)."""
    users = parse_user_lines(user_lines(spark, tables_dir), keep=["name", "age", "state"])[0]
    logs = parse_activity_lines(activity_lines(spark, tables_dir), keep=["name", "event", "ip_address"])[0]
    return tagged_union({0: users, 1: logs}).select("dataset", "name", "age", "state", "event", "ip_address")


def users_with_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid user records whose name occurs in the valid activity records (semi-join)."""
    users = parse_user_lines(user_lines(spark, tables_dir), keep=["name", "age", "state"])[0]
    logs = parse_activity_lines(activity_lines(spark, tables_dir), keep=["name"])[0]
    return semi_join(users, logs, "name")


def distinct_log_names_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, quarantine_dir: str | None = None
) -> DataFrame:
    """Write each distinct activity name as one text line (replacing the output folder); return ``name``."""
    out, quarantine = output_dirs(spark, "distinct_log_names_job", out_dir, quarantine_dir)
    logs, bad = parse_activity_lines(activity_lines(spark, tables_dir), keep=["name"])
    distinct_keys(logs, "name").write.mode("overwrite").text(out)
    write_quarantine(bad, quarantine)
    return spark.read.text(out).select(F.col("value").alias("name"))


def write_user_records_delimited(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, quarantine_dir: str | None = None
) -> DataFrame:
    """Write valid users as ``name<TAB>age<TAB>state`` lines (fails if the folder exists); return ``line``."""
    out, quarantine = output_dirs(spark, "write_user_records_delimited", out_dir, quarantine_dir)
    users, bad = parse_user_lines(user_lines(spark, tables_dir), keep=["name", "age", "state"])
    write_delimited(users, out, ["name", "age", "state"], mode="errorifexists")
    write_quarantine(bad, quarantine)
    return spark.read.text(out).select(F.col("value").alias("line"))


def read_user_records_delimited(spark: SparkSession, path: str) -> DataFrame:
    """Read lines written by :func:`write_user_records_delimited` back into ``name, age, state``."""
    return read_tsv(spark, path, [("name", "string"), ("age", "int"), ("state", "string")])
