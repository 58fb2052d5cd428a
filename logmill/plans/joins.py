"""Jobs that join users to their activity, one per join strategy.

Users and activity records come from the landed line tables; lines that do
not parse are quarantined.  Names are compared exactly (case-sensitive,
untrimmed).  The hot service account writes about a tenth of all activity;
every strategy here either streams it or lets adaptive execution split it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmill.functions.text import first_tab_split
from logmill.operators.balanced import JOIN_IN_PLACE, balanced_join, bucket_of, write_balanced
from logmill.operators.joins import (
    broadcast_join,
    bucketed_join,
    lookup_join,
    repartition_join,
    salted_join,
    semi_join_reduced,
    sort_merge_join,
    unique_table_name,
    write_bucketed,
)
from logmill.plans.common import output_dirs, read_tsv, store_result, write_quarantine
from logmill.plans.records import VALID_ACTIVITY_CTE, VALID_USERS_CTE
from logmill.plans.tables import activity_lines, user_lines
from logmill.session import require_new, run_dir, session_conf
from logmill.sources.records import parse_activity_lines, parse_user_lines
from logmill.sources.text import write_delimited

JOINED_COLUMNS = ["name", "age", "state", "event", "ip_address"]

# Each valid activity record joined to the last valid user record of its name.
LAST_USER_PER_ACTIVITY_SQL = f"""WITH {VALID_USERS_CTE}, {VALID_ACTIVITY_CTE},
last_user AS (
  SELECT name, age, state FROM valid_users
  QUALIFY row_number() OVER (PARTITION BY name ORDER BY file DESC, line_no DESC) = 1
)
SELECT a.name, u.age, u.state, a.event, a.ip_address
FROM valid_activity a JOIN last_user u ON a.name = u.name"""

# Every pair of a valid user record and a valid activity record of the same name.
USER_ACTIVITY_PAIRS_SQL = f"""WITH {VALID_USERS_CTE}, {VALID_ACTIVITY_CTE}
SELECT a.name, u.age, u.state, a.event, a.ip_address
FROM valid_activity a JOIN valid_users u ON a.name = u.name"""

# The same pairs with both lines verbatim.
USER_ACTIVITY_LINE_PAIRS_SQL = f"""WITH {VALID_USERS_CTE}, {VALID_ACTIVITY_CTE}
SELECT a.name, u.line AS user_line, a.line AS log_line
FROM valid_activity a JOIN valid_users u ON a.name = u.name"""

# Key/value lines of both tables paired on the text before the first tab.
KEY_VALUE_PAIRS_SQL = """WITH kv_users AS (
  SELECT CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, 1, strpos(line, chr(9)) - 1) ELSE line END AS key,
         CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, strpos(line, chr(9)) + 1) ELSE '' END AS value
  FROM user_lines
), kv_logs AS (
  SELECT CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, 1, strpos(line, chr(9)) - 1) ELSE line END AS key,
         CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, strpos(line, chr(9)) + 1) ELSE '' END AS value
  FROM activity_lines
)
SELECT u.key, u.value AS user_value, l.value AS log_value
FROM kv_users u JOIN kv_logs l ON u.key = l.key
WHERE u.key <> ''"""


def _users_and_logs(spark: SparkSession, tables_dir: str, user_cols: list[str], log_cols: list[str]):
    users, bad_users = parse_user_lines(user_lines(spark, tables_dir), keep=user_cols)
    logs, bad_logs = parse_activity_lines(activity_lines(spark, tables_dir), keep=log_cols)
    return users, logs, bad_users, bad_logs


def _quarantine_both(bad_users: DataFrame, bad_logs: DataFrame, quarantine: str) -> None:
    write_quarantine(bad_users, f"{quarantine}/users")
    write_quarantine(bad_logs, f"{quarantine}/activity")


def replicated_join_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, quarantine_dir: str | None = None
) -> DataFrame:
    """Attach each activity record to the last user record of its name; write tab-separated text.

    The last user record is the one with the greatest ``(file, line_no)``.  The de-duplicated
    user side is broadcast when it measures small, so the activity is never shuffled.
    The output folder must not exist.  Returns the written lines read back as
    ``name, age, state, event, ip_address``.
    """
    out, quarantine = output_dirs(spark, "replicated_join_job", out_dir, quarantine_dir)
    users, logs, bad_users, bad_logs = _users_and_logs(
        spark, tables_dir, ["file", "line_no", "name", "age", "state"], ["name", "event", "ip_address"]
    )
    joined = lookup_join(logs, users, "name", order_by=["file", "line_no"], drop=["file", "line_no"])
    write_delimited(joined.select(*JOINED_COLUMNS), out, JOINED_COLUMNS, mode="errorifexists")
    _quarantine_both(bad_users, bad_logs, quarantine)
    return read_tsv(
        spark,
        out,
        [("name", "string"), ("age", "int"), ("state", "string"), ("event", "string"), ("ip_address", "string")],
    )


def broadcast_join_users_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Many-to-many join of valid users to valid activity, copying the measured-small user side."""
    users, logs, _, _ = _users_and_logs(spark, tables_dir, ["name", "age", "state"], ["name", "event", "ip_address"])
    return broadcast_join(logs, users, "name").select(*JOINED_COLUMNS)


def reduced_join_users_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join users to activity after reducing users to the names the activity uses."""
    users, logs, _, _ = _users_and_logs(spark, tables_dir, ["name", "age", "state"], ["name", "event", "ip_address"])
    return semi_join_reduced(users, logs, "name").select(*JOINED_COLUMNS)


def _line_pairs(joined: DataFrame) -> DataFrame:
    return joined.select("name", "user_line", "log_line")


def _user_log_lines(spark: SparkSession, tables_dir: str):
    users, logs, bad_users, bad_logs = _users_and_logs(
        spark, tables_dir, ["name", "line"], ["name", "line"]
    )
    users = users.withColumnRenamed("line", "user_line")
    logs = logs.withColumnRenamed("line", "log_line")
    return users, logs, bad_users, bad_logs


def _write_pairs(pairs: DataFrame, out: str, mode: str) -> None:
    pairs.select(F.concat(F.col("user_line"), F.lit("\t"), F.col("log_line")).alias("value")).write.mode(
        mode
    ).text(out)


def repartition_join_job(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    quarantine_dir: str | None = None,
    salt_buckets: int | None = None,
) -> DataFrame:
    """Pair every valid user line with every valid activity line of the same name.

    Both inputs are shuffled on the name and joined with a per-task hash table of
    user lines.  Each pair is written as ``user line<TAB>log line``; the output folder
    must not exist.  The pairs are also kept as a Parquet table beside it
    (``<out>_table``), which is what the returned ``name, user_line, log_line`` reads.
    With ``salt_buckets`` the names holding at least 1% of the activity are spread over
    that many tasks explicitly (:func:`logmill.operators.joins.salted_join`) instead of
    relying on adaptive execution to split them.
    """
    out, quarantine = output_dirs(spark, "repartition_join_job", out_dir, quarantine_dir)
    require_new(spark, out, f"{out.rstrip('/')}_table")
    users, logs, bad_users, bad_logs = _user_log_lines(spark, tables_dir)
    if salt_buckets:
        joined = salted_join(logs, users, "name", salt_buckets)
    else:
        joined = repartition_join(logs, users, "name")
    pairs = store_result(_line_pairs(joined), f"{out.rstrip('/')}_table")
    _write_pairs(pairs, out, "errorifexists")
    _quarantine_both(bad_users, bad_logs, quarantine)
    return pairs


def sorted_repartition_join_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, quarantine_dir: str | None = None
) -> DataFrame:
    """The repartition join's pairs from a sort-merge join that streams the activity lines.

    Only the user lines of the current name are buffered, so a name with a huge number
    of activity lines never has to fit in memory.  Replaces the output folder.
    """
    out, quarantine = output_dirs(spark, "sorted_repartition_join_job", out_dir, quarantine_dir)
    users, logs, bad_users, bad_logs = _user_log_lines(spark, tables_dir)
    pairs = store_result(_line_pairs(sort_merge_join(logs, users, "name")), f"{out.rstrip('/')}_table", "overwrite")
    _write_pairs(pairs, out, "overwrite")
    _quarantine_both(bad_users, bad_logs, quarantine)
    return pairs


def _key_values(lines: DataFrame, value_name: str) -> DataFrame:
    key, value = first_tab_split("line")
    return lines.select(key.alias("key"), value.alias(value_name)).filter(F.col("key") != "")


def composite_join_job(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    num_buckets: int | None = None,
    staging_dir: str | None = None,
) -> DataFrame:
    """Join user and activity lines as key/value text, from inputs stored bucketed alike.

    Both inputs are first stored bucketed and sorted by key into the same number of
    buckets; the join then reads matching buckets side by side with no shuffle, and
    refuses inputs whose bucket layouts differ.  Writes ``key<TAB>user value<TAB>log
    value`` lines, replacing the output folder.  Returns ``key, user_value, log_value``.
    """
    base = run_dir(spark, "composite_join_job")
    out = out_dir or f"{base}/output"
    staging = staging_dir or f"{base}/staging"
    n = num_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    users = _key_values(user_lines(spark, tables_dir), "user_value")
    logs = _key_values(activity_lines(spark, tables_dir), "log_value")
    user_table = write_bucketed(users, unique_table_name("users_by_key"), f"{staging}/users", "key", n)
    log_table = write_bucketed(logs, unique_table_name("activity_by_key"), f"{staging}/activity", "key", n)
    joined = bucketed_join(spark, log_table, user_table, "key").select("key", "user_value", "log_value")
    joined = store_result(joined, f"{out.rstrip('/')}_table", "overwrite")
    # The result is stored; the catalog entries of the staging tables are no longer needed
    # (dropping an external table leaves its files in place).
    for table in (user_table, log_table):
        spark.sql(f"DROP TABLE IF EXISTS {table}")
    joined.select(
        F.concat_ws("\t", F.col("key"), F.col("user_value"), F.col("log_value")).alias("value")
    ).write.mode("overwrite").text(out)
    return joined


def balanced_join_store_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None, n_buckets: int = 64) -> DataFrame:
    """Store user and activity key/value lines in join buckets of bounded size, and join them bucket by bucket.

    The new folder ``out_dir`` gets the stored sides (``users``, ``activity``) and the joined rows of
    :func:`composite_join_job` (``joined``).  Returns every stored row as ``dataset`` (0 users, 1 activity),
    ``bucket, key, value``.
    """
    out = (out_dir or f"{run_dir(spark, 'balanced_join_store_job')}/output").rstrip("/")
    require_new(spark, out)
    logs = activity_lines(spark, tables_dir)
    key, value = first_tab_split("line")
    logs = logs.select(key.alias("key"), value.alias("log_value"), "file", "line_no").filter(F.col("key") != "")
    users = _key_values(user_lines(spark, tables_dir), "user_value")
    stored = write_balanced(logs, users, "key", ["file", "line_no"], n_buckets, f"{out}/activity", f"{out}/users", f"{out}/plan")
    with session_conf(spark, **JOIN_IN_PLACE):
        balanced_join(spark, *stored, "key").select("key", "user_value", "log_value").write.parquet(f"{out}/joined")
    for name in stored:
        # The files of an external table stay in place.
        spark.sql(f"DROP TABLE IF EXISTS {name}")

    def rows(side: str, dataset: int, value: str) -> DataFrame:
        found = spark.read.schema(f"key STRING, {value} STRING, place INT").parquet(f"{out}/{side}")
        return found.select(F.lit(dataset).alias("dataset"), bucket_of("place", n_buckets).alias("bucket"), "key", F.col(value).alias("value"))

    return rows("users", 0, "user_value").unionByName(rows("activity", 1, "log_value"))
