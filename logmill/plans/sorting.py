"""Jobs that order the person directory and the activity lines.

Names compare by their UTF-8 bytes, case-sensitively and untrimmed; nulls
come first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmill.operators.sorting import (
    global_rank,
    ordered_sequence,
    ordered_values,
    range_boundaries,
    secondary_sort,
    sorted_ranges,
    total_sort,
)
from logmill.plans.records import VALID_ACTIVITY_CTE
from logmill.plans.tables import activity_lines, person_names
from logmill.session import require_new, run_dir
from logmill.sources.records import parse_activity_lines
from logmill.sources.text import read_key_value

PERSON_COLUMNS = ["person_id", "first_name", "last_name"]

# Each person's 1-based position by last name, first name, then id.
PERSON_RANK_SQL = """SELECT person_id, first_name, last_name,
  row_number() OVER (ORDER BY last_name ASC NULLS FIRST, first_name ASC NULLS FIRST, person_id) AS rank
FROM person_names"""

# Each last name with its first names in ascending order, repeats kept.
FIRST_NAMES_BY_LAST_NAME_SQL = """SELECT last_name,
  list(first_name ORDER BY first_name ASC NULLS FIRST) AS first_names
FROM person_names GROUP BY last_name"""

# Each activity name with its events in (file, line_no) order.
EVENTS_IN_ORDER_SQL = f"""WITH {VALID_ACTIVITY_CTE}
SELECT name, count(*) AS n_events, list(event ORDER BY file, line_no) AS events
FROM valid_activity GROUP BY name"""


def sort_person_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every person with ``rank``, its position by last name, first name, then id."""
    people = person_names(spark, tables_dir).select(*PERSON_COLUMNS)
    return global_rank(people, ["last_name", "first_name", "person_id"]).select(*PERSON_COLUMNS, "rank")


def total_sort_person_names(
    spark: SparkSession, tables_dir: str, num_files: int = 4, out_dir: str | None = None
) -> DataFrame:
    """Write the directory as ``num_files`` Parquet files sorted by last then first name, ordered across files.

    Ranges are cut on the last name, so a family never spans two files.  Returns the
    written rows with ``part``, the number in the file's name.
    """
    out = out_dir or f"{run_dir(spark, 'total_sort_person_names')}/output"
    people = person_names(spark, tables_dir).select(*PERSON_COLUMNS)
    total_sort(people, ["last_name", "first_name"], num_files, group_keys=["last_name"]).write.mode(
        "errorifexists"
    ).parquet(out)
    part = F.regexp_extract(F.col("_metadata.file_name"), r"^part-(\d+)", 1).cast("int")
    return spark.read.parquet(out).select(*PERSON_COLUMNS, part.alias("part"))


def secondary_sort_person_names(spark: SparkSession, tables_dir: str, num_partitions: int = 8) -> DataFrame:
    """Each family (exact last name) in one partition, contiguous, ordered by first name."""
    people = person_names(spark, tables_dir).select(*PERSON_COLUMNS)
    return secondary_sort(people, "last_name", ["first_name"], num_partitions).select(
        *PERSON_COLUMNS, "partition", "pos"
    )


def names_by_last_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each last name with the sorted list of its people's first names, repeats kept."""
    people = person_names(spark, tables_dir)
    return ordered_values(people, "last_name", "first_name", out="first_names").select("last_name", "first_names")


def user_events_in_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each activity name with ``events``, its event tokens in log file order, and their count."""
    logs = parse_activity_lines(activity_lines(spark, tables_dir), keep=["file", "line_no", "name", "event"])[0]
    seq = ordered_sequence(logs, "name", ["file", "line_no"], "event", out="events", chunk_col="line_no")
    return seq.select("name", F.size("events").cast("long").alias("n_events"), "events")


def secondary_sort_activity_by_user(spark: SparkSession, tables_dir: str, num_partitions: int = 16) -> DataFrame:
    """Each name's activity records together in one partition, in (file, line_no) order."""
    logs = parse_activity_lines(
        activity_lines(spark, tables_dir), keep=["file", "line_no", "name", "event", "ip_address"]
    )[0]
    return secondary_sort(logs, "name", ["file", "line_no"], num_partitions).select(
        "file", "line_no", "name", "event", "ip_address", "partition", "pos"
    )


def range_boundaries_activity_keys(
    spark: SparkSession,
    tables_dir: str,
    num_partitions: int = 2,
    fraction: float = 0.2,
    max_samples: int = 10000,
    seed: int = 0,
    out_dir: str | None = None,
) -> DataFrame:
    """Estimate the keys cutting the activity key/value lines into even ranges; store them.

    Writes the boundaries as a Parquet partition file and returns it.
    """
    out = out_dir or f"{run_dir(spark, 'range_boundaries_activity_keys')}/partitions"
    kv = read_key_value(activity_lines(spark, tables_dir))
    bounds = range_boundaries(kv, "key", num_partitions, fraction, max_samples, seed, draw_cols=["file", "line_no"])
    bounds.coalesce(1).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def total_sort_job(
    spark: SparkSession,
    tables_dir: str,
    num_partitions: int = 2,
    fraction: float = 0.2,
    max_samples: int = 10000,
    seed: int = 0,
    out_dir: str | None = None,
) -> DataFrame:
    """Sort the activity lines as key/value text into range-partitioned files ordered across files.

    The range boundaries are estimated from a sample, written as a partition file, and
    each range becomes one file in ``part=<i>`` of the output (which must not exist), with
    ``key<TAB>value`` lines that many tasks have sorted.  Returns ``part, key, value`` read back.
    """
    base = run_dir(spark, "total_sort_job")
    out = out_dir or f"{base}/output"
    require_new(spark, out)
    kv = read_key_value(activity_lines(spark, tables_dir)).select("file", "line_no", "key", "value")
    bounds_path = f"{out.rstrip('/')}_partitions"
    range_boundaries(kv, "key", num_partitions, fraction, max_samples, seed, draw_cols=["file", "line_no"]).coalesce(
        1
    ).write.mode("overwrite").parquet(bounds_path)
    # At most num_partitions - 1 keys: the range test is written out from them.
    boundaries = [r["key"] for r in spark.read.parquet(bounds_path).orderBy("boundary_id").collect()]
    for part, rows in enumerate(sorted_ranges(kv, "key", boundaries, spread_by=["file", "line_no"])):
        rows.select(F.concat("key", F.lit("\t"), "value")).write.mode("errorifexists").text(f"{out}/part={part}")
    lines = spark.read.text(out)
    parts = F.split(F.col("value"), "\t", 2)
    return lines.select(
        F.col("part").cast("int").alias("part"),
        F.get(parts, 0).alias("key"),
        F.coalesce(F.get(parts, 1), F.lit("")).alias("value"),
    )
