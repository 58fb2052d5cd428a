"""Finding the activity files that may hold a user's records, from small stored filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logmill.operators.blocked_bloom import WORDS, build_filters, possible_groups
from logmill.plans.tables import activity_lines, user_lines
from logmill.session import path_exists, run_dir
from logmill.sources.records import parse_activity_lines, parse_user_lines

FILE_FILTER_SCHEMA = "file STRING, log_blocks INT, block INT, " + ", ".join(f"{w} BIGINT" for w in WORDS)


def add_file_filters(lines: DataFrame, filters_dir: str, fpp: float = 0.01) -> DataFrame:
    """Store a filter of the names in each file of ``lines(file, line)``; return all stored filters.

    Files that have a filter already are left out, so only whole new files should arrive.  The lines of
    older files aren't needed.  Two calls must not run at the same time.
    """
    spark = lines.sparkSession
    if path_exists(spark, filters_dir):
        known = spark.read.schema(FILE_FILTER_SCHEMA).parquet(filters_dir).select("file").distinct()
        lines = lines.join(known, "file", "left_anti")
    records = parse_activity_lines(lines, keep=["file", "name"])[0]
    build_filters(records, "name", "file", fpp).write.mode("append").parquet(filters_dir)
    return spark.read.schema(FILE_FILTER_SCHEMA).parquet(filters_dir)


def name_file_lookup_job(spark: SparkSession, tables_dir: str, filters_dir: str | None = None, fpp: float = 0.01) -> DataFrame:
    """Every user name with the activity files that may hold its records: ``name, file``.

    No file that does hold one is missing; about ``fpp`` of the others appear too.  ``filters_dir`` keeps the
    filters for later runs, which then add those of new files alone.
    """
    filters = add_file_filters(activity_lines(spark, tables_dir), filters_dir or f"{run_dir(spark, 'name_file_lookup_job')}/filters", fpp)
    names = parse_user_lines(user_lines(spark, tables_dir), keep=["name"])[0].distinct()
    return possible_groups(names, "name", filters, "file")
