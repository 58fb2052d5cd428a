"""Access to the landed input tables, stored as Parquet in one folder per data set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` from ``tables_dir`` (``<tables_dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def user_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the landed user files: ``file, line_no, line``."""
    return table(spark, tables_dir, "user_lines")


def activity_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the landed activity log files: ``file, line_no, line``."""
    return table(spark, tables_dir, "activity_lines")


def person_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The person directory: ``person_id, first_name, last_name``."""
    return table(spark, tables_dir, "person_names")


def page_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported rows of the page table: ``row_key, cells``."""
    return table(spark, tables_dir, "page_export")


def page_export_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export files of the page table: ``path, modification_time, length, content``."""
    return table(spark, tables_dir, "page_export_files")


def log_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived log files: ``path, modification_time, length, content``."""
    return table(spark, tables_dir, "log_archives")
