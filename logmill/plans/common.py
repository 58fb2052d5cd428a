"""Pieces shared by the batch jobs: output folders, quarantine and reading results back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmill.session import run_dir


def output_dirs(spark: SparkSession, job: str, out_dir: str | None, quarantine_dir: str | None) -> tuple[str, str]:
    """The output and quarantine folders of one job run.

    Without an explicit ``out_dir`` the job gets a fresh folder under the session's
    checkpoint root.  The quarantine defaults to a sibling of the output folder.
    """
    out = out_dir or f"{run_dir(spark, job)}/output"
    quarantine = quarantine_dir or f"{out.rstrip('/')}_quarantine"
    return out, quarantine


def write_quarantine(bad: DataFrame, path: str) -> None:
    """Store rows that were set aside (with their reason) as Parquet, replacing older ones."""
    bad.write.mode("overwrite").parquet(path)


def read_tsv(spark: SparkSession, path: str, columns: Sequence[tuple[str, str]]) -> DataFrame:
    """Read tab-separated text written by a job back into typed columns.

    Only for outputs whose fields contain no tab; the last field takes the rest of the line.
    """
    parts = F.split(F.col("value"), "\t", len(columns))
    return spark.read.text(path).select(
        *[F.get(parts, i).cast(dtype).alias(name) for i, (name, dtype) in enumerate(columns)]
    )


def store_result(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write a job's result once as Parquet and return it read back.

    Text exports of the result and the caller's own reads then scan the stored rows
    instead of recomputing the joins behind them.
    """
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)
