"""Jobs that sample activity lines per log file and report their byte offsets.

A file's lines are its distinct ``(file, line_no)`` rows in ``line_no``
order; rows delivered twice count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmill.operators.prefix import exclusive_prefix_sum, first_rows_per_group
from logmill.operators.sampling import draw, draw_mergeable, merge_samples, rows_at, sample_per_group, sample_total as sample_total_rows
from logmill.plans.common import store_result
from logmill.plans.tables import activity_lines
from logmill.session import path_exists, run_dir
from logmill.sources.text import write_delimited

# Each distinct line with the byte offset where it starts in its file.
ACTIVITY_LINE_OFFSETS_SQL = """SELECT file, line_no,
  coalesce(sum(strlen(line) + 1) OVER (PARTITION BY file ORDER BY line_no
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::BIGINT AS offset, line
FROM (SELECT DISTINCT file, line_no, line FROM activity_lines)"""


def line_offsets(lines: DataFrame, group: str = "file", order: str = "line_no", line: str = "line") -> DataFrame:
    """Add ``offset``: the byte position of each line in its file, lines ending in one LF.

    Rows repeating a ``(file, line_no)`` are exact copies and count once.
    """
    distinct = lines.distinct()
    return exclusive_prefix_sum(distinct, [group], order, F.octet_length(F.col(line)) + 1, out="offset")


def activity_line_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct activity line with its byte offset within its file."""
    return line_offsets(activity_lines(spark, tables_dir)).select("file", "line_no", "offset", "line")


def sample_per_file(
    spark: SparkSession, tables_dir: str, k: int = 10, max_records: int = 100000, seed: int = 0
) -> DataFrame:
    """``k`` random lines from each file's first ``max_records`` lines."""
    lines = activity_lines(spark, tables_dir).select("file", "line_no", "line")
    return sample_per_group(lines, "file", "line_no", k, max_records, seed).select(
        "file", "line_no", "line"
    )


def sample_total(
    spark: SparkSession, tables_dir: str, n: int = 1000, max_records: int = 100000, seed: int = 0
) -> DataFrame:
    """About ``n`` random lines in total, an equal quota ``ceil(n / files)`` from each file."""
    lines = activity_lines(spark, tables_dir).select("file", "line_no", "line")
    return sample_total_rows(lines, "file", "line_no", n, max_records, seed).select(
        "file", "line_no", "line"
    )


def sampler_job(
    spark: SparkSession,
    tables_dir: str,
    k: int = 10,
    max_records: int = 10000,
    seed: int = 0,
    out_dir: str | None = None,
) -> DataFrame:
    """``k`` random lines per file from its first ``max_records``, with their byte offsets.

    Writes ``offset<TAB>line`` text, replacing the output folder, and returns
    ``file, offset, line``.  Offsets are running byte sums over the eligible lines only.
    """
    out = out_dir or f"{run_dir(spark, 'sampler_job')}/output"
    lines = activity_lines(spark, tables_dir).select("file", "line_no", "line")
    sizes = lines.select("file", "line_no", (F.octet_length("line") + 1).alias("size")).distinct()
    eligible = first_rows_per_group(sizes, ["file"], "line_no", max_records)
    placed = exclusive_prefix_sum(eligible, ["file"], "line_no", F.col("size"), out="offset").drop("size")
    drawn = rows_at(lines, draw(placed, "file", "line_no", k, seed), ["file", "line_no"])
    drawn = store_result(drawn.select("file", "offset", "line"), f"{out.rstrip('/')}_table", "overwrite")
    drawn.select(F.concat(F.col("offset").cast("string"), F.lit("\t"), F.col("line")).alias("value")).write.mode(
        "overwrite"
    ).text(out)
    return drawn.select("file", "offset", "line")


def split_sampler_job(
    spark: SparkSession,
    tables_dir: str,
    k: int = 10,
    max_records: int = 10000,
    split_bytes: int = 65536,
    seed: int = 0,
    out_dir: str | None = None,
) -> DataFrame:
    """``k`` random lines from each input split of the activity files, among its first ``max_records``.

    Splits are byte ranges of a file.  As for a text reader, a line belongs to the split in which the line
    before it ends, so one that starts right on a border belongs to the split before the border.
    Offsets are prefix sums over all lines, so no file passes through a single task.

    Writes ``offset<TAB>line`` text, replacing the output folder, and returns ``file, split, offset, line``.
    """
    out = out_dir or f"{run_dir(spark, 'split_sampler_job')}/output"
    lines = activity_lines(spark, tables_dir).select("file", "line_no", "line")
    sizes = lines.select("file", "line_no", (F.octet_length("line") + 1).alias("size")).distinct()
    placed = exclusive_prefix_sum(sizes, ["file"], "line_no", F.col("size"), out="offset").drop("size")
    placed = placed.withColumn("split", F.greatest(F.floor((F.col("offset") - 1) / split_bytes), F.lit(0)))
    split = ["file", "split"]
    drawn = draw(first_rows_per_group(placed, split, "line_no", max_records), split, "line_no", k, seed)
    drawn = rows_at(lines, drawn, ["file", "line_no"]).select("file", "split", "offset", "line")
    drawn = store_result(drawn, f"{out.rstrip('/')}_table", "overwrite")
    write_delimited(drawn, out, ["offset", "line"], mode="overwrite")
    return drawn


SAMPLE_SCHEMA = "file STRING, line_no BIGINT, line STRING, priority BIGINT, seed BIGINT, version INT"


def stored_sample(spark: SparkSession, sample_dir: str) -> DataFrame:
    """The newest version of a sample that :func:`update_sample` keeps."""
    versions = spark.read.schema(SAMPLE_SCHEMA).parquet(sample_dir)
    newest = versions.agg(F.max("version")).first()[0]
    return versions.filter(F.col("version") == F.lit(newest))


def update_sample(lines: DataFrame, sample_dir: str, n: int = 1000, seed: int = 0) -> DataFrame:
    """Add the files of ``lines(file, line_no, line)`` to the sample stored in ``sample_dir``; return the new sample.

    The sample holds ``n`` lines drawn evenly from all files ever added, as if drawn from them at once.  Old files
    aren't read again, and adding one again changes nothing.  Each update is a new version beside the
    old ones.  ``seed`` must stay the same, and ``n`` must not grow.
    """
    spark, on = lines.sparkSession, ["file", "line_no"]
    sample, version = draw_mergeable(lines.select(*on, "line"), on, n, seed), 0
    if path_exists(spark, sample_dir):
        stored = stored_sample(spark, sample_dir)
        known = stored.agg(F.max("version"), F.min("seed"), F.max("seed"), F.count("*")).first()
        if known[3]:
            if (known[1], known[2]) != (seed, seed):
                raise ValueError(f"the sample in {sample_dir} was drawn with seed {known[1]}")
            sample, version = merge_samples(stored.drop("version"), sample, on, n), known[0] + 1
    sample.write.mode("overwrite").parquet(f"{sample_dir.rstrip('/')}/version={version}")
    return stored_sample(spark, sample_dir)


def running_sample_job(spark: SparkSession, tables_dir: str, n: int = 1000, seed: int = 0, sample_dir: str | None = None) -> DataFrame:
    """Add all landed activity files to the stored sample of ``n`` lines: ``file, line_no, line``."""
    folder = sample_dir or f"{run_dir(spark, 'running_sample_job')}/sample"
    return update_sample(activity_lines(spark, tables_dir), folder, n, seed).select("file", "line_no", "line")
