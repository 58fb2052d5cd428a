"""Jobs over the archive of compressed log files.

Each archive row is one file (``path, modification_time, length, content``).
Decoding happens once per job: the decoded lines and the quarantined files
are written together as one Parquet table partitioned by outcome, and the
rest of the job reads from that table, so no file is decompressed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmill.operators.joins import lookup_join, distinct_keys
from logmill.operators.sampling import sample_per_group
from logmill.plans.common import output_dirs, store_result, write_quarantine
from logmill.plans.tables import activity_lines, log_archives, user_lines
from logmill.session import run_dir
from logmill.sources.archives import decode_files_with_errors
from logmill.sources.blocks import index_blocks, measure_blocks, read_lines_by_block
from logmill.sources.container import split_decoded_files
from logmill.sources.records import parse_activity_lines, parse_user_lines
from logmill.sources.files import write_compressed_files
from logmill.sources.text import CODEC_EXTENSIONS, read_compressed, read_lines, write_compressed

OUTCOME_LINES = "lines"
OUTCOME_QUARANTINE = "quarantine"


def decode_archives(
    archives: DataFrame, out_dir: str, default_codec: str = "gzip"
) -> tuple[DataFrame, DataFrame]:
    """Decode every archived file once and store the result; return (lines, quarantine).

    Lines are ``path, line_no, line``; the quarantine is ``path, error`` for files that
    did not decode completely (they contribute no lines).
    """
    spark = archives.sparkSession
    decoded = decode_files_with_errors(archives.select("path", "content"), default_codec)
    outcome = F.when(F.col("error").isNull(), F.lit(OUTCOME_LINES)).otherwise(F.lit(OUTCOME_QUARANTINE))
    decoded.withColumn("outcome", outcome).write.mode("overwrite").partitionBy("outcome").parquet(out_dir)
    stored = spark.read.schema(
        "path STRING, line_no BIGINT, line STRING, error STRING, outcome STRING"
    ).parquet(out_dir)
    lines = stored.filter(F.col("outcome") == OUTCOME_LINES).select("path", "line_no", "line")
    bad = stored.filter(F.col("outcome") == OUTCOME_QUARANTINE).select("path", "error")
    return lines, bad


def decompress_archives_job(
    spark: SparkSession, tables_dir: str, default_codec: str = "gzip", out_dir: str | None = None
) -> DataFrame:
    """Every archived file's lines, codec chosen by extension (``default_codec`` otherwise).

    Files that do not decode completely are quarantined with their error.  Returns
    ``path, line_no, line``.
    """
    out = out_dir or f"{run_dir(spark, 'decompress_archives_job')}/decoded"
    lines, _ = decode_archives(log_archives(spark, tables_dir), out, default_codec)
    return lines


def plain_text_lines(files: DataFrame) -> DataFrame:
    """Lines of uncompressed files held as ``path, content`` rows, split entirely inside Spark.

    Content is UTF-8 with invalid bytes replaced by U+FFFD; lines end at LF, CRLF or a
    lone CR; a final terminator adds no empty line and an empty file gives no rows.
    """
    text = F.make_valid_utf8(F.col("content").cast("string"))
    parts = F.split(text, "\r\n|\r|\n", -1)
    trimmed = F.when(F.element_at(parts, -1) == "", F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
    return files.select("path", F.posexplode(trimmed).alias("pos", "line")).select(
        "path", (F.col("pos") + 1).cast("long").alias("line_no"), "line"
    )


def read_plain_archive_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the uncompressed (``.log``) archived files, blank lines included."""
    archives = log_archives(spark, tables_dir).filter(F.col("path").endswith(".log"))
    return plain_text_lines(archives)


def archived_distinct_names(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each distinct name of a valid activity record in the decodable archived files."""
    out = out_dir or f"{run_dir(spark, 'archived_distinct_names')}/decoded"
    lines, _ = decode_archives(log_archives(spark, tables_dir), out)
    logs = parse_activity_lines(lines, keep=["name"])[0]
    return distinct_keys(logs, "name")


def archived_activity_enrich(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Archived activity records joined to the last valid user record of their name.

    Invalid archive lines and invalid user lines are quarantined beside the decoded table.
    """
    base = out_dir or run_dir(spark, "archived_activity_enrich")
    lines, _ = decode_archives(log_archives(spark, tables_dir), f"{base}/decoded")
    logs, bad_logs = parse_activity_lines(lines, keep=["path", "line_no", "name", "event", "ip_address"])
    users, bad_users = parse_user_lines(user_lines(spark, tables_dir), keep=["file", "line_no", "name", "age", "state"])
    users = users.withColumnRenamed("line_no", "user_line_no")
    write_quarantine(bad_logs, f"{base}/quarantine/activity")
    write_quarantine(bad_users, f"{base}/quarantine/users")
    joined = lookup_join(logs, users, "name", order_by=["file", "user_line_no"], drop=["file", "user_line_no"])
    return joined.select("path", "line_no", "name", "age", "state", "event", "ip_address")


def _block_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_archives(spark, tables_dir).filter(F.col("path").rlike(r"\.(bz2|snappy|lz4)$")).select("path", "content")


def archive_block_index_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, quarantine_dir: str | None = None
) -> DataFrame:
    """Index the separately readable blocks of the ``.bz2``, ``.snappy`` and ``.lz4`` archives.

    Stores and returns ``path, start_bit, text_bytes, first_line, n_lines``: where a block begins, how long its
    text is, and the lines whose first byte lies in it.  With it :func:`archive_lines_by_block` reads a file
    in several tasks.  Files that don't decode to their end are quarantined and have no entry.
    """
    out, quarantine = output_dirs(spark, "archive_block_index_job", out_dir, quarantine_dir)
    measured, bad = split_decoded_files(measure_blocks(_block_archives(spark, tables_dir)), f"{out.rstrip('/')}_blocks")
    write_quarantine(bad, quarantine)
    return store_result(index_blocks(measured), out)


def archive_lines_by_block(spark: SparkSession, tables_dir: str, index_dir: str) -> DataFrame:
    """``path, line_no, line`` of the indexed archives, each decoded block by block in many tasks."""
    return read_lines_by_block(_block_archives(spark, tables_dir), spark.read.parquet(index_dir))


def sample_archive_lines(
    spark: SparkSession,
    tables_dir: str,
    k: int = 10,
    max_records: int = 100000,
    seed: int = 0,
    out_dir: str | None = None,
) -> DataFrame:
    """``k`` random lines from each decodable archived file's first ``max_records`` lines."""
    out = out_dir or f"{run_dir(spark, 'sample_archive_lines')}/decoded"
    lines, _ = decode_archives(log_archives(spark, tables_dir), out)
    return sample_per_group(lines, "path", "line_no", k, max_records, seed).select("path", "line_no", "line")


def compress_activity_job(
    spark: SparkSession, tables_dir: str, codec: str = "gzip", out_dir: str | None = None
) -> DataFrame:
    """Write every activity line as compressed text in ``codec`` (replacing the folder); read it back."""
    out = out_dir or f"{run_dir(spark, 'compress_activity_job')}/{codec}"
    write_compressed(activity_lines(spark, tables_dir), out, codec, mode="overwrite")
    return read_lines(spark, out).select("line")


def codec_round_trip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the activity lines in every supported codec and read them back: ``codec, line``.

    Each codec's files carry its extension and are read back by Spark's text reader.
    ``gzip_noext`` is gzip written without an extension and read back naming the codec.
    """
    base = out_dir or run_dir(spark, "codec_round_trip")
    lines = activity_lines(spark, tables_dir).select("line")
    frames = []
    for codec in CODEC_EXTENSIONS:
        write_compressed(lines, f"{base}/{codec}", codec, mode="overwrite")
        frames.append(read_lines(spark, f"{base}/{codec}").select(F.lit(codec).alias("codec"), "line"))
    write_compressed_files(lines, f"{base}/gzip_noext", "gzip").count()
    frames.append(read_compressed(spark, f"{base}/gzip_noext", codec="gzip").select(F.lit("gzip_noext").alias("codec"), "line"))
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result
