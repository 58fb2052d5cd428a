"""Plain and compressed text files as DataFrames, and tab-delimited text output.

Spark's own text reader and writer do the work wherever the file name says
what the codec is (``.gz``, ``.bz2``, ``.deflate``, ``.lz4``, ``.snappy``).
Files whose codec is not in their name are read with
:func:`logmill.sources.archives.decode_files`, which decodes each file on an
executor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmill.functions.text import first_tab_split, tab_join

# Codec names accepted by Spark's text writer, with the extension each gives its files.
CODEC_EXTENSIONS = {
    "gzip": ".gz",
    "bzip2": ".bz2",
    "deflate": ".deflate",
    "lz4": ".lz4",
    "snappy": ".snappy",
}


def _as_list(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """One row per text line, blank lines included: ``file, line``.

    The codec is chosen from each file's extension.  Lines end at LF, CR or CRLF.
    """
    return spark.read.text(_as_list(paths)).select(
        F.col("_metadata.file_path").alias("file"), F.col("value").alias("line")
    )


def read_lines_with_offsets(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """``offset, line``: each line with the byte offset where it starts in its file.

    This is Hadoop's text input view (lines end at LF, CR or CRLF).  Spark's DataFrame text
    reader does not report offsets, so the lines come through the Hadoop input format;
    prefer :func:`read_lines` when offsets are not needed.
    """
    pairs = spark.sparkContext.newAPIHadoopFile(
        ",".join(_as_list(paths)),
        "org.apache.hadoop.mapreduce.lib.input.TextInputFormat",
        "org.apache.hadoop.io.LongWritable",
        "org.apache.hadoop.io.Text",
    )
    return spark.createDataFrame(pairs, "offset BIGINT, line STRING")


def with_input_split(df: DataFrame) -> DataFrame:
    """Add ``split_path``, ``split_start`` and ``row_index`` from the file scan's metadata.

    ``df`` must come straight from a file reader.  A split is a byte range of a file as
    Spark reads it, so grouping by ``(split_path, split_start)`` samples per split, as the
    classic per-split samplers do; ``row_index`` orders the rows of a split.  It is the place in the
    file for Parquet; text files have no such number and get one that grows by the row.  Splits
    depend on the reader's settings, so give an explicit group for repeatable samples.
    """
    meta = F.col("_metadata")
    numbered = "row_index" in df.select(meta).schema["_metadata"].dataType.names
    return df.select(
        "*",
        meta["file_path"].alias("split_path"),
        meta["file_block_start"].alias("split_start"),
        (meta["row_index"] if numbered else F.monotonically_increasing_id()).alias("row_index"),
    )


def read_key_value(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Split each line at its first tab into ``key`` and ``value``; other columns are kept.

    A line without a tab is all key with an empty value; later tabs stay in the value.
    """
    key, value = first_tab_split(line_col)
    others = [c for c in lines.columns if c != line_col]
    return lines.select(*others, key.alias("key"), value.alias("value"))


def delimited_lines(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One ``value`` line per row: the columns joined by tabs, nulls as empty fields."""
    columns = list(columns or df.columns)
    return df.select(tab_join(*columns).alias("value"))


def write_delimited(
    df: DataFrame,
    path: str,
    columns: Sequence[str] | None = None,
    mode: str = "errorifexists",
    compression: str | None = None,
) -> None:
    """Write rows as tab-joined text lines with no header, quoting or escaping."""
    writer = delimited_lines(df, columns).write.mode(mode)
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)


def write_compressed(df: DataFrame, path: str, codec: str, line_col: str = "line", mode: str = "overwrite") -> None:
    """Write one text line per row, compressed with ``codec``; files carry the codec's extension."""
    if codec not in CODEC_EXTENSIONS:
        raise ValueError(f"unsupported codec {codec!r}; expected one of {sorted(CODEC_EXTENSIONS)}")
    df.select(F.col(line_col).alias("value")).write.mode(mode).option("compression", codec).text(path)


def read_compressed(spark: SparkSession, paths: str | Sequence[str], codec: str | None = None) -> DataFrame:
    """Read compressed text files as ``line`` rows.

    With ``codec=None`` the codec comes from each file's extension and Spark's text
    reader splits and decodes the files.  Naming a codec decodes every file with it,
    whatever its name, one file per task.  A file that can't be decoded fails the job.
    """
    if codec is None:
        return read_lines(spark, paths).select("line")
    from logmill.sources.archives import decode_files_with_errors

    files = spark.read.format("binaryFile").load(_as_list(paths)).select("path", "content")
    decoded = decode_files_with_errors(files, default_codec=codec, force_codec=True)
    failure = F.raise_error(F.concat("path", F.lit(": "), "error")).cast("string")
    return decoded.select(F.when(F.col("error").isNull(), F.col("line")).otherwise(failure).alias("line"))
