"""Decode whole compressed files, held as rows of ``path`` and ``content``, into lines.

Each input row is one file (the ``binaryFile`` source's rows, or an archive
table with the same columns).  A task decodes its files one at a time with
:mod:`logmill.sources.codecs` and streams out Arrow batches of lines, so a
file's lines never travel through the Spark driver and a large file's text is
never held whole (see :func:`logmill.sources.codecs.iter_decoded_lines`).  A
file that does not decode completely yields no lines and a single quarantine
row instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmill.session import ship_package
from logmill.sources.codecs import DecodeError, codec_for_path, iter_decoded_lines

DECODED_SCHEMA = "path STRING, line_no BIGINT, line STRING, error STRING"

_ARROW_SCHEMA = pa.schema(
    [
        pa.field("path", pa.string()),
        pa.field("line_no", pa.int64()),
        pa.field("line", pa.string()),
        pa.field("error", pa.string()),
    ]
)

_BATCH_LINES = 32768


def _batch(path: str, start: int, lines: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [
            pa.array([path] * len(lines), pa.string()),
            pa.array(range(start, start + len(lines)), pa.int64()),
            pa.array(lines, pa.string()),
            pa.nulls(len(lines), pa.string()),
        ],
        schema=_ARROW_SCHEMA,
    )


def _decoder(default_codec: str, force_codec: bool):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = batch.column("path").to_pylist()
            contents = batch.column("content")
            for i, path in enumerate(paths):
                data = contents[i].as_py() or b""
                codec = default_codec if force_codec else codec_for_path(path, default_codec)
                lines: list[str] = []
                line_no = 1
                try:
                    for line in iter_decoded_lines(data, codec):
                        lines.append(line)
                        if len(lines) == _BATCH_LINES:
                            yield _batch(path, line_no, lines)
                            line_no += len(lines)
                            lines = []
                except DecodeError as exc:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([path]), pa.array([None], pa.int64()), pa.array([None], pa.string()),
                         pa.array([str(exc)])],
                        schema=_ARROW_SCHEMA,
                    )
                    continue
                if lines:
                    yield _batch(path, line_no, lines)

    return decode


def decode_files_with_errors(files: DataFrame, default_codec: str = "gzip", force_codec: bool = False) -> DataFrame:
    """``path, line_no, line, error`` rows: a file's lines, or one row with its decode error.

    The codec comes from the path's extension; paths without a known extension use
    ``default_codec``.  With ``force_codec`` every file is decoded with ``default_codec``.
    """
    ship_package(files.sparkSession)
    return files.select("path", "content").mapInArrow(_decoder(default_codec, force_codec), DECODED_SCHEMA)


def decode_files(
    files: DataFrame, default_codec: str = "gzip", force_codec: bool = False
) -> tuple[DataFrame, DataFrame]:
    """(lines ``path, line_no, line``; quarantine ``path, error``) of :func:`decode_files_with_errors`.

    Both are views of one decoding; a job that needs both should materialise
    :func:`decode_files_with_errors` once and split it (see the archive jobs).
    """
    decoded = decode_files_with_errors(files, default_codec, force_codec)
    return split_decoded(decoded)


def split_decoded(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split decoded rows into lines and quarantine."""
    lines = decoded.filter(F.col("error").isNull()).select("path", "line_no", "line")
    bad = decoded.filter(F.col("error").isNotNull()).select("path", "error")
    return lines, bad
