"""Write compressed text files with names of the caller's choosing, one per partition.

Spark's text writer always names files after the codec.  Some producers
deliver compressed files without an extension; this writer reproduces that:
each task compresses its partition's lines as they stream past, with
:class:`logmill.sources.codecs.CompressingWriter`, into one file named
``part-<partition>`` plus an optional suffix.  The
name depends only on the partition number, and each attempt writes a private
file that is then moved onto that name, so a retried or speculative task
replaces its earlier attempt instead of adding a second file.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmill.session import make_folder, require_new, ship_package
from logmill.sources.codecs import CompressingWriter

WRITTEN_SCHEMA = "path STRING, lines BIGINT, bytes BIGINT"


def _writer(out_dir: str, codec: str, suffix: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = pafs.FileSystem.from_uri(out_dir)
        context = TaskContext.get()
        part = context.partitionId()
        name = f"part-{part:05d}{suffix}"
        # Each attempt writes its own file and then moves it onto the final name, so two
        # attempts of one task (a retry, or a speculative copy) never write one file at once.
        attempt_name = f"_attempt-{part:05d}-{context.attemptNumber()}-{context.taskAttemptId()}"
        stream = None
        writer = None
        n = 0
        for batch in batches:
            lines = ["" if v is None else v for v in batch.column(0).to_pylist()]
            if not lines:
                continue
            if writer is None:
                filesystem.create_dir(root, recursive=True)
                stream = filesystem.open_output_stream(f"{root}/{attempt_name}")
                writer = CompressingWriter(stream, codec)
            writer.write(("\n".join(lines) + "\n").encode("utf-8"))
            n += len(lines)
        if writer is None:
            return
        writer.close()
        stream.close()
        filesystem.move(f"{root}/{attempt_name}", f"{root}/{name}")
        yield pa.RecordBatch.from_pydict(
            {"path": [f"{out_dir.rstrip('/')}/{name}"], "lines": [n], "bytes": [writer.written]},
            schema=pa.schema([("path", pa.string()), ("lines", pa.int64()), ("bytes", pa.int64())]),
        )

    return write


def write_compressed_files(df: DataFrame, out_dir: str, codec: str, line_col: str = "line", suffix: str = "") -> DataFrame:
    """Write each partition's ``line_col`` values as one compressed file; return what was written.

    ``out_dir`` is a URI or local path the executors can reach.  It must not exist yet: files of
    an earlier run would be read along with the new ones.  Returns one row per file
    (``path, lines, bytes``); the write happens when that result is computed.
    """
    ship_package(df.sparkSession)
    require_new(df.sparkSession, out_dir)
    make_folder(df.sparkSession, out_dir)  # it can be read even if no task has a line to write
    uri = out_dir if "://" in out_dir else f"file://{out_dir}"
    return df.select(F.col(line_col).cast("string")).mapInArrow(_writer(uri, codec, suffix), WRITTEN_SCHEMA)
