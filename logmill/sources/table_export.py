"""Wide-column table exports: SequenceFiles of row keys and row results, read as cells.

An export file is a container file (see :mod:`logmill.sources.container`), compressed or not:

* key: the row key as a 4-byte big-endian length and its bytes;
* value: the row result as a protobuf message, preceded by its varint length;
  see :mod:`logmill.sources.cellcodec`.

:func:`read_table_export` is a Spark data source: each file is cut into byte
ranges read by separate tasks.  A task skips to the first sync marker after
its start and reads every record that begins before its end, plus those up to
the next sync marker, so each record is read exactly once wherever the ranges
fall.  :func:`write_table_export` writes the same layout, one file per
partition, uncompressed.  :func:`load_export_files` reads files held in a table and
sets damaged ones aside.
"""

from __future__ import annotations

import hashlib
import io
import struct
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from logmill.session import ship_package
from logmill.sources.cellcodec import _read_varint, _varint, decode_result, encode_result
from logmill.sources.container import (
    DEFAULT_PIECE_BYTES,
    SYNC_SIZE,
    ContainerError,
    Header,
    cut_files,
    decode_pieces,
    read_header,
    records_from,
    write_text,
)

# Class names an export file's header carries for its keys and values.
KEY_CLASS = "org.apache.hadoop.hbase.io.ImmutableBytesWritable"
VALUE_CLASS = "org.apache.hadoop.hbase.client.Result"

CELL_SCHEMA = "row_key BINARY, family BINARY, qualifier BINARY, ts BIGINT, cell_type STRING, value BINARY"
SOURCE_NAME = "logmill_table_export"
SYNC_INTERVAL = 100 * SYNC_SIZE
DEFAULT_SPLIT_BYTES = 32 * 1024 * 1024

_ARROW_CELLS = pa.schema(
    [
        ("row_key", pa.binary()),
        ("family", pa.binary()),
        ("qualifier", pa.binary()),
        ("ts", pa.int64()),
        ("cell_type", pa.string()),
        ("value", pa.binary()),
    ]
)


ExportFormatError = ContainerError


def encode_header(sync: bytes) -> bytes:
    """Header of an uncompressed export file with the given 16-byte sync marker."""
    return (
        b"SEQ\x06"
        + write_text(KEY_CLASS)
        + write_text(VALUE_CLASS)
        + b"\x00\x00"
        + struct.pack(">i", 0)
        + sync
    )


def encode_record(row_key: bytes, cells: list[tuple[bytes, bytes, int, str, bytes]]) -> bytes:
    """One record: the row key as a length-prefixed key, the row result as a delimited message."""
    key = struct.pack(">i", len(row_key)) + row_key
    message = encode_result(row_key, cells)
    value = _varint(len(message)) + message
    return struct.pack(">ii", len(key) + len(value), len(key)) + key + value


def _decode_value(value: bytes) -> list[tuple[bytes, bytes, bytes, int, str, bytes]]:
    size, pos = _read_varint(value, 0)
    if pos + size > len(value):
        raise ExportFormatError("truncated row result")
    return decode_result(value[pos : pos + size])


def _decode_key(key: bytes) -> bytes:
    (size,) = struct.unpack_from(">i", key, 0)
    return key[4 : 4 + size]


def iter_records(stream: io.BufferedIOBase, header: Header, start: int, end: int) -> Iterator[tuple[bytes, bytes]]:
    """Records ``(key, value)`` of the split ``[start, end)``, each read by exactly one split.

    Sync points are the end of the header and the offset of every sync marker.  A split
    owns the sync points inside its range and reads the records that follow them, up to
    the next sync point it does not own; since the splits cover the file, every record
    follows exactly one owned sync point.
    """
    if start <= header.end:
        point = header.end
        stream.seek(point)
    else:
        stream.seek(start)
        point = _seek_sync(stream, header.sync)
    if point is not None and point < end:
        yield from records_from(stream, header, end)


def _seek_sync(stream: io.BufferedIOBase, sync: bytes) -> int | None:
    """Offset of the next sync marker at or after the position, which then moves there."""
    marker = b"\xff\xff\xff\xff" + sync
    base = stream.tell()
    carry = b""
    while True:
        chunk = stream.read(1 << 20)
        if not chunk:
            return None
        data = carry + chunk
        found = data.find(marker)
        if found >= 0:
            offset = base - len(carry) + found
            stream.seek(offset)
            return offset
        carry = data[-(len(marker) - 1) :]
        base += len(chunk)


# ---------------------------------------------------------------------------
# Spark data source
# ---------------------------------------------------------------------------


class _Split(InputPartition):
    """A byte range of one file: the filesystem URI, the file's path in it, and the range."""

    def __init__(self, base_uri: str, path: str, start: int, end: int) -> None:
        super().__init__((base_uri, path, start, end))
        self.base_uri = base_uri
        self.path = path
        self.start = start
        self.end = end


def _filesystem(uri: str):
    return pafs.FileSystem.from_uri(uri if "://" in uri else f"file://{uri}")


class _ExportReader(DataSourceReader):
    def __init__(self, path: str, split_bytes: int) -> None:
        self.path = path
        self.split_bytes = split_bytes

    def partitions(self) -> list[_Split]:
        filesystem, root = _filesystem(self.path)
        info = filesystem.get_file_info(root)
        if info.type == pafs.FileType.Directory:
            files = [
                f
                for f in filesystem.get_file_info(pafs.FileSelector(root, recursive=True))
                if f.type == pafs.FileType.File and not f.base_name.startswith(("_", "."))
            ]
        elif info.type == pafs.FileType.File:
            files = [info]
        else:
            raise FileNotFoundError(self.path)
        splits = [
            _Split(self.path, f.path, start, min(start + self.split_bytes, f.size))
            for f in sorted(files, key=lambda f: f.path)
            for start in range(0, max(f.size, 1), self.split_bytes)
        ]
        return splits or [_Split(self.path, "", 0, 0)]

    def read(self, partition: _Split) -> Iterator[pa.RecordBatch]:
        if not partition.path:
            return
        filesystem, _root = _filesystem(partition.base_uri)
        with filesystem.open_input_file(partition.path) as raw:
            stream = io.BufferedReader(raw, buffer_size=1 << 20)
            header = read_header(stream)
            if header.key_class != KEY_CLASS or header.value_class != VALUE_CLASS:
                raise ExportFormatError(f"not a table export: {header.key_class}, {header.value_class}")
            columns: dict[str, list] = {name: [] for name in _ARROW_CELLS.names}
            for key, value in iter_records(stream, header, partition.start, partition.end):
                row_key = _decode_key(key)
                for _row, family, qualifier, ts, cell_type, val in _decode_value(value):
                    for name, item in zip(_ARROW_CELLS.names, (row_key, family, qualifier, ts, cell_type, val)):
                        columns[name].append(item)
                if len(columns["row_key"]) >= 8192:
                    yield pa.RecordBatch.from_pydict(columns, schema=_ARROW_CELLS)
                    columns = {name: [] for name in _ARROW_CELLS.names}
            if columns["row_key"]:
                yield pa.RecordBatch.from_pydict(columns, schema=_ARROW_CELLS)


class TableExportSource(DataSource):
    """``spark.read.format("logmill_table_export").option("splitBytes", n).load(path)``: cells."""

    @classmethod
    def name(cls) -> str:
        return SOURCE_NAME

    def schema(self) -> str:
        return CELL_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return _ExportReader(self.options["path"], int(self.options.get("splitBytes", DEFAULT_SPLIT_BYTES)))


def read_table_export(spark: SparkSession, path: str, split_bytes: int = DEFAULT_SPLIT_BYTES) -> DataFrame:
    """Cells of every record in the export file or folder ``path``, one row per cell."""
    ship_package(spark)
    spark.dataSource.register(TableExportSource)
    return spark.read.format(SOURCE_NAME).option("splitBytes", str(split_bytes)).load(path)


def _cells(header: Header, key: bytes, value: bytes) -> list[tuple]:
    row_key = _decode_key(key)
    return [(row_key, *cell) for _row, *cell in _decode_value(value)]


def load_export_files(files: DataFrame, piece_bytes: int = DEFAULT_PIECE_BYTES) -> DataFrame:
    """Cells of the export files in ``files(path, content)``: ``path``, the cell's columns, and ``error``.

    ``error`` is null but for one row for each piece that can't be read; then the other rows
    of its file don't count (see :func:`logmill.sources.container.split_decoded_files`).
    """
    return decode_pieces(cut_files(files, piece_bytes), _ARROW_CELLS, _cells, CELL_SCHEMA)


# ---------------------------------------------------------------------------
# Writer
# ---------------------------------------------------------------------------


def _export_writer(out_uri: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = _filesystem(out_uri)
        context = TaskContext.get()
        part = context.partitionId()
        name = f"part-m-{part:05d}"
        attempt_name = f"_attempt-{part:05d}-{context.attemptNumber()}-{context.taskAttemptId()}"
        sync = hashlib.md5(f"{out_uri}/{name}".encode()).digest()
        records = 0
        filesystem.create_dir(root, recursive=True)
        with filesystem.open_output_stream(f"{root}/{attempt_name}") as out:
            header = encode_header(sync)
            out.write(header)
            written = len(header)
            last_sync = written
            for batch in batches:
                for row in batch.to_pylist():
                    if written - last_sync >= SYNC_INTERVAL:
                        out.write(b"\xff\xff\xff\xff" + sync)
                        written += 4 + SYNC_SIZE
                        last_sync = written
                    cells = [
                        (c["family"], c["qualifier"], c["ts"], c["cell_type"], c["value"]) for c in row["cells"]
                    ]
                    record = encode_record(row["row_key"], cells)
                    out.write(record)
                    written += len(record)
                    records += 1
        # Each attempt writes a private file and then moves it onto the final name.
        filesystem.move(f"{root}/{attempt_name}", f"{root}/{name}")
        yield pa.RecordBatch.from_pydict({"path": [f"{root}/{name}"], "records": [records]})

    return write


def write_table_export(rows: DataFrame, out_dir: str) -> DataFrame:
    """Write ``row_key, cells`` rows as export SequenceFiles, one per partition.

    Returns one row per file (``path, records``); the files are written when it is computed.
    """
    ship_package(rows.sparkSession)
    uri = out_dir if "://" in out_dir else f"file://{out_dir}"
    return rows.select("row_key", "cells").mapInArrow(_export_writer(uri), "path STRING, records BIGINT")


def export_cells(rows: DataFrame) -> DataFrame:
    """The cells ``write_table_export`` followed by ``read_table_export`` gives back for ``rows``."""
    return rows.select("row_key", F.inline("cells"))
