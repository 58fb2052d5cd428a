"""Key/value container files (SequenceFiles), read by lengths alone, whatever record classes they hold.

Layout, version 6:

* header: ``SEQ``, the version byte 6, the key and value class names as Hadoop ``Text`` (variable-length
  size, then UTF-8), a flag for compression and one for compression by blocks (one byte each), the codec's class name
  if compressed, the metadata (a 4-byte big-endian count of ``Text`` pairs), and a 16-byte sync marker;
* records, plain or with each value compressed: a 4-byte big-endian record length, a 4-byte key length,
  the key and the value.  A length of -1 instead announces the sync marker, which writers repeat so
  that readers can start anywhere;
* blocks: after -1 and the sync marker, the number of records, then the keys' lengths, the keys, the
  values' lengths and the values, each preceded by its compressed size.

:func:`cut_files` cuts files at sync markers, so that many tasks decode one file, and
:func:`decode_pieces` decodes the pieces.  A piece that can't be read gives an error row, by which
:func:`split_decoded_files` sets the whole file aside.
"""

from __future__ import annotations

import io
import struct
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmill.operators.joins import checked_broadcast
from logmill.session import ship_package
from logmill.sources.codecs import decompress

SYNC_SIZE = 16
SYNC_ESCAPE = b"\xff\xff\xff\xff"
DEFAULT_PIECE_BYTES = 32 << 20

#: Codec of each codec class, by the last part of its name.
CODEC_CLASSES = {
    "DefaultCodec": "deflate",
    "DeflateCodec": "deflate",
    "GzipCodec": "gzip",
    "BZip2Codec": "bzip2",
    "SnappyCodec": "snappy",
    "Lz4Codec": "lz4",
}


class ContainerError(ValueError):
    """A file that is no container file, or can't be read to its end."""


def write_vlong(value: int) -> bytes:
    """A Hadoop variable-length integer."""
    if -112 <= value <= 127:
        return struct.pack(">b", value)
    magnitude = value if value >= 0 else ~value
    size = (magnitude.bit_length() + 7) // 8
    return struct.pack(">b", (-112 if value >= 0 else -120) - size) + magnitude.to_bytes(size, "big")


def read_exact(stream: io.BufferedIOBase, n: int) -> bytes:
    data = stream.read(n) if n >= 0 else b""
    if len(data) != n:
        raise ContainerError("the file ends within a record" if n >= 0 else "negative length")
    return data


def read_vlong(stream: io.BufferedIOBase) -> int:
    first = struct.unpack(">b", read_exact(stream, 1))[0]
    if first >= -112:
        return first
    negative = first < -120
    magnitude = int.from_bytes(read_exact(stream, (-120 if negative else -112) - first), "big")
    return ~magnitude if negative else magnitude


def write_text(text: str) -> bytes:
    data = text.encode("utf-8")
    return write_vlong(len(data)) + data


def read_text(stream: io.BufferedIOBase) -> str:
    return read_exact(stream, read_vlong(stream)).decode("utf-8", "replace")


@dataclass
class Header:
    """What a container's header says; ``codec`` is None for an uncompressed file, ``end`` its own length."""

    key_class: str
    value_class: str
    codec: str | None
    by_block: bool
    sync: bytes
    end: int


def read_header(stream: io.BufferedIOBase) -> Header:
    """Parse the header of a file at offset 0."""
    magic = stream.read(4)
    if magic[:3] != b"SEQ" or len(magic) < 4:
        raise ContainerError("not a container file" if magic else "empty file")
    if magic[3] != 6:
        raise ContainerError(f"unsupported container version {magic[3]}")
    key_class, value_class = read_text(stream), read_text(stream)
    compressed, by_block = read_exact(stream, 2)
    codec = None
    if compressed:
        name = read_text(stream)
        codec = CODEC_CLASSES.get(name.rsplit(".", 1)[-1])
        if codec is None:
            raise ContainerError(f"unknown codec {name!r}")
    (pairs,) = struct.unpack(">i", read_exact(stream, 4))
    for _ in range(pairs * 2):
        read_text(stream)
    sync = read_exact(stream, SYNC_SIZE)
    return Header(key_class, value_class, codec, bool(compressed and by_block), sync, stream.tell())


def _unpack(data: bytes, codec: str) -> bytes:
    # Nothing makes no block at all in the codecs that write blocks.
    return b"" if not data and codec in ("snappy", "lz4") else decompress(data, codec)


def _block(stream: io.BufferedIOBase, codec: str) -> Iterator[tuple[bytes, bytes]]:
    n = read_vlong(stream)

    def part() -> io.BytesIO:
        data = read_exact(stream, read_vlong(stream))
        return io.BytesIO(_unpack(data, codec))

    key_lengths, keys, value_lengths, values = (part() for _ in range(4))
    for _ in range(n):
        yield read_exact(keys, read_vlong(key_lengths)), read_exact(values, read_vlong(value_lengths))
    if keys.read(1) or values.read(1):
        raise ContainerError("a block holds more than its records")


def records_from(stream: io.BufferedIOBase, header: Header, end: int | None = None) -> Iterator[tuple[bytes, bytes]]:
    """Keys and values from the current position, a sync point, to the first sync marker at ``end`` or later."""
    while True:
        start = stream.tell()
        head = stream.read(4)
        if not head:
            return
        if len(head) < 4:
            raise ContainerError("the file ends within a record")
        if head == SYNC_ESCAPE:
            if read_exact(stream, SYNC_SIZE) != header.sync:
                raise ContainerError(f"bad sync marker at {start}")
            if end is not None and start >= end:
                return
            if header.by_block:
                yield from _block(stream, header.codec)
            continue
        if header.by_block:
            raise ContainerError(f"no sync marker before the block at {start}")
        length, key_length = struct.unpack(">ii", head + read_exact(stream, 4))
        if not 0 <= key_length <= length:
            raise ContainerError(f"bad record length at {start}")
        key, value = read_exact(stream, key_length), read_exact(stream, length - key_length)
        yield key, _unpack(value, header.codec) if header.codec else value


# Pieces of files --------------------------------------------------------------------------------

_PIECES_SCHEMA = "path string, header binary, piece binary, error string"


def _cut(piece_bytes: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
                data = content.as_py() or b""
                try:
                    header = read_header(io.BytesIO(data))
                except ValueError as error:
                    yield pa.RecordBatch.from_pylist([{"path": path, "header": b"", "piece": b"", "error": str(error)}])
                    continue
                start, marker = header.end, SYNC_ESCAPE + header.sync
                while start < len(data):
                    end = data.find(marker, start + piece_bytes)
                    end = len(data) if end < 0 else end
                    columns = [pa.array([path]), pa.array([data[: header.end]]), pa.array([data[start:end]]), pa.array([None], pa.string())]
                    yield pa.RecordBatch.from_arrays(columns, names=["path", "header", "piece", "error"])
                    start = end

    return cut


def cut_files(files: DataFrame, piece_bytes: int = DEFAULT_PIECE_BYTES) -> DataFrame:
    """Pieces of about ``piece_bytes`` of the files in ``files(path, content)``, dealt evenly to tasks.

    Every piece starts at a sync point and carries the file's header.  A file with a damaged
    header gives one row with its ``error``; a file without records gives none.
    """
    ship_package(files.sparkSession)
    pieces = files.select("path", "content").mapInArrow(_cut(piece_bytes), _PIECES_SCHEMA)
    return pieces.repartition(F.col("path"), F.xxhash64("piece"))


def decode_pieces(pieces: DataFrame, fields: pa.Schema, rows_of: Callable[[Header, bytes, bytes], list[tuple]], schema: str) -> DataFrame:
    """``path``, the ``fields`` that ``rows_of`` makes of each record, and ``error``, null but for unreadable pieces."""
    arrow = pa.schema([("path", pa.string()), *fields, ("error", pa.string())])

    def table(path: str, rows: list[tuple], error: str | None = None) -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True)) if rows else [[None]] * len(fields)
        n = max(len(rows), 1)
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip([[path] * n, *columns, [error] * n], arrow.types, strict=True)], schema=arrow
        )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, head, piece, error in zip(*(batch.column(c) for c in ("path", "header", "piece", "error")), strict=True):
                path, error, rows, size = path.as_py(), error.as_py(), [], 0
                try:
                    if error:
                        raise ContainerError(error)
                    header = read_header(io.BytesIO(head.as_py()))
                    for key, value in records_from(io.BytesIO(piece.as_py()), header):
                        rows += rows_of(header, key, value)
                        size += len(key) + len(value)
                        if size > 4 << 20 and rows:
                            yield table(path, rows)
                            rows, size = [], 0
                    if rows:
                        yield table(path, rows)
                except (ValueError, struct.error) as failure:
                    yield table(path, [], str(failure) or type(failure).__name__)

    return pieces.mapInArrow(decode, f"path string, {schema}, error string")


def split_decoded_files(decoded: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Store decoded rows at ``path`` and part them: the rows of whole files, and ``(path, error)`` of the others.

    All pieces of a file are stored before any is judged, so one damaged piece keeps out the whole file.
    """
    decoded.withColumn("damaged", F.col("error").isNotNull()).write.partitionBy("damaged").parquet(path)
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in decoded.schema)}, damaged boolean"
    rows = decoded.sparkSession.read.schema(schema).parquet(path)
    bad = rows.filter("damaged").groupBy("path").agg(F.min("error").alias("error"))
    few, _ = checked_broadcast(bad.select("path"))
    return rows.filter("not damaged").drop("damaged", "error").join(few, "path", "left_anti"), bad
