"""Separately readable blocks of compressed text files, so that many tasks decode one file.

* ``.bz2``: a block begins with a 48-bit mark, at any bit.  With a header and an end put around it, it is a whole
  bzip2 stream of its own.
* ``.snappy`` and ``.lz4``: blocks follow each other, each with its length before it.

A first pass only looks for the borders.  The blocks are then dealt to tasks and decoded there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logmill.session import ship_package
from logmill.sources.codecs import DecodeError, codec_for_path, decompress, snappy_raw_length

BLOCK_CODECS = ("bzip2", "snappy", "lz4")

# The 48-bit marks of a bzip2 block and of a stream's end.
_BLOCK_MARK, _END_MARK = 0x314159265359, 0x177245385090
_LF, _CR = 10, 13


def _bits(data: bytes, start: int, end: int) -> int:
    """The bits from ``start`` to ``end`` as a number."""
    last = -(-end // 8)
    return (int.from_bytes(data[start // 8 : last], "big") >> (8 * last - end)) & ((1 << (end - start)) - 1)


def _marks(data: bytes, mark: int) -> list[int]:
    """The bits at which a 48-bit mark begins."""
    found = []
    for shift in range(8):
        # Wherever the mark begins within a byte, five whole bytes of it follow that byte.
        inner = (mark >> shift & (1 << 40) - 1).to_bytes(5, "big") if shift else (mark & (1 << 40) - 1).to_bytes(5, "big")
        at = data.find(inner)
        while at >= 0:
            start = 8 * at - (8 - shift)
            if 0 <= start and start + 48 <= 8 * len(data) and _bits(data, start, start + 48) == mark:
                found.append(start)
            at = data.find(inner, at + 1)
    return found


def _bzip2_blocks(data: bytes) -> Iterator[tuple[int, bytes]]:
    if not data:
        raise DecodeError("empty bzip2 file")
    marks = sorted([(m, True) for m in _marks(data, _BLOCK_MARK)] + [(m, False) for m in _marks(data, _END_MARK)])
    stream, checksum, expected = 0, 0, 32
    for i, (start, is_block) in enumerate(marks):
        if expected is not None and (start != expected or not data.startswith(b"BZh", stream)):
            raise DecodeError("no bzip2 stream where one should begin")
        expected = None
        if is_block:
            if i + 1 == len(marks):
                raise DecodeError("truncated bzip2 stream")
            end = marks[i + 1][0]
            block, crc = _bits(data, start, end), _bits(data, start + 48, start + 80)
            checksum = ((checksum << 1 | checksum >> 31) & 0xFFFFFFFF) ^ crc
            size = end - start + 80
            alone = (block << 80 | _END_MARK << 32 | crc) << (-size % 8)
            yield start, b"BZh9" + alone.to_bytes(-(-size // 8), "big")
        else:
            if start + 80 > 8 * len(data) or _bits(data, start + 48, start + 80) != checksum:
                raise DecodeError("truncated or damaged bzip2 stream")
            stream, checksum = -(-(start + 80) // 8), 0
            expected = 8 * stream + 32
    if expected is None or stream != len(data):
        raise DecodeError("truncated bzip2 stream")


def _framed_blocks(data: bytes, codec: str) -> Iterator[tuple[int, bytes]]:
    if not data:
        raise DecodeError(f"empty {codec} file")
    start = 0
    while start < len(data):
        end, produced = start + 4, 0
        length = int.from_bytes(data[start:end], "big")
        while produced < length:  # a snappy block may consist of several chunks
            chunk = end + 4
            end = chunk + int.from_bytes(data[end:chunk], "big")
            if end > len(data) or end == chunk:
                raise DecodeError(f"truncated {codec} block")
            produced += snappy_raw_length(data[chunk : chunk + 5]) if codec == "snappy" else length
        if end > len(data):
            raise DecodeError(f"truncated {codec} block")
        yield 8 * start, data[start:end]
        start = end


def blocks_of(data: bytes, codec: str) -> Iterator[tuple[int, bytes]]:
    """``(start_bit, block)`` of a file; each block can be decompressed on its own."""
    return _bzip2_blocks(data) if codec == "bzip2" else _framed_blocks(data, codec)


def _list_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["path", "start_bit", "block", "error"]
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
            try:
                for start, block in blocks_of(content.as_py() or b"", codec_for_path(path)):
                    yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([start]), pa.array([block]), pa.array([None], pa.string())], names=names)
            except DecodeError as error:
                yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([0]), pa.array([b""]), pa.array([str(error)])], names=names)


def decode_blocks(files: DataFrame, fields: pa.Schema, rows_of: Callable[[int, bytes], list[tuple]], schema: str) -> DataFrame:
    """``path``, the ``fields`` that ``rows_of`` makes of each block's start and text, and ``error``.

    ``files(path, content)`` hold ``.bz2``, ``.snappy`` and ``.lz4`` files.  ``error`` is null but for one row for each
    border or block that can't be read.
    """
    ship_package(files.sparkSession)
    blocks = files.select("path", "content").mapInArrow(_list_blocks, "path string, start_bit long, block binary, error string")
    arrow = pa.schema([("path", pa.string()), *fields, ("error", pa.string())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start, block, error in zip(*batch.columns, strict=True):
                path, error, rows = path.as_py(), error.as_py(), []
                if error is None:
                    try:
                        rows = rows_of(start.as_py(), decompress(block.as_py(), codec_for_path(path)))
                    except DecodeError as failure:
                        error = str(failure)
                n = len(rows) if error is None else 1
                columns = zip(*rows, strict=True) if error is None and rows else [[None] * n] * len(fields)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip([[path] * n, *columns, [error] * n], arrow.types, strict=True)], schema=arrow)

    return blocks.repartition("path", "start_bit").mapInArrow(decode, f"path string, {schema}, error string")


def line_starts(text: bytes) -> np.ndarray:
    """Where lines start in a text, other than at its first byte; they end at LF, CRLF or a lone CR."""
    data = np.frombuffer(text, np.uint8)
    before, here = data[:-1], data[1:]
    return np.flatnonzero((before == _LF) | ((before == _CR) & (here != _LF))) + 1


_BLOCK_FIELDS = pa.schema([("start_bit", pa.int64()), ("text_bytes", pa.int64()), ("starts", pa.int64()), ("first", pa.int32()), ("last", pa.int32())])


def measure_blocks(files: DataFrame) -> DataFrame:
    """Each block's place, decoded length, line starts after its first byte, and its first and last byte."""

    def measure(start: int, text: bytes) -> list[tuple]:
        return [(start, len(text), len(line_starts(text)), text[0] if text else None, text[-1] if text else None)]

    return decode_blocks(files, _BLOCK_FIELDS, measure, "start_bit long, text_bytes long, starts long, first int, last int")


def index_blocks(measured: DataFrame) -> DataFrame:
    """``path, start_bit, text_bytes, first_line, n_lines`` from the measured blocks of whole files."""
    in_file = Window.partitionBy("path").orderBy("start_bit")
    earlier = in_file.rowsBetween(Window.unboundedPreceding, -1)
    before = F.last("last", ignorenulls=True).over(earlier)
    begins = before.isNull() | (before == _LF) | ((before == _CR) & (F.col("first") != _LF))
    counted = measured.withColumn("n_lines", F.col("starts") + F.when(F.col("first").isNotNull() & begins, 1).otherwise(0))
    first = F.coalesce(F.sum("n_lines").over(earlier), F.lit(0)) + 1
    return counted.select("path", "start_bit", "text_bytes", first.alias("next"), "n_lines").select(
        "path", "start_bit", "text_bytes", F.when(F.col("n_lines") > 0, F.col("next")).alias("first_line"), "n_lines"
    )


def _without_end(line: Column) -> Column:
    return F.regexp_replace(F.make_valid_utf8(line.cast("string")), r"(?:\r\n|\r|\n)\z", "")


def read_lines_by_block(files: DataFrame, index: DataFrame) -> DataFrame:
    """``path, line_no, line`` of ``files(path, content)``, decoded block by block in many tasks.

    ``index`` holds the blocks of :func:`index_blocks`; files without an entry there give nothing.  Only lines
    that run over a border are put together from several tasks.
    """

    def pieces(start: int, text: bytes) -> list[tuple]:
        cuts = [0, *line_starts(text).tolist(), len(text)]
        last = len(cuts) - 2
        return [(start, i - last, i in (0, last), text[cuts[i] : cuts[i + 1]]) for i in range(last + 1)] if text else []

    fields = pa.schema([("start_bit", pa.int64()), ("from_last", pa.int64()), ("at_border", pa.bool_()), ("piece", pa.binary())])
    decoded = decode_blocks(files, fields, pieces, "start_bit long, from_last long, at_border boolean, piece binary")
    # A block's last piece belongs to the last line that starts in it or before it.
    up_to = Window.partitionBy("path").orderBy("start_bit")
    last_lines = index.select("path", "start_bit", F.sum("n_lines").over(up_to).alias("last_line"))
    numbered = decoded.filter("error is null").join(last_lines, ["path", "start_bit"])
    numbered = numbered.withColumn("line_no", F.col("last_line") + F.col("from_last"))
    whole = numbered.filter("not at_border").select("path", "line_no", "piece")
    parts = F.array_sort(F.collect_list(F.struct("start_bit", "piece")))
    joined = numbered.filter("at_border").groupBy("path", "line_no").agg(parts.alias("parts"))
    joined = joined.select("path", "line_no", F.aggregate("parts.piece", F.lit(b""), lambda a, b: F.concat(a, b)).alias("piece"))
    return whole.union(joined).select("path", "line_no", _without_end(F.col("piece")).alias("line"))
