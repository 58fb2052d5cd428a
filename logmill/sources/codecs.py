"""Whole-file decompression for log archives, run inside executor tasks.

These helpers turn one file's bytes into text lines.  They are only used
where Spark's own text reader cannot help: the file's bytes already sit in a
table column, or the file name does not carry the codec's extension.

Codecs:

* ``gzip`` - one or more gzip members;
* ``bzip2`` - bzip2 streams;
* ``deflate`` - a zlib stream (what Hadoop's ``DefaultCodec`` writes);
* ``snappy`` and ``lz4`` - Hadoop's block framing: per block a 4-byte big-endian
  uncompressed length, then chunks of a 4-byte big-endian compressed length and
  that many bytes of raw compressed data, until the block is complete;
* ``none`` - plain text.
"""

from __future__ import annotations

import bz2
import codecs as _text_codecs
import gzip
import re
import struct
import zlib
from collections.abc import Iterator

import pyarrow as pa

# File-name extensions and the codec each one means.
EXTENSION_CODECS = {
    ".gz": "gzip",
    ".bz2": "bzip2",
    ".deflate": "deflate",
    ".snappy": "snappy",
    ".lz4": "lz4",
    ".log": "none",
}

CODECS = ("gzip", "bzip2", "deflate", "snappy", "lz4", "none")

_LINE_BREAK = re.compile(r"\r\n|\r|\n")


class DecodeError(ValueError):
    """A file that cannot be decoded completely."""


def codec_for_path(path: str, default: str = "gzip") -> str:
    """The codec a path's extension names, or ``default`` when it names none."""
    name = path.rsplit("/", 1)[-1]
    dot = name.rfind(".")
    if dot > 0:
        codec = EXTENSION_CODECS.get(name[dot:].lower())
        if codec is not None:
            return codec
    return default


def snappy_raw_length(chunk: bytes) -> int:
    # A raw snappy chunk starts with its uncompressed length as a little-endian varint.
    result = 0
    shift = 0
    for i, byte in enumerate(chunk[:5]):
        result |= (byte & 0x7F) << shift
        if byte < 0x80:
            return result
        shift += 7
    raise DecodeError("bad snappy chunk header")


def _block_framed(data: bytes, codec: str) -> bytes:
    arrow_codec = pa.Codec("snappy" if codec == "snappy" else "lz4_raw")
    out = []
    pos = 0
    end = len(data)
    while pos < end:
        if pos + 4 > end:
            raise DecodeError("truncated block header")
        (block_len,) = struct.unpack_from(">I", data, pos)
        pos += 4
        produced = 0
        while produced < block_len:
            if pos + 4 > end:
                raise DecodeError("truncated chunk header")
            (chunk_len,) = struct.unpack_from(">I", data, pos)
            pos += 4
            if pos + chunk_len > end:
                raise DecodeError("truncated chunk")
            chunk = data[pos : pos + chunk_len]
            pos += chunk_len
            if codec == "snappy":
                size = snappy_raw_length(chunk)
            else:
                size = block_len - produced
            try:
                piece = arrow_codec.decompress(chunk, decompressed_size=size, asbytes=True)
            except (OSError, ValueError, pa.ArrowException) as exc:
                raise DecodeError(f"corrupt {codec} chunk: {exc}") from exc
            produced += len(piece)
            out.append(piece)
        if produced != block_len:
            raise DecodeError("block length mismatch")
    return b"".join(out)


def decompress(data: bytes, codec: str) -> bytes:
    """Decompress a whole file's bytes; raise :class:`DecodeError` unless it decodes completely."""
    if codec == "none":
        return data
    if not data:
        raise DecodeError(f"empty {codec} file")
    try:
        if codec == "gzip":
            return gzip.decompress(data)
        if codec == "bzip2":
            return bz2.decompress(data)
        if codec == "deflate":
            stream = zlib.decompressobj()
            out = stream.decompress(data) + stream.flush()
            if not stream.eof:
                raise DecodeError("truncated zlib stream")
            return out
        if codec in ("snappy", "lz4"):
            return _block_framed(data, codec)
    except DecodeError:
        raise
    except (OSError, EOFError, ValueError, zlib.error) as exc:
        raise DecodeError(f"{type(exc).__name__}: {exc}") from exc
    raise DecodeError(f"unknown codec {codec!r}")


def split_lines(text: str) -> list[str]:
    """Lines ending at LF, CRLF or a lone CR; a final terminator adds no empty line."""
    if not text:
        return []
    lines = _LINE_BREAK.split(text)
    if lines[-1] == "":
        lines.pop()
    return lines


def decode_lines(data: bytes, codec: str) -> list[str]:
    """Decompress, decode UTF-8 (invalid bytes become U+FFFD) and split into lines."""
    return split_lines(decompress(data, codec).decode("utf-8", errors="replace"))


def compress_block_framed(data: bytes, codec: str, block_size: int = 256 * 1024) -> bytes:
    """Hadoop block framing of ``data`` with raw ``snappy`` or ``lz4`` chunks (one chunk per block)."""
    arrow_codec = pa.Codec("snappy" if codec == "snappy" else "lz4_raw")
    out = []
    for start in range(0, len(data), block_size):
        block = data[start : start + block_size]
        chunk = arrow_codec.compress(block, asbytes=True)
        out.append(struct.pack(">II", len(block), len(chunk)))
        out.append(chunk)
    return b"".join(out)


def compress(data: bytes, codec: str) -> bytes:
    """Compress a whole file's bytes with ``codec``, in the layout :func:`decompress` reads."""
    if codec == "none":
        return data
    if codec == "gzip":
        return gzip.compress(data, mtime=0)
    if codec == "bzip2":
        return bz2.compress(data)
    if codec == "deflate":
        return zlib.compress(data)
    if codec in ("snappy", "lz4"):
        return compress_block_framed(data, codec)
    raise ValueError(f"unknown codec {codec!r}")


# ---------------------------------------------------------------------------
# Incremental decoding with bounded memory
# ---------------------------------------------------------------------------

_IN_STEP = 1 << 20
_OUT_STEP = 4 << 20
# Decoded output up to this size is kept from the first pass; larger files are checked
# in a first pass that keeps nothing, and their lines come from a second pass.
IN_MEMORY_LIMIT = 64 << 20


def _stream_members(data: bytes, new_decoder, name: str, many: bool) -> Iterator[bytes]:
    """Decompress a stream (or concatenated members when ``many``), at most a few MB per step."""
    pos = 0
    while True:
        decoder = new_decoder()
        is_bz2 = isinstance(decoder, bz2.BZ2Decompressor)
        pending = b""
        step = 1 << 12  # small at first: a short member hands back whatever it was given too much
        while not decoder.eof:
            try:
                if is_bz2:
                    chunk = b""
                    if decoder.needs_input:
                        if pos >= len(data):
                            raise DecodeError(f"truncated {name} stream")
                        chunk = data[pos : pos + step]
                        pos += len(chunk)
                        step = min(4 * step, _IN_STEP)
                    out = decoder.decompress(chunk, _OUT_STEP)
                else:
                    if not pending:
                        if pos >= len(data):
                            raise DecodeError(f"truncated {name} stream")
                        pending = data[pos : pos + step]
                        pos += len(pending)
                        step = min(4 * step, _IN_STEP)
                    out = decoder.decompress(pending, _OUT_STEP)
                    pending = decoder.unconsumed_tail
            except (OSError, EOFError, ValueError, zlib.error) as exc:
                raise DecodeError(f"{type(exc).__name__}: {exc}") from exc
            if out:
                yield out
        # The next member starts where this one left input unused.
        pos -= len(decoder.unused_data) + len(pending)
        if not many or pos >= len(data):
            return


def decompress_stream(data: bytes, codec: str) -> Iterator[bytes]:
    """Decompressed pieces of a whole file, each at most a few MB; raises :class:`DecodeError`
    (possibly after some pieces) unless the file decodes completely."""
    if codec == "none":
        for start in range(0, len(data), _OUT_STEP):
            yield data[start : start + _OUT_STEP]
        return
    if not data:
        raise DecodeError(f"empty {codec} file")
    if codec == "gzip":
        yield from _stream_members(data, lambda: zlib.decompressobj(16 + zlib.MAX_WBITS), "gzip", True)
    elif codec == "bzip2":
        yield from _stream_members(data, bz2.BZ2Decompressor, "bzip2", True)
    elif codec == "deflate":
        yield from _stream_members(data, zlib.decompressobj, "deflate", False)
    elif codec in ("snappy", "lz4"):
        yield from _block_framed_stream(data, codec)
    else:
        raise DecodeError(f"unknown codec {codec!r}")


def _block_framed_stream(data: bytes, codec: str) -> Iterator[bytes]:
    arrow_codec = pa.Codec("snappy" if codec == "snappy" else "lz4_raw")
    pos, end = 0, len(data)
    while pos < end:
        if pos + 4 > end:
            raise DecodeError("truncated block header")
        (block_len,) = struct.unpack_from(">I", data, pos)
        pos += 4
        produced = 0
        while produced < block_len:
            if pos + 4 > end:
                raise DecodeError("truncated chunk header")
            (chunk_len,) = struct.unpack_from(">I", data, pos)
            pos += 4
            if pos + chunk_len > end:
                raise DecodeError("truncated chunk")
            chunk = data[pos : pos + chunk_len]
            pos += chunk_len
            size = snappy_raw_length(chunk) if codec == "snappy" else block_len - produced
            try:
                piece = arrow_codec.decompress(chunk, decompressed_size=size, asbytes=True)
            except (OSError, ValueError, pa.ArrowException) as exc:
                raise DecodeError(f"corrupt {codec} chunk: {exc}") from exc
            produced += len(piece)
            yield piece
        if produced != block_len:
            raise DecodeError("block length mismatch")


def _lines_of(pieces: Iterator[bytes]) -> Iterator[str]:
    """Lines of a stream of UTF-8 pieces (invalid bytes become U+FFFD), split at LF, CRLF, CR."""
    decoder = _text_codecs.getincrementaldecoder("utf-8")(errors="replace")
    pending = ""
    for piece in pieces:
        pending += decoder.decode(piece)
        # A CR at the end may be the first half of a CRLF: hold it back with its line.
        hold_cr = pending.endswith("\r")
        parts = _LINE_BREAK.split(pending[:-1] if hold_cr else pending)
        pending = parts.pop() + ("\r" if hold_cr else "")
        yield from parts
    pending += decoder.decode(b"", final=True)
    yield from split_lines(pending)


def iter_decoded_lines(data: bytes, codec: str, in_memory_limit: int = IN_MEMORY_LIMIT) -> Iterator[str]:
    """Lines of a whole file, with memory bounded by ``in_memory_limit`` of decoded bytes.

    Raises :class:`DecodeError` before yielding anything unless the file decodes completely.
    """
    kept: list[bytes] = []
    size = 0
    for piece in decompress_stream(data, codec):
        size += len(piece)
        if size > in_memory_limit:
            kept = []
            break
        kept.append(piece)
    else:
        yield from _lines_of(iter(kept))
        return
    for _piece in decompress_stream(data, codec):
        pass
    yield from _lines_of(decompress_stream(data, codec))


class CompressingWriter:
    """Write a file in ``codec`` incrementally to a binary stream, in the layout :func:`decompress` reads."""

    def __init__(self, stream, codec: str, block_size: int = 256 * 1024) -> None:
        if codec not in CODECS:
            raise ValueError(f"unknown codec {codec!r}")
        self.stream = stream
        self.codec = codec
        self.block_size = block_size
        self.pending = bytearray()
        self.written = 0
        if codec == "gzip":
            self._z = zlib.compressobj(zlib.Z_DEFAULT_COMPRESSION, zlib.DEFLATED, 16 + zlib.MAX_WBITS)
        elif codec == "deflate":
            self._z = zlib.compressobj()
        elif codec == "bzip2":
            self._z = bz2.BZ2Compressor()
        else:
            self._z = None

    def _emit(self, data: bytes) -> None:
        if data:
            self.stream.write(data)
            self.written += len(data)

    def write(self, data: bytes) -> None:
        if self.codec == "none":
            self._emit(data)
        elif self._z is not None:
            self._emit(self._z.compress(data))
        else:
            self.pending += data
            while len(self.pending) >= self.block_size:
                block = bytes(self.pending[: self.block_size])
                del self.pending[: self.block_size]
                self._emit(compress_block_framed(block, self.codec, self.block_size))

    def close(self) -> None:
        if self._z is not None:
            self._emit(self._z.flush())
        elif self.codec in ("snappy", "lz4") and self.pending:
            self._emit(compress_block_framed(bytes(self.pending), self.codec, self.block_size))
            self.pending = bytearray()
