"""Blocks of compressed files: borders, line numbers, and lines put together from several tasks."""

from __future__ import annotations

import bz2
import random
import re

import pytest
from conftest import rows_of, tables_dir

from logmill.plans.archives import archive_block_index_job, archive_lines_by_block, decompress_archives_job
from logmill.sources.blocks import blocks_of
from logmill.sources.codecs import DecodeError, codec_for_path, compress_block_framed, decompress, split_lines

SCHEMA = "path string, modification_time timestamp, length long, content binary"


def _text(seed, size):
    rng = random.Random(seed)
    ends = ["\n", "\r\n", "\r", "\n\n", "\r\r\n"]
    out = []
    while sum(map(len, out)) < size:
        out.append("".join(rng.choices("abcdé \U0001d49c", k=rng.choice([0, 3, 40, 2000]))) + rng.choice(ends))
    return "".join(out)


@pytest.fixture(scope="module")
def files():
    long = _text(1, 350_000).encode()
    return {
        "long.bz2": bz2.compress(long, 1),
        "two.bz2": bz2.compress(long[:150_001], 1) + bz2.compress(long[150_001:], 9),
        "tiny.snappy": compress_block_framed(_text(2, 3000).encode(), "snappy", 7),
        "tiny.lz4": compress_block_framed(_text(3, 3000).encode() + b"no end", "lz4", 5),
        "crlf.lz4": compress_block_framed(b"ab\r\ncd\r\n\r\n", "lz4", 3),
        "nothing.bz2": bz2.compress(b""),
    }


def test_blocks_decode_alone(files):
    for path, data in files.items():
        codec = codec_for_path(path)
        blocks = list(blocks_of(data, codec))
        assert b"".join(decompress(block, codec) for _, block in blocks) == decompress(data, codec)
        assert len(blocks) >= 3 or len(data) < 100
        for cut in (0, 1, len(data) // 2, len(data) - 1):
            with pytest.raises(DecodeError):
                for _, block in blocks_of(data[:cut], codec):
                    decompress(block, codec)
                if codec != "bzip2" and cut in [start // 8 for start, _ in blocks]:
                    raise DecodeError("cut between two blocks, which nothing can tell")


def test_lines_read_by_block_equal_those_of_whole_files(spark, scratch_dir, files):
    damaged = bytearray(files["long.bz2"])
    damaged[len(damaged) // 2] ^= 1
    rows = [*files.items(), ("damaged.bz2", bytes(damaged)), ("empty.lz4", b""), ("other.gz", b"x")]
    spark.createDataFrame([(p, None, len(c), c) for p, c in rows], SCHEMA).write.parquet(f"{scratch_dir}/log_archives.parquet")
    index = archive_block_index_job(spark, scratch_dir, f"{scratch_dir}/index", f"{scratch_dir}/bad")
    assert {r.path for r in spark.read.parquet(f"{scratch_dir}/bad").collect()} == {"damaged.bz2", "empty.lz4"}
    texts = {p: decompress(c, codec_for_path(p)) for p, c in files.items()}
    lines = {p: split_lines(t.decode("utf-8", "replace")) for p, t in texts.items()}
    for path, text in texts.items():
        blocks = index.filter(index.path == path).orderBy("start_bit").collect()
        starts = [0] * bool(text) + [m.end() for m in re.finditer(rb"\r\n|\r|\n", text) if m.end() < len(text)]
        at = 0
        for b in blocks:
            inside = [i for i, s in enumerate(starts, 1) if at <= s < at + b.text_bytes]
            assert (b.n_lines, b.first_line) == (len(inside), inside[0] if inside else None)
            at += b.text_bytes
        assert at == len(text)
    read = archive_lines_by_block(spark, scratch_dir, f"{scratch_dir}/index")
    assert rows_of(read) == {(p, i, line): 1 for p, found in lines.items() for i, line in enumerate(found, 1)}


def test_archives_by_block_equal_the_decompressed_ones(spark, scratch_dir):
    archive_block_index_job(spark, tables_dir("odd"), f"{scratch_dir}/index")
    whole = decompress_archives_job(spark, tables_dir("odd")).filter(r"path rlike '\\.(bz2|snappy|lz4)$'")
    assert rows_of(archive_lines_by_block(spark, tables_dir("odd"), f"{scratch_dir}/index")) == rows_of(whole)
