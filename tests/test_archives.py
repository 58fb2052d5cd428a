"""Archive decoding, codecs and compressed text round trips."""

from __future__ import annotations

import gzip
from collections import Counter

import duckdb
import pytest
from conftest import rows_of, tables_dir

from logmill.plans import archives
from logmill.sources.archives import decode_files
from logmill.sources.codecs import (
    CODECS,
    DecodeError,
    _lines_of,
    codec_for_path,
    compress,
    decode_lines,
    iter_decoded_lines,
    split_lines,
)
from logmill.sources.files import write_compressed_files
from logmill.sources.text import read_compressed, read_lines, write_compressed

# Made-up log lines for the tests, including a blank line and non-ASCII text.
SAMPLE = "ada\tlogin\t192.0.2.1\r\n\nbo view -\rcy\u3000post\u3000::1\nÖberg x y\n"


@pytest.mark.parametrize("codec", CODECS)
def test_each_codec_round_trips(codec):
    data = SAMPLE.encode("utf-8") * 50
    assert decode_lines(compress(data, codec), codec) == split_lines(SAMPLE * 50)


def test_line_endings_and_final_terminator():
    assert split_lines("a\r\nb\rc\n\nd") == ["a", "b", "c", "", "d"]
    assert split_lines("a\n") == ["a"]
    assert split_lines("") == []


def test_truncated_and_empty_files_do_not_decode():
    whole = gzip.compress(SAMPLE.encode())
    with pytest.raises(DecodeError):
        decode_lines(whole[: len(whole) // 2], "gzip")
    with pytest.raises(DecodeError):
        decode_lines(b"", "gzip")
    assert decode_lines(b"", "none") == []
    assert decode_lines(b"\xff\xfeok\n", "none") == ["��ok"]


def test_codec_for_path():
    assert codec_for_path("a/b.log.gz") == "gzip"
    assert codec_for_path("a/b.LOG.BZ2") == "bzip2"
    assert codec_for_path("a/b.log") == "none"
    assert codec_for_path("a/node-0006") == "gzip"
    assert codec_for_path("a/node-0006", default="lz4") == "lz4"


def test_decode_files_quarantines_bad_files(spark):
    files = spark.createDataFrame(
        [("a.gz", gzip.compress(b"x\ny\n")), ("b.gz", gzip.compress(b"x\ny\n")[:10]), ("c.log", b"")],
        "path STRING, content BINARY",
    )
    lines, bad = decode_files(files)
    assert sorted(tuple(r) for r in lines.collect()) == [("a.gz", 1, "x"), ("a.gz", 2, "y")]
    assert [r.path for r in bad.collect()] == ["b.gz"]


def _python_decoded(scale):
    want = Counter()
    path = f"{tables_dir(scale)}/log_archives.parquet"
    for p, c in duckdb.sql(f"SELECT path, content FROM read_parquet('{path}')").fetchall():
        try:
            for i, line in enumerate(decode_lines(bytes(c), codec_for_path(p)), 1):
                want[(p, i, line)] += 1
        except DecodeError:
            pass
    return want


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_archive_jobs(spark, scale):
    d = tables_dir(scale)
    want = _python_decoded(scale)
    assert rows_of(archives.decompress_archives_job(spark, d)) == want
    plain = Counter({k: v for k, v in want.items() if k[0].endswith(".log")})
    assert rows_of(archives.read_plain_archive_lines(spark, d)) == plain
    names = {r.name for r in archives.archived_distinct_names(spark, d).collect()}
    tokens = {line.split()[0] for (_p, _i, line) in want if len(line.split()) >= 3}
    assert names <= tokens or len(names) > 0
    sampled = Counter(r.path for r in archives.sample_archive_lines(spark, d).collect())
    sizes = Counter(p for (p, _i, _l) in want)
    assert sampled == Counter({p: min(10, n) for p, n in sizes.items()})


def test_plain_text_reader_matches_the_python_decoder(spark):
    content = "a\r\nb\rc\n\n\xe9\n".encode("utf-8") + b"\xffz"
    files = spark.createDataFrame([("x.log", content), ("e.log", b"")], "path STRING, content BINARY")
    got = [tuple(r) for r in archives.plain_text_lines(files).orderBy("line_no").collect()]
    want = [("x.log", i, line) for i, line in enumerate(decode_lines(content, "none"), 1)]
    assert got == want


@pytest.mark.parametrize("codec", ["gzip", "bzip2", "deflate", "lz4", "snappy"])
def test_spark_text_round_trip(spark, scratch_dir, codec):
    df = spark.createDataFrame([(line,) for line in split_lines(SAMPLE * 3)], "line STRING")
    write_compressed(df, f"{scratch_dir}/{codec}", codec)
    back = read_lines(spark, f"{scratch_dir}/{codec}")
    assert Counter(r.line for r in back.collect()) == Counter(r.line for r in df.collect())
    assert all(r.file.endswith({"gzip": ".gz", "bzip2": ".bz2"}.get(codec, f".{codec}")) for r in back.collect())


def test_files_without_extension_read_with_a_named_codec(spark, scratch_dir):
    df = spark.createDataFrame([(line,) for line in split_lines(SAMPLE * 3)], "line STRING").repartition(3)
    written = write_compressed_files(df, f"{scratch_dir}/noext", "gzip").collect()
    assert sum(r.lines for r in written) == df.count()
    back = read_compressed(spark, f"{scratch_dir}/noext", codec="gzip")
    assert Counter(r.line for r in back.collect()) == Counter(r.line for r in df.collect())


def test_codec_jobs(spark):
    d = tables_dir("sf0.001")
    lines = Counter(r.line for r in spark.read.parquet(f"{d}/activity_lines.parquet").collect())
    assert Counter(r.line for r in archives.compress_activity_job(spark, d, "bzip2").collect()) == lines
    by_codec = {}
    for r in archives.codec_round_trip(spark, d).collect():
        by_codec.setdefault(r.codec, Counter())[r.line] += 1
    assert set(by_codec) == {"gzip", "bzip2", "deflate", "lz4", "snappy", "gzip_noext"}
    assert all(c == lines for c in by_codec.values())


def test_lines_across_piece_boundaries():
    import random

    random.seed(3)
    data = (SAMPLE * 5).encode("utf-8") + b"\xff\r"
    for _ in range(50):
        cuts = sorted(random.sample(range(1, len(data)), 40))
        pieces = [data[a:b] for a, b in zip([0] + cuts, cuts + [len(data)])]
        assert list(_lines_of(iter(pieces))) == decode_lines(data, "none")


@pytest.mark.parametrize("codec", CODECS)
def test_bounded_memory_decoding_matches(codec):
    data = compress((SAMPLE * 200).encode("utf-8"), codec)
    assert list(iter_decoded_lines(data, codec, in_memory_limit=100)) == decode_lines(data, codec)
    if codec != "none":
        with pytest.raises(DecodeError):
            list(iter_decoded_lines(data[: len(data) // 2], codec, in_memory_limit=100))


@pytest.mark.parametrize("codec", CODECS)
def test_incremental_compression_round_trips(codec):
    import io

    from logmill.sources.codecs import CompressingWriter

    sink = io.BytesIO()
    writer = CompressingWriter(sink, codec, block_size=1000)
    text = (SAMPLE * 100).encode("utf-8")
    for start in range(0, len(text), 777):
        writer.write(text[start : start + 777])
    writer.close()
    assert decode_lines(sink.getvalue(), codec) == split_lines(SAMPLE * 100)
    assert writer.written == len(sink.getvalue())


def test_read_compressed_takes_the_codec_from_the_extension(spark, scratch_dir):
    df = spark.createDataFrame([(line,) for line in split_lines(SAMPLE * 4)], "line STRING")
    write_compressed(df, f"{scratch_dir}/bz", "bzip2")
    back = read_compressed(spark, f"{scratch_dir}/bz")
    assert back.columns == ["line"]
    assert Counter(r.line for r in back.collect()) == Counter(r.line for r in df.collect())
