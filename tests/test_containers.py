"""Container files of every compression, written here by hand, and the export files of the page store."""

from __future__ import annotations

import struct
from collections import Counter

import pytest
from conftest import rows_of, tables_dir

from logmill.plans.exports import container_file_records, export_files_load_job
from logmill.sources.codecs import compress
from logmill.sources.container import write_text, write_vlong
from logmill.sources.table_export import encode_record

SYNC = bytes(range(100, 116))
MARKER = b"\xff\xff\xff\xff" + SYNC
CODECS = {"deflate": "DefaultCodec", "gzip": "GzipCodec", "bzip2": "BZip2Codec", "snappy": "SnappyCodec", "lz4": "Lz4Codec"}
RECORDS = [(b"", b""), (b"k", b"v" * 300), (b"\xff\xff\xff\xff", MARKER[:19]), (b"k", b"v" * 300)]
RECORDS += [(b"key%d" % i, bytes(range(i % 256)) * (i % 7)) for i in range(400)]


def _container(records, codec=None, by_block=False, key_class="org.example.Key", value_class="org.example.Value"):
    name = write_text(f"org.apache.hadoop.io.compress.{CODECS[codec]}") if codec else b""
    out = b"SEQ\x06" + write_text(key_class) + write_text(value_class) + bytes([codec is not None, by_block]) + name
    out += struct.pack(">i", 1) + write_text("made") + write_text("for a test") + SYNC
    for i in range(0, len(records), 50):
        part = records[i : i + 50]
        if by_block:
            lengths = [b"".join(write_vlong(len(r[j])) for r in part) for j in (0, 1)]
            buffers = [lengths[0], b"".join(k for k, _ in part), lengths[1], b"".join(v for _, v in part)]
            packed = [compress(b, codec) for b in buffers]
            out += MARKER + write_vlong(len(part)) + b"".join(write_vlong(len(p)) + p for p in packed)
            continue
        for key, value in part:
            value = compress(value, codec) if codec else value
            out += struct.pack(">ii", len(key) + len(value), len(key)) + key + value
        out += MARKER if i % 100 else b""
    return out


def _table(spark, folder, files):
    rows = [(path, None, len(content), content) for path, content in files.items()]
    schema = "path string, modification_time timestamp, length long, content binary"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/page_export_files.parquet")
    return folder


@pytest.mark.parametrize("piece_bytes", [1, 3000, 1 << 25])
def test_same_records_however_compressed_and_cut(spark, scratch_dir, piece_bytes):
    kinds = {"plain": (None, False)}
    for codec in CODECS:
        kinds |= {f"{codec}-values": (codec, False), f"{codec}-blocks": (codec, True)}
    files = {name: _container(RECORDS, *kind) for name, kind in kinds.items()}
    found = container_file_records(spark, _table(spark, scratch_dir, files), f"{scratch_dir}/out", piece_bytes=piece_bytes)
    expected = Counter((name, "org.example.Key", "org.example.Value", k, v) for name in files for k, v in RECORDS)
    assert rows_of(found) == expected


def test_damaged_files_are_set_aside_whole(spark, scratch_dir):
    whole = _container(RECORDS)
    files = {
        "whole": whole,
        "no records": _container([]),
        "cut": whole[:-30],
        "cut length": whole + b"\x00\x00",
        "cut blocks": _container(RECORDS, "gzip", True)[:-3],
        "empty": b"",
        "text": b"some text",
        "bad block": _container(RECORDS, "snappy", True).replace(MARKER, MARKER + b"\x05", 2),
    }
    folder = _table(spark, scratch_dir, files)
    found = container_file_records(spark, folder, f"{scratch_dir}/out", f"{scratch_dir}/bad", piece_bytes=2000)
    assert {r.path for r in found.select("path").distinct().collect()} == {"whole"}
    bad = spark.read.parquet(f"{scratch_dir}/bad").collect()
    assert {r.path for r in bad} == files.keys() - {"whole", "no records"}
    assert all(r.error for r in bad)


def test_cells_of_a_file_with_foreign_values(spark, scratch_dir):
    """A container that holds no row results is damaged as an export, though its records can be read."""
    record = encode_record(b"row", [(b"d", b"", 5, "DeleteFamily", b"")])
    n = struct.unpack(">i", record[4:8])[0]
    good = [(record[8 : 8 + n], record[8 + n :])]
    folder = _table(spark, scratch_dir, {"good": _container(good * 2), "foreign": _container(RECORDS)})
    found = export_files_load_job(spark, folder, f"{scratch_dir}/out", f"{scratch_dir}/bad")
    assert rows_of(found) == Counter({("good", b"row", b"d", b"", 5, "DeleteFamily", b""): 2})
    assert [r.path for r in spark.read.parquet(f"{scratch_dir}/bad").collect()] == ["foreign"]


def test_export_files_of_the_page_store(spark, scratch_dir):
    """Every run of exports is read, however it is compressed; only files that end too early are set aside."""
    cells = export_files_load_job(spark, tables_dir("odd"), f"{scratch_dir}/out", f"{scratch_dir}/bad", piece_bytes=500)
    files = {r.path for r in spark.read.parquet(f"{tables_dir('odd')}/page_export_files.parquet").select("path").collect()}
    bad = {r.path: r.error for r in spark.read.parquet(f"{scratch_dir}/bad").collect()}
    read = {r.path for r in cells.select("path").distinct().collect()}
    assert read and bad and not read & bad.keys()
    assert all("ends within a record" in e for e in bad.values())
    assert len(files - read - bad.keys()) == 1  # the file without records
    assert cells.filter("cell_type not in ('Put', 'Delete', 'DeleteColumn', 'DeleteFamily') or ts < 1e12").isEmpty()
    records = container_file_records(spark, tables_dir("odd"), f"{scratch_dir}/records", piece_bytes=1 << 25)
    assert records.select("path", "key").distinct().count() >= cells.select("path", "row_key").distinct().count()
