"""Export SequenceFiles: header, records and splits."""

from __future__ import annotations

import io

import pytest
from conftest import rows_of, tables_dir

from logmill.sources.container import read_vlong, write_text, write_vlong
from logmill.sources.table_export import (
    ExportFormatError,
    encode_header,
    encode_record,
    export_cells,
    iter_records,
    read_header,
    read_table_export,
    write_table_export,
)


@pytest.mark.parametrize("value", [0, 1, -1, 127, -112, 128, -113, 300, -300, 2**31, -(2**40), 2**62])
def test_variable_length_integers_round_trip(value):
    assert read_vlong(io.BytesIO(write_vlong(value))) == value


def test_records_are_read_once_whatever_the_split_points():
    sync = bytes(range(16))
    body = bytearray(encode_header(sync))
    header_end = len(body)
    keys = []
    for i in range(60):
        if i % 7 == 3:
            body += b"\xff\xff\xff\xff" + sync
        key = f"row{i}".encode()
        keys.append(key)
        body += encode_record(key, [(b"d", b"q", i, "Put", b"v" * (i * 13))])
    data = bytes(body)
    header = read_header(io.BytesIO(data))
    assert header.end == header_end and header.sync == sync
    for split in (1, 5, 40, 97, 1000, len(data)):
        got = []
        for start in range(0, len(data), split):
            for key, _value in iter_records(io.BytesIO(data), header, start, min(start + split, len(data))):
                got.append(key[4:])
        assert got == keys, split


def test_foreign_files_and_unknown_codecs_are_rejected():
    with pytest.raises(ExportFormatError, match="not a container file"):
        read_header(io.BytesIO(b"PAR1...."))
    plain = encode_header(bytes(16))
    unknown = plain[:-22] + b"\x01\x00" + write_text("org.example.UnknownCodec") + plain[-20:]
    with pytest.raises(ExportFormatError, match="UnknownCodec"):
        read_header(io.BytesIO(unknown))


@pytest.mark.parametrize("split_bytes", [1 << 30, 4096, 333])
def test_export_files_decode_to_the_table_cells(spark, scratch_dir, split_bytes):
    rows = spark.read.parquet(f"{tables_dir('odd')}/page_export.parquet")
    written = write_table_export(rows.repartition(3), f"{scratch_dir}/export").collect()
    assert sum(r.records for r in written) == rows.count()
    got = read_table_export(spark, f"{scratch_dir}/export", split_bytes=split_bytes)
    assert rows_of(got) == rows_of(export_cells(rows))
