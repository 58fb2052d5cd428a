"""Page-export cells: flattening, version resolution, merging and the binary container."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows, rows_of, tables_dir

from logmill.operators.cells import explode_cells, latest_visible, merge_cells
from logmill.plans import exports
from logmill.sources.cellcodec import decode_result, encode_result
from logmill.sources.sequence import read_sequence_file, write_sequence_file

PAGE_SCHEMA = (
    "row_key BINARY, cells ARRAY<STRUCT<family: BINARY, qualifier: BINARY, ts: BIGINT, cell_type: STRING, value: BINARY>>"
)

ROWS = [
    (b"r1", [(b"d", b"title", 200, "Put", b"new"), (b"d", b"title", 100, "Put", b"old"), (b"m", b"", 100, "Put", b"")]),
    (b"\xff\x00", [(b"d", b"title", 100, "Put", b"\x80")]),
    (b"r2", [(b"d", b"body", 300, "DeleteColumn", b""), (b"d", b"body", 300, "Put", b"x"), (b"d", b"lang", 50, "Put", b"en")]),
    (b"r3", []),
]


def pages(spark):
    return spark.createDataFrame(ROWS, PAGE_SCHEMA)


def test_explode_keeps_every_cell(spark):
    cells = explode_cells(pages(spark)).collect()
    assert len(cells) == 7
    assert {bytes(c.row_key) for c in cells} == {b"r1", b"\xff\x00", b"r2"}


def test_latest_visible_hides_deleted_versions(spark):
    got = {(bytes(r.row_key), bytes(r.qualifier)): (r.ts, bytes(r.value)) for r in latest_visible(explode_cells(pages(spark))).collect()}
    assert got == {
        (b"r1", b"title"): (200, b"new"),
        (b"r1", b""): (100, b""),
        (b"\xff\x00", b"title"): (100, b"\x80"),
        (b"r2", b"lang"): (50, b"en"),
    }


def test_merge_is_idempotent(spark):
    cells = explode_cells(pages(spark))
    once = rows_of(merge_cells(cells))
    assert rows_of(merge_cells(cells.unionAll(cells))) == once


def test_cell_codec_round_trip():
    cells = [(b"d", b"t", 1798011511038, "Put", b"v" * 70000), (b"m", b"", -5, "DeleteColumn", b"")]
    decoded = decode_result(encode_result(b"row", cells))
    assert [(f, q, ts, t, v) for _r, f, q, ts, t, v in decoded] == cells


def test_sequence_file_round_trip_across_splits(spark, scratch_dir):
    df = pages(spark).repartition(2)
    write_sequence_file(df, f"{scratch_dir}/seq")
    back = read_sequence_file(spark, f"{scratch_dir}/seq", min_splits=6)
    assert rows_of(back) == rows_of(pages(spark))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_export_jobs_match_their_sql(spark, scale):
    d = tables_dir(scale)
    assert_same_rows(exports.page_export_dump_job(spark, d), exports.EXPORTED_CELLS_SQL, scale)
    assert_same_rows(exports.latest_page_cells(spark, d), exports.LATEST_VISIBLE_CELLS_SQL, scale)
    assert_same_rows(exports.sequence_file_round_trip(spark, d), exports.EXPORTED_ROWS_SQL, scale)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_page_changes_match_their_sql(spark, scale):
    d = tables_dir(scale)
    assert_same_rows(exports.page_changes_job(spark, d), exports.NOVEMBER_PAGE_CHANGES_SQL, scale)
    moments = ("2026-12-01T00:00:00Z", "2026-11-01T00:00:00Z")
    swapped = exports.page_changes_job(spark, d, *moments).select("row_key", "family", "qualifier", "new_value", "old_value")
    assert_same_rows(swapped, exports.NOVEMBER_PAGE_CHANGES_SQL, scale)
    assert exports.page_changes_job(spark, d, moments[0], moments[0]).isEmpty()
