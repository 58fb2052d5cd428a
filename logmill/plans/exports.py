"""Jobs over the export of the wide-column page table."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logmill.operators.cells import changed_columns, explode_cells, latest_visible
from logmill.plans.common import output_dirs, write_quarantine
from logmill.plans.tables import page_export, page_export_files
from logmill.session import run_dir
from logmill.sources.container import DEFAULT_PIECE_BYTES, cut_files, decode_pieces, split_decoded_files
from logmill.sources.sequence import read_sequence_file, write_sequence_file
from logmill.sources.table_export import load_export_files

# Every cell of every exported row.
EXPORTED_CELLS_SQL = """SELECT row_key, c.family, c.qualifier, c.ts, c.cell_type, c.value
FROM page_export, unnest(cells) AS t(c)"""

# Per column, the newest Put whose ts exceeds every DeleteColumn ts of that column.
LATEST_VISIBLE_CELLS_SQL = """WITH cells AS (
  SELECT row_key, c.family, c.qualifier, c.ts, c.cell_type, c.value FROM page_export, unnest(cells) AS t(c)
), deletes AS (
  SELECT row_key, family, qualifier, max(ts) AS del_ts FROM cells WHERE cell_type = 'DeleteColumn'
  GROUP BY row_key, family, qualifier
)
SELECT c.row_key, c.family, c.qualifier, c.ts, c.value
FROM cells c LEFT JOIN deletes d
  ON c.row_key = d.row_key AND c.family = d.family AND c.qualifier = d.qualifier
WHERE c.cell_type = 'Put' AND (d.del_ts IS NULL OR c.ts > d.del_ts)
QUALIFY row_number() OVER (PARTITION BY c.row_key, c.family, c.qualifier ORDER BY c.ts DESC, c.value DESC) = 1"""

# Columns whose newest visible value at the end of November 2026 isn't the one at its start.
NOVEMBER_PAGE_CHANGES_SQL = """WITH cells AS (
  SELECT coalesce(row_key, ''::BLOB) AS row_key, coalesce(c.family, ''::BLOB) AS family,
         coalesce(c.qualifier, ''::BLOB) AS qualifier, c.ts, c.cell_type, coalesce(c.value, ''::BLOB) AS value
  FROM page_export, unnest(cells) AS t(c) WHERE c.ts IS NOT NULL
), moments AS (
  SELECT unnest([epoch_ms(TIMESTAMP '2026-11-01'), epoch_ms(TIMESTAMP '2026-12-01')]) AS moment
), visible AS (
  SELECT * FROM cells p JOIN moments ON p.ts <= moment
  WHERE cell_type = 'Put' AND NOT EXISTS (
    SELECT 1 FROM cells d WHERE d.cell_type = 'DeleteColumn' AND d.row_key = p.row_key AND d.family = p.family
      AND d.qualifier = p.qualifier AND d.ts >= p.ts AND d.ts <= moment)
  QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier, moment ORDER BY ts DESC, value DESC) = 1
), old AS (SELECT * FROM visible WHERE moment = epoch_ms(TIMESTAMP '2026-11-01')
), new AS (SELECT * FROM visible WHERE moment = epoch_ms(TIMESTAMP '2026-12-01'))
SELECT row_key, family, qualifier, old.value AS old_value, new.value AS new_value
FROM old FULL JOIN new USING (row_key, family, qualifier) WHERE old.value IS DISTINCT FROM new.value"""

# One row per distinct cell coordinate with its greatest value.
MERGED_CELLS_SQL = """SELECT row_key, c.family, c.qualifier, c.ts, c.cell_type, max(c.value) AS value
FROM page_export, unnest(cells) AS t(c)
GROUP BY row_key, c.family, c.qualifier, c.ts, c.cell_type"""

# The exported rows as they are.
EXPORTED_ROWS_SQL = """SELECT row_key, cells FROM page_export"""


def page_export_dump_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cell of every exported row, unfiltered and unresolved: one row per cell."""
    return explode_cells(page_export(spark, tables_dir))


def latest_page_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest visible value of each column of each exported row."""
    return latest_visible(explode_cells(page_export(spark, tables_dir)))


def page_changes_job(
    spark: SparkSession, tables_dir: str, since: str = "2026-11-01T00:00:00Z", until: str = "2026-12-01T00:00:00Z"
) -> DataFrame:
    """What changed in the page table from ``since`` to ``until``: each changed column with its old and new value."""
    moments = [F.unix_millis(F.lit(t).cast("timestamp")) for t in (since, until)]
    return changed_columns(explode_cells(page_export(spark, tables_dir)), *moments)


def _signed(value: Column, start: int) -> Column:
    """Four bytes of ``value`` from ``start`` (from 1) as a signed big-endian integer."""
    unsigned = F.conv(F.hex(F.substring(value, start, 4)), 16, 10).cast("long")
    return unsigned - F.when(unsigned >= 1 << 31, F.lit(1 << 32)).otherwise(F.lit(0))


def typed_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per exported page: text, status, fetch time and outgoing links.

    Reads the visible cells.  Invalid UTF-8 becomes U+FFFD; a status that isn't 4 bytes long, or
    a fetch time that isn't 8 bytes long or can't be a timestamp, is null.
    """
    cells = latest_page_cells(spark, tables_dir)

    def column(family: bytes, qualifier: bytes) -> Column:
        return F.max(F.when((F.col("family") == F.lit(family)) & (F.col("qualifier") == F.lit(qualifier)), F.col("value")))

    links = F.collect_list(F.when(F.col("family") == F.lit(b"l"), F.struct("qualifier", "value")))
    pages = cells.groupBy("row_key").agg(
        column(b"d", b"title").alias("title"),
        column(b"d", b"body").alias("body"),
        column(b"d", b"lang").alias("lang"),
        column(b"m", b"status").alias("status"),
        column(b"m", b"fetched").alias("fetched"),
        F.array_sort(links).alias("links"),
    )
    text = [F.make_valid_utf8(F.col(c).cast("string")).alias(c) for c in ("title", "body", "lang")]
    millis = _signed(F.col("fetched"), 1) * (1 << 32) + F.pmod(_signed(F.col("fetched"), 5), F.lit(1 << 32))
    known = (F.octet_length("fetched") == 8) & (F.abs(millis) < (1 << 63) // 1000)
    return pages.select(
        "row_key",
        *text,
        F.when(F.octet_length("status") == 4, _signed(F.col("status"), 1)).cast("int").alias("status"),
        F.when(known, F.timestamp_millis(millis)).alias("fetched_at"),
        F.transform("links", lambda link: F.make_valid_utf8(link["value"].cast("string"))).alias("outlinks"),
    )


def sequence_file_round_trip(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, min_splits: int = 4
) -> DataFrame:
    """Store the exported rows as SequenceFile records and read them back in several splits."""
    out = out_dir or f"{run_dir(spark, 'sequence_file_round_trip')}/rows"
    write_sequence_file(page_export(spark, tables_dir), out)
    return read_sequence_file(spark, out, min_splits)


def export_files_load_job(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    quarantine_dir: str | None = None,
    piece_bytes: int = DEFAULT_PIECE_BYTES,
) -> DataFrame:
    """Load the page store's export files into one table of cells, deletes and old versions included.

    The header of a file tells how it is compressed.  Large files are cut at sync markers and decoded by
    several tasks.  A file that can't be read to its end gives no cells; it is quarantined with its
    path and error.  Returns ``path`` and the cell's columns from the new folder ``out_dir``.
    """
    out, quarantine = output_dirs(spark, "export_files_load_job", out_dir, quarantine_dir)
    cells, bad = split_decoded_files(load_export_files(page_export_files(spark, tables_dir), piece_bytes), out)
    write_quarantine(bad, quarantine)
    return cells


def container_file_records(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    quarantine_dir: str | None = None,
    piece_bytes: int = DEFAULT_PIECE_BYTES,
) -> DataFrame:
    """The raw keys and values of container files, whatever their record classes and compression.

    Returns ``path, key_class, value_class, key, value`` from the new folder ``out_dir``; files that can't be
    read to their end are quarantined whole, with path and error.
    """
    out, quarantine = output_dirs(spark, "container_file_records", out_dir, quarantine_dir)
    fields = pa.schema([("key_class", pa.string()), ("value_class", pa.string()), ("key", pa.binary()), ("value", pa.binary())])
    schema = "key_class STRING, value_class STRING, key BINARY, value BINARY"
    pieces = cut_files(page_export_files(spark, tables_dir), piece_bytes)
    decoded = decode_pieces(pieces, fields, lambda header, key, value: [(header.key_class, header.value_class, key, value)], schema)
    records, bad = split_decoded_files(decoded, out)
    write_quarantine(bad, quarantine)
    return records
