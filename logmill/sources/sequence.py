"""Page-table rows stored in Hadoop SequenceFiles, and read back across splits.

Records are ``BytesWritable`` pairs: the key is the row key, the value the
row's cells in the wire encoding of :mod:`logmill.sources.cellcodec`.
SequenceFiles carry sync markers, so Hadoop's reader splits one file into
several tasks wherever the split points fall; each record is read by exactly
one of them.  Spark has no DataFrame reader for the format, so the edge goes
through the RDD API; the DataFrame is rebuilt straight after.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logmill.session import make_folder, require_new, ship_package
from logmill.sources.cellcodec import decode_result, encode_result

CELLS_SCHEMA = (
    "row_key BINARY, cells ARRAY<STRUCT<family: BINARY, qualifier: BINARY, ts: BIGINT, cell_type: STRING, value: BINARY>>"
)

_BYTES_WRITABLE = "org.apache.hadoop.io.BytesWritable"


def _encode(row) -> tuple[bytearray, bytearray]:
    cells = [(bytes(c["family"]), bytes(c["qualifier"]), int(c["ts"]), c["cell_type"], bytes(c["value"])) for c in row["cells"]]
    return bytearray(row["row_key"]), bytearray(encode_result(bytes(row["row_key"]), cells))


def _decode(pair) -> tuple[bytes, list[tuple[bytes, bytes, int, str, bytes]]]:
    key, value = pair
    cells = [(family, qualifier, ts, cell_type, val) for _row, family, qualifier, ts, cell_type, val in decode_result(bytes(value))]
    return bytes(key), cells


def write_sequence_file(rows: DataFrame, path: str) -> None:
    """Write ``row_key, cells`` rows as SequenceFile records, one file per partition."""
    ship_package(rows.sparkSession)
    if rows.isEmpty():  # the writer takes the record classes from the first row
        require_new(rows.sparkSession, path)
        make_folder(rows.sparkSession, path)
        return
    rows.select("row_key", "cells").rdd.map(_encode).saveAsSequenceFile(path)


def read_sequence_file(spark: SparkSession, path: str, min_splits: int | None = None) -> DataFrame:
    """Read records written by :func:`write_sequence_file` back as ``row_key, cells`` rows."""
    ship_package(spark)
    sc = spark.sparkContext
    pairs = sc.sequenceFile(path, _BYTES_WRITABLE, _BYTES_WRITABLE, minSplits=min_splits)
    return spark.createDataFrame(pairs.map(_decode), CELLS_SCHEMA)
