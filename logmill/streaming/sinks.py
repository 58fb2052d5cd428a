"""Exactly-once output for micro-batch streams, and running a stream to completion.

Every micro-batch writes into its own folder ``batch_id=<n>`` with overwrite.
Spark re-runs a batch that did not commit with the same id and the same
input, so a re-run replaces that folder instead of adding to the output:
after a stop and restart, no row is lost or doubled.  Reading the output
folder gives the union of all committed batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery


def batch_folder(root: str, batch_id: int) -> str:
    """Folder holding the output of one micro-batch."""
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Replace the output of micro-batch ``batch_id`` under ``root`` with ``df`` (Parquet)."""
    df.write.mode("overwrite").parquet(batch_folder(root, batch_id))


def prepare_output(spark: SparkSession, root: str, schema: str) -> None:
    """Create ``root`` with an empty batch, so it reads as an empty table before any batch commits."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(batch_folder(root, -1))


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Union of every micro-batch written under ``root`` (see :func:`prepare_output`)."""
    return spark.read.schema(schema).parquet(root).drop("batch_id")


def replace_partitions(df: DataFrame, path: str, by: str) -> None:
    """Replace those partitions of the table at ``path`` that ``df`` has rows for; the others stay."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(by).parquet(path)


def file_stream(
    spark: SparkSession, path: str, schema: str, fmt: str = "parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of the rows of files arriving under ``path`` (a folder or a glob)."""
    reader: DataStreamReader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def run_available(
    stream: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    output_mode: str = "append",
) -> StreamingQuery:
    """Process everything available now, in micro-batches, then stop; progress is checkpointed."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(handle_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
