"""Streaming versions of the activity and archive jobs.

Inputs are read as streams of arriving files (by default the landed tables
themselves, in as many micro-batches as ``max_files_per_trigger`` makes).
Each job runs what is available and stops; calling it again with the same
``out_dir`` resumes from its checkpoint, so a stop at any point followed by
a restart neither loses nor doubles a row.  Outputs are Parquet folders of
committed micro-batches (see :mod:`logmill.streaming.sinks`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmill.operators.bloom import bloom_probe, bloom_shape, load_bloom, save_bloom
from logmill.operators.cells import CELL_KEY, explode_cells, merge_cells
from logmill.operators.joins import checked_broadcast, last_per_key
from logmill.plans.activity import event_time
from logmill.plans.bloom import sized_member_filter
from logmill.plans.tables import user_lines
from logmill.session import make_folder, path_exists, run_dir, session_conf
from logmill.sources.archives import decode_files_with_errors, split_decoded
from logmill.sources.records import parse_activity_lines, parse_user_lines
from logmill.streaming.sinks import (
    batch_folder,
    file_stream,
    prepare_output,
    read_batches,
    replace_partitions,
    run_available,
    write_batch,
)

LINE_SCHEMA = "file STRING, line_no BIGINT, line STRING"
ARCHIVE_TABLE_SCHEMA = "path STRING, modification_time TIMESTAMP, length BIGINT, content BINARY"
BINARY_FILE_SCHEMA = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
PAGE_SCHEMA = (
    "row_key BINARY, cells ARRAY<STRUCT<family: BINARY, qualifier: BINARY, ts: BIGINT, cell_type: STRING, value: BINARY>>"
)
ENRICHED_SCHEMA = "name STRING, age INT, state STRING, event STRING, ip_address STRING"
ACTIVITY_SCHEMA = "name STRING, event STRING, ip_address STRING"
QUARANTINE_SCHEMA = "file STRING, line_no BIGINT, line STRING, reason STRING"
ARCHIVE_LINES_SCHEMA = "path STRING, line_no BIGINT, line STRING"
ARCHIVE_QUARANTINE_SCHEMA = "path STRING, error STRING"
CELLS_SCHEMA = "row_key BINARY, family BINARY, qualifier BINARY, ts BIGINT, cell_type STRING, value BINARY"

# State for de-duplication and aggregation grows with the keys seen; RocksDB keeps it off-heap.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
}


def table_stream_path(tables_dir: str, name: str) -> str:
    """A stream path for the landed table ``name``: a glob naming its one file.

    File streams watch folders or globs, not single files; the glob matches the table's
    file only, so the table is read as one arriving file.
    """
    return f"{tables_dir.rstrip('/')}/{{{name}.parquet}}"


def _activity_source(tables_dir: str, source: str | None) -> str:
    return source or table_stream_path(tables_dir, "activity_lines")


def stream_replicated_join(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Enrich arriving activity lines with the last user profile of their name.

    The profiles (last valid user record per name) are computed by the first run and stored;
    each micro-batch joins against them, copying them to every task when they measure
    small.  A restart goes on with the same profiles.  Invalid lines go
    to ``quarantine``.  Returns the enriched records written so far.
    """
    base = out_dir or run_dir(spark, "stream_replicated_join")
    if not path_exists(spark, f"{base}/profiles/_SUCCESS"):
        users = parse_user_lines(user_lines(spark, tables_dir), keep=["file", "line_no", "name", "age", "state"])[0]
        last = last_per_key(users, "name", ["file", "line_no"]).drop("file", "line_no")
        last.write.mode("overwrite").parquet(f"{base}/profiles")
    profiles, _ = checked_broadcast(spark.read.parquet(f"{base}/profiles"))
    prepare_output(spark, f"{base}/output", ENRICHED_SCHEMA)
    prepare_output(spark, f"{base}/quarantine", QUARANTINE_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        logs, bad = parse_activity_lines(batch, keep=["name", "event", "ip_address"])
        enriched = logs.join(profiles, "name").select("name", "age", "state", "event", "ip_address")
        write_batch(enriched, f"{base}/output", batch_id)
        write_batch(bad, f"{base}/quarantine", batch_id)
        batch.unpersist()

    stream = file_stream(spark, _activity_source(tables_dir, source), LINE_SCHEMA, max_files_per_trigger=max_files_per_trigger)
    run_available(stream, handle, f"{base}/checkpoint")
    return read_batches(spark, f"{base}/output", ENRICHED_SCHEMA)


def stream_distinct_log_names(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Emit each activity name once, the first time it arrives; seen names live in checkpointed state."""
    base = out_dir or run_dir(spark, "stream_distinct_log_names")
    stream = file_stream(spark, _activity_source(tables_dir, source), LINE_SCHEMA, max_files_per_trigger=max_files_per_trigger)
    names = parse_activity_lines(stream, keep=["name"])[0].dropDuplicates(["name"])
    with session_conf(spark, **STATE_STORE):
        query = (
            names.writeStream.outputMode("append")
            .format("parquet")
            .option("path", f"{base}/output")
            .option("checkpointLocation", f"{base}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return spark.read.schema("name STRING").parquet(f"{base}/output")


def stream_archive_ingest(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
    source_format: str = "parquet",
    default_codec: str = "gzip",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Decompress archive files as they land and append their lines, each file exactly once.

    ``source`` is a folder of archive files read with ``source_format="binaryFile"``, or a
    table of file rows (``path, modification_time, length, content``) in Parquet, by
    default the landed archive table.  Files that do not decode go to ``quarantine``.
    """
    base = out_dir or run_dir(spark, "stream_archive_ingest")
    if source is None:
        source = table_stream_path(tables_dir, "log_archives")
    schema = BINARY_FILE_SCHEMA if source_format == "binaryFile" else ARCHIVE_TABLE_SCHEMA
    prepare_output(spark, f"{base}/output", ARCHIVE_LINES_SCHEMA)
    prepare_output(spark, f"{base}/quarantine", ARCHIVE_QUARANTINE_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_files_with_errors(batch.select("path", "content"), default_codec).persist()
        lines, bad = split_decoded(decoded)
        write_batch(lines, f"{base}/output", batch_id)
        write_batch(bad, f"{base}/quarantine", batch_id)
        decoded.unpersist()

    stream = file_stream(spark, source, schema, fmt=source_format, max_files_per_trigger=max_files_per_trigger)
    run_available(stream, handle, f"{base}/checkpoint")
    return read_batches(spark, f"{base}/output", ARCHIVE_LINES_SCHEMA)


def stream_bloom_probe_activity(
    spark: SparkSession,
    tables_dir: str,
    filter_dir: str | None = None,
    fpp: float = 0.01,
    out_dir: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep arriving activity records whose name may be a CA user's, by a stored, fixed filter.

    Without ``filter_dir`` the member filter (sized for ``fpp``) is built and stored by the
    first run; restarts go on with it.  Invalid lines go to ``quarantine``.
    """
    base = out_dir or run_dir(spark, "stream_bloom_probe_activity")
    if filter_dir is None:
        filter_dir = f"{base}/filter"
        if not path_exists(spark, f"{filter_dir}/_SUCCESS"):
            save_bloom(sized_member_filter(spark, tables_dir, fpp), filter_dir, mode="overwrite")
    bloom = load_bloom(spark, filter_dir)
    shape = bloom_shape(bloom)
    prepare_output(spark, f"{base}/output", ACTIVITY_SCHEMA)
    prepare_output(spark, f"{base}/quarantine", QUARANTINE_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        logs, bad = parse_activity_lines(batch, keep=["name", "event", "ip_address"])
        write_batch(bloom_probe(logs, "name", bloom, shape=shape), f"{base}/output", batch_id)
        write_batch(bad, f"{base}/quarantine", batch_id)
        batch.unpersist()

    stream = file_stream(spark, _activity_source(tables_dir, source), LINE_SCHEMA, max_files_per_trigger=max_files_per_trigger)
    run_available(stream, handle, f"{base}/checkpoint")
    return read_batches(spark, f"{base}/output", ACTIVITY_SCHEMA)


def merge_page_exports(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
    buckets: int = 64,
) -> DataFrame:
    """Upsert arriving page-table exports into one cell table keyed by cell coordinates.

    The target, ``<out_dir>/target``, is partitioned into ``buckets`` by row key.  A batch is merged with the
    buckets that it touches, and only these are rewritten.  Merging keeps the greatest value of each
    ``(row_key, family, qualifier, ts, cell_type)``, so a batch that runs again, or a record that is delivered
    again, changes nothing.  ``buckets`` must stay the same for one ``out_dir``.
    """
    base = out_dir or run_dir(spark, "merge_page_exports")
    target, schema = f"{base}/target", f"{CELLS_SCHEMA}, bucket INT"
    make_folder(spark, target)

    def handle(batch: DataFrame, batch_id: int) -> None:
        arrived = merge_cells(explode_cells(batch)).withColumn("bucket", F.pmod(F.xxhash64("row_key"), F.lit(buckets)).cast("int"))
        write_batch(arrived, f"{base}/arrived", batch_id)
        arrived = spark.read.schema(schema).parquet(batch_folder(f"{base}/arrived", batch_id))
        touched = [r.bucket for r in arrived.select("bucket").distinct().collect()]
        present = spark.read.schema(schema).parquet(target).filter(F.col("bucket").isin(touched))
        # Stored before the target's folders are replaced, because it is read from them.
        merged = arrived.union(present).groupBy("bucket", *CELL_KEY).agg(F.max("value").alias("value"))
        write_batch(merged, f"{base}/merged", batch_id)
        replace_partitions(spark.read.schema(schema).parquet(batch_folder(f"{base}/merged", batch_id)), target, "bucket")

    stream = file_stream(spark, source or table_stream_path(tables_dir, "page_export"), PAGE_SCHEMA, max_files_per_trigger=max_files_per_trigger)
    run_available(stream, handle, f"{base}/checkpoint")
    return spark.read.schema(schema).parquet(target).drop("bucket")


def stream_hourly_event_counts(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep hourly counts of each event from arriving activity lines, however late they are.

    Each batch stores its own counts, by day.  Then the days it touches are summed up anew from the stored
    counts and replaced in the target, ``<out_dir>/target``.  A batch that runs again replaces its own
    counts first, so nothing is lost or doubled, and no record can come too late.  Records without an
    event time are left out; repeated ones count each time.  Returns ``hour, event, n_records``.
    """
    base = out_dir or run_dir(spark, "stream_hourly_event_counts")
    target, schema = f"{base}/target", "hour TIMESTAMP, event STRING, n_records BIGINT, day DATE"
    make_folder(spark, target)

    def handle(batch: DataFrame, batch_id: int) -> None:
        records = parse_activity_lines(batch, keep=["event", "line"])[0]
        hour = F.timestamp_seconds(F.floor(F.unix_seconds(event_time("line")) / 3600) * 3600)
        counts = records.select(hour.alias("hour"), "event").filter("hour is not null").groupBy("hour", "event").agg(F.count("*").alias("n_records"))
        day = F.date_from_unix_date(F.floor(F.unix_seconds("hour") / 86400).cast("int"))
        stored = batch_folder(f"{base}/counts", batch_id)
        counts.withColumn("day", day).write.mode("overwrite").partitionBy("day").parquet(stored)
        days = [r.day for r in spark.read.schema(schema).parquet(stored).select("day").distinct().collect()]
        every = spark.read.schema(f"{schema}, batch_id BIGINT").parquet(f"{base}/counts").filter(F.col("day").isin(days))
        replace_partitions(every.groupBy("day", "hour", "event").agg(F.sum("n_records").alias("n_records")), target, "day")

    stream = file_stream(spark, _activity_source(tables_dir, source), LINE_SCHEMA, max_files_per_trigger=max_files_per_trigger)
    run_available(stream, handle, f"{base}/checkpoint")
    return spark.read.schema(schema).parquet(target).drop("day")
