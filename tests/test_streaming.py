"""Streaming jobs: results equal the batch jobs, and a restart neither loses nor doubles rows."""

from __future__ import annotations

import os
from pathlib import Path

from conftest import assert_same_rows, rows_of, tables_dir

from logmill.plans import activity, archives, bloom, exports, joins, records
from logmill.streaming import jobs


def _landing(spark, scratch_dir, name, parts):
    """Split a landed table into several files, as if they arrived one by one."""
    src = spark.read.parquet(f"{tables_dir('odd')}/{name}.parquet")
    folder = f"{scratch_dir}/landing_{name}"
    src.repartition(parts).write.parquet(f"{folder}/all")
    files = sorted(r.path for r in spark.read.format("binaryFile").load(f"{folder}/all").select("path").collect())
    return folder, files


def _arrive(spark, folder, files, upto):
    """Copy the first ``upto`` files into the watched folder (Spark writes each as one file)."""
    for i, path in enumerate(files[:upto]):
        spark.read.parquet(path).coalesce(1).write.mode("ignore").parquet(f"{folder}/watched/f{i:03d}")


def test_stream_replicated_join_survives_a_restart(spark, scratch_dir):
    folder, files = _landing(spark, scratch_dir, "activity_lines", 4)
    out = f"{scratch_dir}/srj"
    _arrive(spark, folder, files, 2)
    first = jobs.stream_replicated_join(spark, tables_dir("odd"), out_dir=out, source=f"{folder}/watched/*")
    partial = first.count()
    _arrive(spark, folder, files, 4)
    final = jobs.stream_replicated_join(spark, tables_dir("odd"), out_dir=out, source=f"{folder}/watched/*")
    assert 0 < partial < final.count()
    assert_same_rows(final, joins.LAST_USER_PER_ACTIVITY_SQL, "odd")
    again = jobs.stream_replicated_join(spark, tables_dir("odd"), out_dir=out, source=f"{folder}/watched/*")
    assert rows_of(again) == rows_of(final)


def test_stream_distinct_names_emits_each_name_once(spark, scratch_dir):
    folder, files = _landing(spark, scratch_dir, "activity_lines", 3)
    out = f"{scratch_dir}/sdn"
    _arrive(spark, folder, files, 1)
    jobs.stream_distinct_log_names(spark, tables_dir("odd"), out_dir=out, source=f"{folder}/watched/*")
    _arrive(spark, folder, files, 3)
    names = jobs.stream_distinct_log_names(spark, tables_dir("odd"), out_dir=out, source=f"{folder}/watched/*")
    assert_same_rows(names, records.DISTINCT_LOG_NAMES_SQL, "odd")


def test_stream_bloom_probe_equals_the_batch_probe(spark, scratch_dir):
    out = f"{scratch_dir}/sbp"
    got = rows_of(jobs.stream_bloom_probe_activity(spark, tables_dir("odd"), out_dir=out))
    assert got == rows_of(bloom.bloom_probe_activity(spark, tables_dir("odd")))


def test_stream_archive_ingest_from_a_folder_of_files(spark, scratch_dir):
    archive_rows = spark.read.parquet(f"{tables_dir('odd')}/log_archives.parquet").collect()
    watched = f"{scratch_dir}/archive"
    for i, r in enumerate(archive_rows):
        name = r.path.rsplit("/", 1)[-1]
        os.makedirs(f"{watched}/{i:02d}", exist_ok=True)
        with open(f"{watched}/{i:02d}/{name}", "wb") as fh:
            fh.write(bytes(r.content))
    out = f"{scratch_dir}/sai"
    got = jobs.stream_archive_ingest(
        spark, tables_dir("odd"), out_dir=out, source=f"{watched}/*/*", source_format="binaryFile", max_files_per_trigger=2
    )
    want = archives.decompress_archives_job(spark, tables_dir("odd"))
    assert _by_file_name(rows_of(got)) == _by_file_name(rows_of(want))
    again = jobs.stream_archive_ingest(
        spark, tables_dir("odd"), out_dir=out, source=f"{watched}/*/*", source_format="binaryFile"
    )
    assert rows_of(again) == rows_of(got)


def _by_file_name(rows):
    return {(p.rsplit("/", 1)[-1], n, line): c for (p, n, line), c in rows.items()}


def test_merge_page_exports_is_unchanged_by_redelivery(spark, scratch_dir):
    folder, files = _landing(spark, scratch_dir, "page_export", 3)
    out = f"{scratch_dir}/mpe"
    _arrive(spark, folder, files, 3)
    first = rows_of(jobs.merge_page_exports(spark, tables_dir("odd"), out_dir=out, source=f"{folder}/watched/*"))
    for i, path in enumerate(files):
        spark.read.parquet(path).coalesce(1).write.parquet(f"{folder}/watched/again{i:03d}")
    second = jobs.merge_page_exports(spark, tables_dir("odd"), out_dir=out, source=f"{folder}/watched/*")
    assert rows_of(second) == first
    assert_same_rows(second, exports.MERGED_CELLS_SQL, "odd")


def test_stream_quarantine_holds_the_invalid_lines(spark, scratch_dir):
    from conftest import sql_rows

    out = f"{scratch_dir}/srjq"
    jobs.stream_replicated_join(spark, tables_dir("odd"), out_dir=out)
    bad = spark.read.parquet(f"{out}/quarantine")
    total = spark.read.parquet(f"{tables_dir('odd')}/activity_lines.parquet").count()
    assert bad.count() == total - sum(sql_rows(records.VALID_ACTIVITY_RECORDS_SQL, "odd").values())


def test_hourly_counts_in_any_order_and_after_a_restart(spark, scratch_dir):
    folder, files = _landing(spark, scratch_dir, "activity_lines", 4)
    out = f"{scratch_dir}/hours"

    def run():
        return jobs.stream_hourly_event_counts(spark, tables_dir("odd"), out, f"{folder}/watched/*", max_files_per_trigger=1)

    _arrive(spark, folder, files[::-1], 2)
    partial = run().count()
    _arrive(spark, folder, files[::-1], 4)
    # The last batch is forgotten, as if the job had stopped after writing it, and runs again.
    run()
    last = max(Path(f"{out}/checkpoint/commits").glob("[0-9]*"), key=lambda p: int(p.name))
    last.unlink()
    (last.parent / f".{last.name}.crc").unlink(missing_ok=True)
    again = run()
    assert_same_rows(again, activity.HOURLY_EVENTS_SQL, "odd")
    assert 0 < partial <= again.count()


def test_merge_rewrites_only_touched_buckets(spark, scratch_dir):
    folder, _ = _landing(spark, scratch_dir, "page_export", 1)
    out = f"{scratch_dir}/merge"

    def run():
        return jobs.merge_page_exports(spark, tables_dir("odd"), out_dir=out, source=f"{folder}/watched/*", buckets=8)

    pages = spark.read.parquet(f"{tables_dir('odd')}/page_export.parquet")
    pages.coalesce(1).write.parquet(f"{folder}/watched/first")
    before = rows_of(run())
    files = {p for p in Path(f"{out}/target").rglob("*.parquet")}
    pages.filter("size(cells) > 0").limit(1).coalesce(1).write.parquet(f"{folder}/watched/second")
    assert rows_of(run()) == before
    replaced = files - set(Path(f"{out}/target").rglob("*.parquet"))
    assert {p.parent.name for p in replaced} and len({p.parent.name for p in replaced}) == 1
