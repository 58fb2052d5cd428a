"""Reruns, restarts and damaged input: nothing is lost, doubled or changed.  All rows are made up for the tests."""

import glob
import gzip
import os
import time

import pytest

from logmill.operators.joins import write_bucketed
from logmill.operators.sorting import sort_by_boundaries
from logmill.plans import records, reports, sorting
from logmill.sources.codecs import decompress_stream
from logmill.sources.files import write_compressed_files
from logmill.sources.records import filter_equals_ignore_case
from logmill.sources.text import read_compressed
from logmill.streaming import jobs
from tests.conftest import tables_dir

LINES = "file string, line_no long, line string"


def _tables(spark, folder, users, activity):
    for name, lines in (("user_lines", users), ("activity_lines", activity)):
        rows = [(f"{name}/dt=2026-11-14/f", i, line) for i, line in enumerate(lines)]
        spark.createDataFrame(rows, LINES).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def test_truncated_file_fails_the_read(spark, scratch_dir):
    data = gzip.compress(b"one\ntwo\n")
    for name, content in (("good", data), ("bad", data[:-9])):
        with open(f"{scratch_dir}/{name}", "wb") as f:
            f.write(content)
    assert sorted(r.line for r in read_compressed(spark, f"{scratch_dir}/good", "gzip").collect()) == ["one", "two"]
    with pytest.raises(Exception, match="bad"):
        read_compressed(spark, scratch_dir, "gzip").collect()


def test_compressed_files_refuse_an_old_folder(spark, scratch_dir):
    df = spark.range(8).selectExpr("string(id) AS line")
    assert write_compressed_files(df.repartition(4), f"{scratch_dir}/out", "gzip").count() == 4
    with pytest.raises(FileExistsError):
        write_compressed_files(df.coalesce(1), f"{scratch_dir}/out", "gzip")


def test_many_gzip_members_take_linear_time():
    member = gzip.compress(os.urandom(1500))

    def seconds(n):
        start = time.process_time()
        assert sum(map(len, decompress_stream(member * n, "gzip"))) == 1500 * n
        return time.process_time() - start

    seconds(100)
    assert seconds(8000) < 5 * seconds(4000) + 0.5


def test_each_range_has_its_own_task(spark):
    rows = spark.range(1000).selectExpr("string(id) AS key")
    tasks = sort_by_boundaries(rows, "key", ["3", "5", "7"]).selectExpr("part", "spark_partition_id() AS task").distinct().collect()
    assert len(tasks) == 4 == len({t.task for t in tasks})


def test_total_sort_keeps_all_rows_in_order(spark, scratch_dir):
    out = f"{scratch_dir}/sorted"
    found = sorting.total_sort_job(spark, tables_dir("sf0.001"), out_dir=out)
    lines = spark.read.parquet(f"{tables_dir('sf0.001')}/activity_lines.parquet")
    assert found.count() == lines.count()
    last = ""
    for path in sorted(glob.glob(f"{out}/part=*/part-*")):
        with open(path, encoding="utf-8", newline="") as f:
            keys = [line.split("\t")[0] for line in f.read().split("\n")[:-1]]
        encoded = [last.encode(), *(k.encode() for k in keys)]
        assert encoded == sorted(encoded)
        last = keys[-1]
    with pytest.raises(FileExistsError):
        sorting.total_sort_job(spark, tables_dir("sf0.001"), out_dir=out)


def test_one_file_for_each_bucket(spark, scratch_dir):
    write_bucketed(spark.range(1000).repartition(6), "buckets_of_ids", f"{scratch_dir}/b", "id", 5)
    assert len(glob.glob(f"{scratch_dir}/b/part-*")) == 5
    spark.sql("DROP TABLE buckets_of_ids")


def test_restarts_keep_filter_and_profiles(spark, scratch_dir):
    _tables(spark, f"{scratch_dir}/t", ["ann 30 CA", "bob 31 WA"], ["ann view 10.0.0.1"])
    run = {"tables_dir": f"{scratch_dir}/t", "source": f"{scratch_dir}/t/activity_lines.parquet"}
    jobs.stream_replicated_join(spark, out_dir=f"{scratch_dir}/join", **run).count()
    jobs.stream_bloom_probe_activity(spark, out_dir=f"{scratch_dir}/probe", **run).count()
    stored = [sorted(glob.glob(f"{scratch_dir}/{p}/part-*")) for p in ("join/profiles", "probe/filter")]
    _tables(spark, f"{scratch_dir}/t", ["ann 55 CA", *(f"new{i} 20 CA" for i in range(50))], ["ann login 10.0.0.1"])
    joined = jobs.stream_replicated_join(spark, out_dir=f"{scratch_dir}/join", **run).collect()
    jobs.stream_bloom_probe_activity(spark, out_dir=f"{scratch_dir}/probe", **run).count()
    assert sorted((r.event, r.age) for r in joined) == [("login", 30), ("view", 30)]
    assert stored == [sorted(glob.glob(f"{scratch_dir}/{p}/part-*")) for p in ("join/profiles", "probe/filter")]


def test_impossible_dates_are_not_late(spark, scratch_dir):
    _tables(spark, scratch_dir, [], ["a view - 2026-13-45T00:00:00Z", "b view - 2026-11-10T00:00:00Z"])
    assert [(r.name, r.lag_days) for r in reports.late_activity_lines(spark, scratch_dir).collect()] == [("b", 4)]


def test_strict_loading_fails_at_once(spark, scratch_dir):
    _tables(spark, scratch_dir, ["ann 30 CA", "bob x WA"], ["ann view -"])
    with pytest.raises(ValueError, match="invalid lines"):
        records.load_user_records(spark, scratch_dir, strict=True)
    assert records.load_activity_records(spark, scratch_dir, strict=True).count() == 1


def test_case_folding_is_simple_and_literal(spark):
    df = spark.createDataFrame([("Kſ",), ("ks",), ("ks ",), ("K.",), ("\\E",)], "state string")
    assert sorted(r.state for r in filter_equals_ignore_case(df, "state", "KS").collect()) == ["Kſ", "ks"]
    assert [r.state for r in filter_equals_ignore_case(df, "state", "\\E").collect()] == ["\\E"]
