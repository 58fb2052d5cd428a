"""Fixed-size samples per group, prefix sums and byte offsets."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from conftest import assert_same_rows, tables_dir
from pyspark.sql import functions as F

from logmill.operators.prefix import exclusive_prefix_sum, first_rows_per_group, rank_within_groups
from logmill.operators.sampling import draw_mergeable, sample_per_group, sample_total
from logmill.plans import sampling


def splits(spark):
    rows = [(s, p) for s, n in ((0, 100), (1, 20), (2, 3)) for p in range(n)]
    return spark.createDataFrame(rows, "split INT, pos BIGINT")


def _counts(df):
    return dict(sorted(Counter(r.split for r in df.collect()).items()))


def test_sample_sizes_are_exact(spark):
    df = splits(spark)
    assert _counts(sample_per_group(df, "split", "pos", 10)) == {0: 10, 1: 10, 2: 3}
    capped = sample_per_group(df, "split", "pos", 10, max_records=5).collect()
    assert _counts(spark.createDataFrame(capped)) == {0: 5, 1: 5, 2: 3}
    assert all(r.pos < 5 for r in capped)
    assert sample_per_group(df, "split", "pos", 0).count() == 0
    assert _counts(sample_total(df, "split", "pos", 10)) == {0: 4, 1: 4, 2: 3}
    assert _counts(sample_total(df, "split", "pos", 2)) == {0: 1, 1: 1, 2: 1}


def test_repeated_positions_count_once_and_seeds_repeat(spark):
    df = splits(spark)
    doubled = df.unionAll(df)
    a = sorted(tuple(r) for r in sample_per_group(doubled, "split", "pos", 10, seed=7).collect())
    b = sorted(tuple(r) for r in sample_per_group(df, "split", "pos", 10, seed=7).collect())
    assert a == b and len(set(a)) == len(a)


def test_each_of_two_rows_wins_about_half_the_time(spark):
    rows = [(seed, p) for seed in range(400) for p in (0, 1)]
    df = spark.createDataFrame(rows, "split INT, pos BIGINT")
    picked = Counter(r.pos for r in sample_per_group(df, "split", "pos", 1, seed=11).collect())
    assert sum(picked.values()) == 400
    assert 140 < picked[0] < 260


def test_inclusion_is_even_over_seeds(spark):
    df = spark.range(50).select(F.lit(0).alias("split"), F.col("id").alias("pos"))
    seen = Counter()
    for seed in range(60):
        seen.update(r.pos for r in sample_per_group(df, "split", "pos", 10, seed=seed).collect())
    assert sum(seen.values()) == 600
    assert min(seen[p] for p in range(50)) > 2 and max(seen.values()) < 25


def test_prefix_sums_match_a_running_sum_with_gaps(spark):
    random.seed(5)
    rows = [("a", n, random.randint(0, 9)) for n in sorted(random.sample(range(1, 300000), 3000))]
    rows += [("b", n, 1) for n in range(1, 50)]
    df = spark.createDataFrame(rows, "g STRING, n BIGINT, v BIGINT")
    got = {(r.g, r.n): r.prefix for r in exclusive_prefix_sum(df, ["g"], "n", F.col("v"), bucket_width=1000).collect()}
    want, running = {}, Counter()
    for g, n, v in rows:
        want[(g, n)] = running[g]
        running[g] += v
    assert got == want
    ranks = {(r.g, r.n): r.rank for r in rank_within_groups(df, ["g"], "n", bucket_width=1000).collect()}
    assert ranks[("b", 49)] == 49 and sorted(v for (g, _n), v in ranks.items() if g == "a") == list(range(1, 3001))
    first = first_rows_per_group(df, ["g"], "n", 100, bucket_width=1000).collect()
    assert sorted(r.n for r in first if r.g == "a") == sorted(n for g, n, _ in rows if g == "a")[:100]


def test_offsets_match_their_sql(spark):
    for scale in ("sf0.001", "odd"):
        assert_same_rows(sampling.activity_line_offsets(spark, tables_dir(scale)), sampling.ACTIVITY_LINE_OFFSETS_SQL, scale)


def test_sampling_jobs(spark):
    d = tables_dir("odd")
    files = spark.read.parquet(f"{d}/activity_lines.parquet").select("file").distinct().count()
    per_file = Counter(r.file for r in sampling.sample_per_file(spark, d).collect())
    assert len(per_file) == files and set(per_file.values()) == {10}
    total = Counter(r.file for r in sampling.sample_total(spark, d, n=100).collect())
    assert set(total.values()) == {-(-100 // files)}
    drawn = sampling.sampler_job(spark, d).collect()
    offsets = {(r.file, r.offset): r.line for r in sampling.activity_line_offsets(spark, d).collect()}
    assert len(drawn) == 10 * files
    assert all(offsets[(r.file, r.offset)] == r.line for r in drawn)


def test_samples_per_input_split(spark):
    from logmill.sources.text import with_input_split

    df = with_input_split(spark.read.parquet(f"{tables_dir('sf0.01')}/activity_lines.parquet"))
    per_split = df.groupBy("split_path", "split_start").count().collect()
    drawn = Counter(
        (r.split_path, r.split_start)
        for r in sample_per_group(df, ["split_path", "split_start"], "row_index", 10, max_records=None).collect()
    )
    assert drawn == Counter({(r.split_path, r.split_start): min(10, r["count"]) for r in per_split})


def test_samples_per_split_of_text_files(spark, tmp_path):
    from logmill.session import session_conf
    from logmill.sources.text import with_input_split

    spark.range(5000).selectExpr("concat('line ', id)").coalesce(1).write.text(f"{tmp_path}/lines")
    with session_conf(spark, **{"spark.sql.files.maxPartitionBytes": "20000"}):
        df = with_input_split(spark.read.text(f"{tmp_path}/lines"))
        sizes = {r.split_start: r["count"] for r in df.groupBy("split_start").count().collect()}
        drawn = sample_per_group(df, ["split_path", "split_start"], "row_index", 7, max_records=100).collect()
    assert len(sizes) > 1
    assert Counter(r.split_start for r in drawn) == {start: min(7, n) for start, n in sizes.items()}
    assert len({r.value for r in drawn}) == len(drawn)


def test_only_positions_are_shuffled_before_the_draw(spark):
    drawn = sampling.sample_per_file(spark, tables_dir())
    plan = drawn._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    reads = [part.split(">")[0] for part in plan.split("ReadSchema: struct<")[1:]]
    assert sum("line:" in read for read in reads) == 1  # the side that the drawn positions filter


def _splits_of(lines, split_bytes):
    """Lines of each split as a text reader deals them out, by walking through the files."""
    found = {}
    for file, numbered in lines.items():
        offset = 0
        for line_no in sorted(numbered):
            split = 0 if offset == 0 else (offset - 1) // split_bytes
            found.setdefault((file, split), []).append((offset, numbered[line_no]))
            offset += len(numbered[line_no].encode()) + 1
    return found


def test_split_sampler_draws_from_every_split(spark, scratch_dir):
    lines = {}
    for r in spark.read.parquet(f"{tables_dir('odd')}/activity_lines.parquet").collect():
        lines.setdefault(r.file, {})[r.line_no] = r.line
    expected = _splits_of(lines, 700)
    got = {}
    out = f"{scratch_dir}/sample"
    for r in sampling.split_sampler_job(spark, tables_dir("odd"), k=3, max_records=5, split_bytes=700, out_dir=out).collect():
        got.setdefault((r.file, r.split), []).append((r.offset, r.line))
    assert {s: len(v) for s, v in got.items()} == {s: min(3, len(v)) for s, v in expected.items()}
    assert all(set(v) <= set(expected[s][:5]) for s, v in got.items())
    written = Counter(r.value for r in spark.read.text(out).collect())
    assert written == Counter(f"{o}\t{line}" for v in got.values() for o, line in v)


def test_split_sampler_borders_and_even_inclusion(spark, scratch_dir):
    """Lines of four bytes: the third starts on a border, so it belongs to the split before it."""
    rows = [("f", i + 1, "abc") for i in range(6)] + [("f", 2, "abc")]
    spark.createDataFrame(rows, "file string, line_no long, line string").write.parquet(f"{scratch_dir}/activity_lines.parquet")
    drawn = sampling.split_sampler_job(spark, scratch_dir, split_bytes=8)
    assert sorted((r.offset, r.split) for r in drawn.collect()) == [(0, 0), (4, 0), (8, 0), (12, 1), (16, 1), (20, 2)]
    many = [(f"f{i:03d}", n, "abc") for i in range(600) for n in range(1, 7)]
    spark.createDataFrame(many, "file string, line_no long, line string").write.parquet(f"{scratch_dir}/many/activity_lines.parquet")
    hits = Counter(r.offset for r in sampling.split_sampler_job(spark, f"{scratch_dir}/many", k=1, split_bytes=100).collect())
    assert sum(hits.values()) == 600 and len(hits) == 6 and all(60 < n < 140 for n in hits.values())


def test_running_sample_equals_one_drawn_at_once(spark, scratch_dir):
    lines = spark.read.parquet(f"{tables_dir('odd')}/activity_lines.parquet")
    at_once = {tuple(r) for r in sampling.running_sample_job(spark, tables_dir("odd"), n=70, seed=3).collect()}
    assert len(at_once) == 70
    folder = f"{scratch_dir}/sample"
    for part in ("hash(file) % 3 = 0", "hash(file) % 3 <> 0", "hash(file) % 3 = 0"):
        found = sampling.update_sample(lines.filter(part), folder, n=70, seed=3)
    assert {tuple(r)[:3] for r in found.collect()} == at_once
    with pytest.raises(ValueError, match="seed 3"):
        sampling.update_sample(lines, folder, n=70, seed=4)


def test_running_sample_is_even_and_holds_few_lines_whole(spark):
    rows = spark.range(4000).selectExpr("string(id div 10) AS file", "id % 10 AS line_no", "'' AS line")
    places = Counter(r.line_no for r in draw_mergeable(rows.union(rows.limit(500)), ["file", "line_no"], 1000, 1).collect())
    assert sum(places.values()) == 1000 and all(60 < n < 140 for n in places.values())
    assert draw_mergeable(rows.limit(7), ["file", "line_no"], 1000).count() == 7
