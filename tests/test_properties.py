"""Properties of Bloom filters and samples on generated inputs."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from logmill.operators.bloom import bloom_build, bloom_merge, bloom_probe
from logmill.operators.sampling import sample_per_group

keys = st.text(alphabet=st.characters(codec="utf-8", exclude_categories=("Cs",)), min_size=0, max_size=8)
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(keys, min_size=1, max_size=60), st.sampled_from([64, 200, 1000]), st.integers(1, 7))
def test_members_always_pass_and_partial_filters_merge(spark, members, num_bits, num_hashes):
    df = spark.createDataFrame([(k, i % 3) for i, k in enumerate(members)], "name STRING, part INT")
    bloom = bloom_build(df, "name", num_bits, num_hashes)
    assert bloom_probe(df, "name", bloom).count() == len(members)
    merged = bloom_merge(bloom_build(df, "name", num_bits, num_hashes, group_by=["part"]), group_col="part")
    assert {r.word_idx: r.bits for r in merged.collect()} == {r.word_idx: r.bits for r in bloom.collect()}


@SETTINGS
@given(
    st.lists(st.integers(0, 40), min_size=1, max_size=6),
    st.integers(0, 12),
    st.one_of(st.none(), st.integers(1, 30)),
    st.integers(0, 10**6),
)
def test_sample_sizes_are_exact(spark, sizes, k, cap, seed):
    rows = [(g, p) for g, n in enumerate(sizes) for p in range(0, 3 * n, 3)]
    if not rows:
        return
    df = spark.createDataFrame(rows + rows[:5], "g INT, pos BIGINT")
    got = Counter(r.g for r in sample_per_group(df, "g", "pos", k, max_records=cap, seed=seed).collect())
    want = {g: min(k, n if cap is None else min(n, cap)) for g, n in enumerate(sizes)}
    assert {g: c for g, c in got.items()} == {g: c for g, c in want.items() if c}
