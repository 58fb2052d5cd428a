"""Operators over documents, compared with brute force on small rows made up for the tests."""

import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from logmill.llm import decontamination, line_dedup, mixing, near_duplicates, secrets

DOCS = "doc_id long, text string, component long"


def _words(rng, n):
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Families of edited copies, unrelated texts, and odd ones."""
    rng = random.Random(5)
    rows = []
    for _ in range(12):
        base = _words(rng, rng.randrange(40, 200))
        for _ in range(rng.randrange(1, 9)):
            copy = list(base)
            for _ in range(rng.randrange(0, 6)):
                copy[rng.randrange(len(copy))] = "edit%d" % rng.randrange(10**6)
            rows.append(" ".join(copy))
    return [*rows, None, "", " \n ", "one", "ONE", "two words", "x " * 30_000, "x " * 30_000]


def _components(texts, size, percent):
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_near_duplicates_equal_brute_force(spark, texts):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], DOCS)
    found = near_duplicates.near_duplicates(docs, words=3, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == _components(texts, 3, 85)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_large_groups_equal_brute_force(spark, monkeypatch):
    """Copies with many changes each: most pairs share keys, and many of them lie under the similarity."""
    monkeypatch.setattr(near_duplicates, "FEW", 3)
    monkeypatch.setattr(near_duplicates, "BLOCK_MEMBERS", 40)
    rng = random.Random(8)
    base, texts = _words(rng, 150), []
    for _ in range(150):
        copy = list(base)
        for _ in range(rng.randrange(0, 7)):
            copy[rng.randrange(150)] = "edit%d" % rng.randrange(40)
        texts.append(" ".join(copy))
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], DOCS)
    found = near_duplicates.near_duplicates(docs, words=3, percent=92).collect()
    expected = _components(texts, 3, 92)
    assert len({c for _, c in expected.values()}) > 10
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected


def test_spanning_links_join_up_the_same_members():
    linked = np.zeros((6, 5), bool)
    linked[[0, 0, 1, 2, 2, 4, 5], [0, 1, 1, 3, 4, 4, 2]] = True
    kept = near_duplicates._spanning_links(linked)
    assert sorted(kept) == [(0, 6), (0, 7), (1, 7), (2, 9), (2, 10), (4, 10), (5, 8)]
    assert len(near_duplicates._spanning_links(np.ones((4, 3), bool))) == 6


def test_near_duplicates_of_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "a b c d e f", 0), (1, "a b c d e f", 0), (2, "a b c d e f", 0), (None, "a b c d e f", 0)], DOCS)
    found = near_duplicates.near_duplicates(docs).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(1, 1), (2, 1)]
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def _within_one_edit(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) <= 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_repeated_lines_equal_brute_force(spark):
    rng = random.Random(3)
    bases = [_words(rng, n) for n in (1, 2, 9, 10, 11, 12, 15)] + [["a", "a", "b"] * 4, ["a", "b"] * 6]
    lines = []
    for _ in range(300):
        line = list(rng.choice(bases))
        for _ in range(rng.randrange(3)):
            at = rng.randrange(len(line) + 1)
            line[at : at + rng.randrange(2)] = rng.choice([[], ["a"], ["new"]])
        lines.append(line)
    docs = [(i, "\n".join("  ".join(x) for x in lines[i * 5 : i * 5 + 5]), 0) for i in range(60)]
    seen, kept = [], []
    for line in lines:
        near = any(line == s or (min(len(line), len(s)) >= 10 and _within_one_edit(line, s)) for s in seen)
        kept.append(not line or not near)
        seen += [line] if line else []
    found = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(spark.createDataFrame(docs, DOCS)).collect()}
    for i, _, _ in docs:
        own = range(i * 5, i * 5 + 5)
        assert found[i] == "\n".join("  ".join(lines[j]) for j in own if kept[j])


def test_repeated_lines_of_odd_rows(spark):
    rows = [(None, "new\n\n", 1), (1, None, 2), (2, "", 3), (3, "new\nold", 4), (3, "new\nold", 4), (4, "old", 5)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("n_lines", F.lit("mine"))
    found = line_dedup.drop_repeated_lines(docs)
    assert found.columns == ["doc_id", "text", "component", "n_lines", "n_removed"]
    assert sorted((r.component, r.text, r.n_removed) for r in found.collect() if r.text is not None) == [
        (1, "new\n\n", 0), (3, "", 0), (4, "old", 1), (4, "old", 1), (5, "", 1),
    ]
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0


def test_benchmark_passages(spark):
    rng = random.Random(7)
    items = [_words(rng, n) for n in (8, 20, 20, 45)]
    changed = [*items[3][:20], "other", *items[3][21:]]
    docs = [
        (1, " ".join([*_words(rng, 50), *items[1], *_words(rng, 9)])),
        (2, "## ".join(w.upper() for w in items[0])),
        (3, " ".join([*_words(rng, 5), *changed, *_words(rng, 5)])),
        (4, " ".join(items[2][:9] + _words(rng, 30))),
        (5, None),
        (6, ""),
        (7, " ".join([*items[1], *items[2]] * 200)),
    ]
    benchmark = spark.createDataFrame([*((i, " ".join(x)) for i, x in enumerate(items)), (8, None), (9, "short item")], "item_id long, text string")
    documents = spark.createDataFrame(docs, "doc_id long, text string")
    found = decontamination.benchmark_passages(documents, benchmark, similarity=0.75).collect()
    assert {(r.doc_id, r.item_id): (r.first_word, r.n_words) for r in found} == {
        (1, 1): (50, 20), (2, 0): (0, 8), (3, 3): (5, 45), (7, 1): (0, 20), (7, 2): (20, 20),
    }
    left = decontamination.drop_contaminated(documents, benchmark).select("doc_id").collect()
    assert sorted(r.doc_id for r in left) == [3, 4, 5, 6]  # 36 of 46 shingles are less than 0.8
    assert decontamination.benchmark_passages(documents, benchmark.limit(0)).count() == 0


def test_changed_passages_of_repeated_and_overlapping_items(spark, monkeypatch):
    rng = random.Random(8)
    item, passage = _words(rng, 50), _words(rng, 100)
    items = [item, item, *([*passage, *_words(rng, 6)] for _ in range(5))]
    docs = [(i, " ".join([*x[:30], "other", *x[31:]])) for i, x in enumerate((item, items[2]))]
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")
    documents = spark.createDataFrame(docs, "doc_id long, text string")
    found = {(r.doc_id, r.item_id): r.similarity for r in decontamination.benchmark_passages(documents, benchmark).collect()}
    assert {(0, 0), (0, 1), (1, 2)} <= found.keys()
    assert found[0, 0] == found[0, 1] == pytest.approx(41 / 51)
    monkeypatch.setattr(decontamination, "PASS_BYTES", 1)
    again = decontamination.benchmark_passages(documents, benchmark).collect()
    assert {(r.doc_id, r.item_id): r.similarity for r in again} == found


def test_targets_and_routes():
    targets = mixing.share_targets({"b": 10, "a": 1000, None: 100}, (5, 2, 1))
    assert targets["b"] == 30
    assert sum(targets.values()) == pytest.approx(1110)
    # The shared documents go to b, because a has others; nothing is used twice.
    assert mixing.route([(["a", "b"], 10), (["a"], 5)], {"a": 5, "b": 10}) == [{"a": 0, "b": 10}, {"a": 5}]
    assert mixing.route([(["a"], 10)], {"a": 1000}) == [{"a": 30}]


def test_mix_reaches_targets_and_repeats(spark):
    rng = random.Random(1)
    rows = [(i, rng.randrange(0, 50), rng.choice([["a"], ["b"], ["a", "b"], [None], None, []])) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, size long, sources array<string>")
    targets = {"a": 20_000.0, "b": 45_000.0, None: 1_000.0}
    found = mixing.mix_sources(docs, targets).collect()
    assert len(found) == len(rows)
    for source, target in targets.items():
        assert sum(r["size"] * r.uses.count(source) for r in found) == pytest.approx(target, abs=150)
    assert all(len(r.uses) <= 3 and set(r.uses) <= set(r.sources or []) for r in found)
    again = mixing.mix_sources(docs.repartition(7), targets).collect()
    assert {r.doc_id: r.uses for r in found} == {r.doc_id: r.uses for r in again}


def test_secrets_by_pattern_and_by_learnt_format(spark):
    """The credentials are random strings made up for this test."""
    rng = random.Random(2)
    keys = ["".join(rng.choice("0123456789abcdef") for _ in range(18)) for _ in range(300)]
    rows = [(i, f"é password={k} end") for i, k in enumerate(keys[:-1])]
    rows += [(900, f"bare {keys[-1]} here"), (901, "thereisnosecretinthis1 4444333322221111"), (902, None), (903, "Token: 'ab' api_key: abcdef")]
    found = {r.doc_id: r for r in secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[0].spans == "assign:2:29" and found[0].n_assign == 1
    assert found[900].spans == "format:5:23" and found[900].n_assign == found[900].n_hex == 0
    assert found[901].spans == found[902].spans == ""
    assert found[903].spans == "assign:12:27"


def test_very_long_lines_take_time_in_proportion(spark):
    """Lines of many words, each a copy of the one before with one word changed; four times the words, no more than about four times the time."""
    rng = random.Random(9)
    seconds = []
    for n in (25_000, 100_000):
        words = _words(rng, n)
        changed = [*words[: n // 3], "edited", *words[n // 3 + 1 :]]
        docs = spark.createDataFrame([(1, " ".join(words), 0), (2, " ".join(changed), 0)], DOCS)
        start = time.monotonic()
        assert {r.doc_id: r.n_removed for r in line_dedup.drop_repeated_lines(docs).collect()} == {1: 0, 2: 1}
        seconds.append(time.monotonic() - start)
    assert seconds[1] < 8 * seconds[0]


def test_bare_secrets_of_any_length(spark):
    """Credentials of 8, 40 and 500 random characters, made up for this test, among ordinary words."""
    rng = random.Random(6)
    characters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    words = "the decade before facade added ordinary sentence words which nobody should take for passwords".split()
    for length in (8, 40, 500):
        keys = ["".join(rng.choices(characters, k=length)) for _ in range(60)]
        rows = [(i, f"{' '.join(rng.choices(words, k=300))} token={k}") for i, k in enumerate(keys[:50])]
        rows += [(i, f"seen {k}. " + " ".join(words)) for i, k in enumerate(keys[50:], 100)]
        rows += [(200, None), (200, ""), (201, "x" * 300_000), (None, "...... ------ ======")]
        found = {r.doc_id: r.spans for r in secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
        assert sum(found[i] == f"format:5:{5 + length}" for i in range(100, 110)) >= 8
        assert all(s.startswith("assign:") and "," not in s for i, s in found.items() if i is not None and i < 50)
        assert found[200] == found[201] == found[None] == ""
