"""Spelling variants against a plain comparison of all words, on words made up for the tests."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from logmill.llm import spelling, words


def _near(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    a, b = sorted((a, b), key=len)
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def _expected(texts, letters, count, times):
    words = Counter()
    for text in texts:
        words.update(re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
    words = {w: n for w, n in words.items() if len(w) >= letters and n >= count}
    near = {w: [v for v in words if _near(w, v)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= times * words[w] else None
    found = set()
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        found.add((w, form[w], root, words[w], len(near[w]), words.get(form[w])))
    return found


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    alphabet = "abé÷"
    base = ["".join(rng.choices(alphabet, k=rng.randrange(4, 9))) for _ in range(60)]
    base += ["letter", "lettr", "lettar", "leter", "etter", "letters", "lettters", "settlement", "settlment", "x" * 3000, "x" * 2999]
    words = ["thread"] * 100 + ["threed"] * 20 + ["treed"] * 3
    for word in base:
        words += [word] * rng.choice([1, 2, 3, 12, 70, 400])
    words += [w.upper() if w.isascii() else w for w in words[::7]]
    rng.shuffle(words)
    return [" ".join(words[i : i + 90]) for i in range(0, len(words), 90)] + [None, "", "...", "İstanbul Straße, straẞe ĀaaaaaaA"]


def test_equals_a_plain_comparison(spark, texts):
    docs = spark.createDataFrame([(i % 3, t, "x") for i, t in enumerate(texts)], "n long, text string, word string")
    found = {tuple(r) for r in spelling.group_spellings(docs, least_letters=4, least_count=2, times=3).collect()}
    assert found == _expected(texts, 4, 2, 3)
    assert any(root not in (word, form) for word, form, root, *_ in found)


def test_no_documents(spark):
    assert spelling.group_spellings(spark.createDataFrame([], "text string")).count() == 0


def test_words_are_counted_by_text_in_every_slice(texts, monkeypatch):
    monkeypatch.setattr(words, "_SLICE_BYTES", 500)
    found = Counter()
    slices = list(words.counted_words(pa.array(texts), spelling.SEPARATORS))
    for owners, found_words, counts in slices:
        for owner, word, n in zip(owners.tolist(), found_words.to_pylist(), counts.tolist(), strict=True):
            assert (owner, word) not in found
            found[owner, word] = n
    lowered = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts]
    assert len(slices) > 9 and found == Counter((i, w) for i, t in enumerate(lowered) for w in re.findall("[a-zÀ-ÿ]+", t))


@pytest.mark.parametrize("repeats", [1, 6])
def test_words_with_broken_bytes_are_left_out_whole(spark, repeats):
    # Made up for the test: the byte E9 is no UTF-8.
    damaged = F.concat(F.lit("Thread"), F.unhex(F.lit("E9")).cast("string"), F.lit("needle, thread"))
    docs = spark.range(repeats).select(damaged.alias("text")).union(spark.range(9).select(F.lit("thread needle")))
    assert {(r.word, r.n) for r in spelling.group_spellings(docs).collect()} == {("thread", 9 + repeats), ("needle", 9)}
