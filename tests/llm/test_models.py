"""Classifiers by held-out accuracy, archives by round trip, neighbours by brute force; all rows are made up."""

import base64
import hashlib
import random

import numpy as np
import pytest

from logmill.llm import language, neighbours, quality, toxicity, warc
from logmill.llm.labelled import sample_ids

SYLLABLES = {"xx": ["ka", "to", "mi", "ren"], "yy": ["sch", "ung", "ber", "ein"], "zz": ["eau", "oi", "que", "lle"]}


def _text(rng, lang="xx", n=80):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4))) for _ in range(n))


def test_quality_on_held_out_documents(spark):
    rng = random.Random(1)
    rows = []
    for i in range(400):
        text = _text(rng)
        rows.append((i, " ".join(w + "###" for w in text.split()) if i % 4 == 0 else text))
    docs = spark.createDataFrame([*rows, (1000, None), (1001, ""), (1002, _text(rng, n=50_000))], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(200)] + [(None, 1), (3, None)], "doc_id long, label int")
    found = {r.doc_id: r.score for r in quality.score_quality(docs, labels).collect()}
    assert len(found) == 403 and all(0 <= s <= 1 for s in found.values())
    assert all((found[i] >= 0.5) == (i % 4 > 0) for i in range(200, 400))
    assert {r.score for r in quality.score_quality(docs, labels.limit(0)).collect()} == {0.5}


def test_toxic_words_and_spans(spark):
    rng = random.Random(2)
    rows = []
    for i in range(300):
        words = _text(rng).split()
        if i % 3 == 0:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), rng.choice(["Vileword", "nastling", "nastlings"]))
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame([*rows, (1000, None), (1001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(200)], "doc_id long, label int")
    found = {r.doc_id: r for r in toxicity.score_toxicity(docs, labels).collect()}
    assert all((found[i].score >= 0.5) == (i % 3 == 0) for i in range(200, 300))
    text = dict(rows)[201]
    spans = " ".join(text[s.start : s.end] for s in found[201].spans).split()
    assert spans == [w for w in text.split() if w in ("Vileword", "nastling", "nastlings")]
    assert found[1000].spans == [] and found[1001].score == found[1000].score < 0.5


def test_toxic_words_that_the_fitted_documents_lack(spark):
    rng = random.Random(4)
    labels = spark.createDataFrame([(i, int(i % 2 == 0)) for i in range(300)], "doc_id long, label int")
    rare = set(range(0, 400, 10)) - {r.doc_id for r in sample_ids(labels, 10).collect()}
    rows = []
    for i in range(400):
        words = _text(rng).split()
        if i % 2 == 0:
            words[40:43] = ["grimspit" if i in rare else "vileword"] * 3
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.spans for r in toxicity.score_toxicity(docs, labels, most_labelled=10).collect()}
    for i in range(300, 400):
        text = rows[i][1]
        assert [text[s.start : s.end] for s in found[i]] == ([" ".join(text.split()[40:43])] if i % 2 == 0 else [])


def test_blocked_products_equal_a_plain_loop():
    steps, v = np.random.default_rng(0).random((4, 700)), np.array([0.5, 0.5])
    found = toxicity._products(steps)
    for t in range(steps.shape[1]):
        v = v @ steps[:, t].reshape(2, 2)
        v /= v.sum()
        assert np.allclose(found[:, t], v)


def test_languages_on_held_out_documents(spark):
    rng = random.Random(3)
    langs = [rng.choice(sorted(SYLLABLES)) for _ in range(300)]
    rows = [(i, _text(rng, lang, 30), lang) for i, lang in enumerate(langs)]
    docs = spark.createDataFrame([*rows, (900, None, "xx"), (901, "12 ### !", None), (902, "", "yy")], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language.identify_languages(docs, docs.filter("doc_id < 200")).collect()}
    assert sum(found[i].lang_pred == langs[i] for i in range(200, 300)) >= 98
    assert all(found[i].lang_pred == "und" for i in (900, 901, 902))
    assert {r.lang_pred for r in language.identify_languages(docs, docs.limit(0)).collect()} == {"und"}


def test_archive_round_trip(spark, scratch_dir):
    fake = "text\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/1.1\r\n"
    rows = [(1, "u", fake), (2, "a\r\nb", None), (3, None, ""), (4, "u", "é" * 50_000), (5, "u", fake), (None, "u", fake), (6, "u", "WARC/1.1\r\n")]
    warc.write_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch_dir}/w")
    found = warc.read_records(spark, f"{scratch_dir}/w").collect()
    assert len(found) == len(rows)
    by_id = {r.headers["warc-record-id"]: r for r in found}
    for page_id, _, html in rows:
        record = by_id[f"<urn:page:{'' if page_id is None else page_id}>"]
        payload = (html or "").encode()
        revisited = {3: 2, 5: 1}.get(page_id)
        assert record.headers["warc-type"] == ("revisit" if revisited else "response")
        assert record.headers.get("warc-refers-to") == (f"<urn:page:{revisited}>" if revisited else None)
        assert record.payload == (b"" if revisited else payload)
        assert record.headers["warc-payload-digest"] == "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_damaged_archives_are_noticed():
    record = b"WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    assert warc.record_starts(record * 3) == ([(i * 38, i * 38 + 31, i * 38 + 34) for i in range(3)], True)
    assert warc.record_starts(record + record[:-4])[1] is False
    assert warc.record_starts(b"x" + record) == ([], False)
    assert warc.record_starts(b"") == ([], True)


def test_nearest_vectors(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(20, 16))
    x = centres[rng.integers(0, 20, 3000)] + 0.3 * rng.normal(size=(3000, 16))
    x[100:160] = x[100]  # many ties
    rows = [(i, [float(v) for v in row]) for i, row in enumerate(x)]
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] + [1.0] * 15), (5004, [])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest_vectors(vectors, vectors.filter("vec_id % 20 = 0"), k=20).collect()
    got = {}
    for r in sorted(found, key=lambda r: r["rank"]):
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert sorted(got) == list(range(0, 3000, 20))
    hits = 0
    for q, ids in got.items():
        scores = np.einsum("d,nd->n", x[q], x)
        true = [i for i in np.lexsort((np.arange(3000), -scores)) if i != q][:20]
        hits += len(set(true) & set(ids))
    assert hits >= 0.9 * 20 * len(got)
    assert neighbours.nearest_vectors(vectors.limit(0), vectors).count() == 0


@pytest.mark.parametrize("n", [0, 1, 5])
def test_fewer_vectors_than_asked_for(spark, n):
    vectors = spark.createDataFrame([(i, [1.0, float(i)]) for i in range(n)], "vec_id long, embedding array<double>")
    assert neighbours.nearest_vectors(vectors, vectors).count() == n * (n - 1)
