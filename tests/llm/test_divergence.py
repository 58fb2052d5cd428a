"""The comparison of sources by their words, against a plain computation on rows made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa

from logmill.llm import divergence

SCHEMA = "doc_id long, text string, lang string, source string, value long, terms string"


def _expected(rows, least_docs, smoothing, top):
    docs, counts, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        sources[lang].add(source)
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
    found = set()
    for lang, names in sources.items():
        kept = [t for t, n in docs[lang].items() if n >= least_docs]
        groups = {s: {t: counts[lang, s][t] for t in kept} for s in names}
        whole = {t: sum(groups[s][t] for s in names) for t in kept}

        def shares(group):
            size = sum(group.values()) + smoothing * len(kept)
            return {t: 1 + 10**9 * (n + smoothing) // size for t, n in group.items()}

        usual = shares(whole)
        for s in names:
            own = shares(groups[s])
            pairs = [(o, sum(abs(own[t] - q) for t, q in shares(groups[o]).items())) for o in names if o != s]
            terms = [(t, own[t] - usual[t]) for t in kept if groups[s][t] and own[t] > usual[t]]
            for part, values, most in (("pair", pairs, None), ("term", terms, top)):
                values.sort(key=lambda v: (-v[1], v[0].encode()))
                found |= {(lang, s, part, item, value, i) for i, (item, value) in enumerate(values[:most], 1)}
    return found


def test_equals_a_plain_computation(spark, monkeypatch):
    monkeypatch.setattr(divergence, "BLOCK_TERMS", 7)
    rng = random.Random(3)
    vocabulary = [f"{a}{b}" for a in ("Wort", "été", "x", "ÀB", "语") for b in "abcdefghij"]
    rows = []
    for i in range(400):
        lang, source = rng.choice(["en", "de", None]), rng.choice(["a", "b", "b", "b", "c", None, "ü"])
        words = rng.choices(vocabulary[ord(source or "a") % 7 :], k=rng.randrange(30))
        rows.append((i, rng.choice([" ", "\n", "-1"]).join(words), lang, source, 7, "other column"))
    rows += [(None, None, "en", "null text", 0, None), (1, "", "en", "empty text", 0, None), (1, "rare only", "xx", "p", 0, None)]
    rows += [(1, "one long word " + "y" * 50_000, "xx", "q", 0, None)] * 2
    found = divergence.source_divergence(spark.createDataFrame(rows, SCHEMA), least_docs=8, smoothing=5, top_terms=4)
    assert {tuple(r) for r in found.collect()} == _expected(rows, 8, 5, 4)


def test_no_documents(spark):
    assert divergence.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0


def test_each_term_of_a_group_is_counted_once_over_megabytes_of_text():
    texts = ["Wort wort\x1fx \u2003 " * 100_000, "", "\n", "1wort-é" * 300_000]
    batch = pa.record_batch({"lang": ["de"] * 4, "source": ["a"] * 4, "text": texts})
    found = [r for b in divergence._count_terms([batch.slice(0, 0), batch]) for r in b.to_pylist()]
    expected = {"wort": (500_000, 2), "x": (100_000, 1), "\u2003": (100_000, 1), "é": (300_000, 1)}
    assert len(found) == 4 and {r["term"]: (r["n"], r["docs"]) for r in found} == expected
