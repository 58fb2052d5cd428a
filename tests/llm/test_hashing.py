"""Word hashes don't depend on where a word stands."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from logmill.llm.hashing import NON_ALPHANUMERIC, WHITESPACE, hash_words


def test_hashes_depend_on_the_word_alone():
    long = " ".join(f"w{i % 1000}" for i in range(100_000))  # longer than what is hashed at once
    texts = ["One\ttwo", None, "", "  ", "two", "three", long, "x" * 300_000, "ONE", "é-two"]
    hashes, bounds = hash_words(pa.array(texts), WHITESPACE)
    words = [(t or "").lower().split() for t in texts]
    assert np.diff(bounds).tolist() == [len(w) for w in words]
    every = [w for row in words for w in row]
    by_word = dict(zip(every, hashes.tolist(), strict=True))
    assert [by_word[w] for w in every] == hashes.tolist()
    assert len(set(by_word.values())) == len(by_word)
    alone, _ = hash_words(pa.array(["w7"]), WHITESPACE)
    assert alone.tolist() == [by_word["w7"]]
    assert hash_words(pa.array(["é-two"]), NON_ALPHANUMERIC)[0][1] == by_word["two"]
