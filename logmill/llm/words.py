"""Words of whole Arrow text columns as strings, counted a few megabytes of text at a time."""

from __future__ import annotations

import re
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SLICE_BYTES = 4 << 20


def counted_words(texts: pa.Array, separators: bytes) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray]]:
    """``(text numbers, words, counts)`` of slices of whole texts; each pair of text and word comes once.

    ``separators`` are the Latin-1 characters that stand between words, ``?`` among them.  Characters beyond
    Latin-1 part words too.  Only ``A`` to ``Z`` are lower-cased.  Words with bytes that aren't UTF-8 are left
    out whole.  Null and empty texts have no words.
    """
    letters = re.escape(bytes(set(range(256)) - set(separators)).decode("latin-1"))
    damaged = re.compile(f"[{letters}]*[\udc80-\udcff][{letters}\udc80-\udcff]*")
    to_words = bytes.maketrans(separators + ascii_uppercase.encode(), b" " * len(separators) + ascii_lowercase.encode())

    def spaced(text: bytes) -> str:
        try:
            decoded = text.decode()
        except UnicodeDecodeError:
            decoded = damaged.sub(" ", text.decode("utf-8", "surrogateescape"))
        return decoded.encode("latin-1", "replace").translate(to_words).decode("latin-1")

    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    i = 0
    while i < len(texts):
        done = ends[i - 1] if i else 0
        j = max(i + 1, int(np.searchsorted(ends, done + _SLICE_BYTES, "right")))
        lists = pc.ascii_split_whitespace(pa.array(map(spaced, texts.slice(i, j - i).to_pylist()), pa.large_string()))
        # Pairs of numbers are grouped several times faster than pairs with a string.
        words = pc.list_flatten(lists).dictionary_encode()
        pairs = pa.table({"text": pc.list_parent_indices(lists), "word": words.indices})
        counts = pairs.group_by(["text", "word"], use_threads=False).aggregate([([], "count_all")])
        counts = counts.set_column(1, "word", words.dictionary.take(counts["word"]))
        counts = counts.filter(pc.not_equal(counts["word"], ""))
        yield counts["text"].to_numpy() + i, counts["word"].combine_chunks(), counts["count_all"].to_numpy()
        i = j
