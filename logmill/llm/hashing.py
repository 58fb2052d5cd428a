"""Words of whole Arrow text columns as 64-bit hashes, computed with array operations.

A word's hash depends only on its bytes, so every task and every run agrees on it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

#: Bytes between words when only whitespace parts them: space and U+0009 to U+000D.
WHITESPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Every ASCII byte that is neither a letter nor a digit.
NON_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint64) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SLICE_BYTES = 1 << 18


def _power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base from 1 up, and of its inverse modulo 2**64 from 0 up."""
    powers = np.multiply.accumulate(np.full(length, _BASE))
    inverse = np.full(length, pow(int(_BASE), -1, 1 << 64), np.uint64)
    inverse[:1] = 1
    return powers, np.multiply.accumulate(inverse)


_powers, _inverses = _power_tables(_SLICE_BYTES)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits (the finaliser of a 64-bit Murmur hash)."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


#: Odd factors that make a word's share in a shingle depend on its place.
_PLACES = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


def _slice_hashes(data: np.ndarray, text_starts: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and first bytes of the words in ``data``; a word never runs over a text's start."""
    inside = ~separators[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = text_starts[text_starts < len(data)]
    first[edges] = inside[edges]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.empty(0, np.uint64), starts
    # Each byte is weighed by its place in the slice, and each word's sum then moved back to its first byte.
    powers, inverses = (_powers, _inverses) if len(data) <= len(_powers) else _power_tables(len(data))
    terms = np.where(separators, np.uint64(0), _LOWER)[data]
    terms *= powers[: len(data)]
    return mix(np.add.reduceat(terms, starts) * inverses[starts]), starts


def hash_words(texts: pa.Array, separators: np.ndarray = WHITESPACE) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, bounds)``: the words of text ``i`` are ``hashes[bounds[i]:bounds[i + 1]]``.

    ``A`` to ``Z`` count as ``a`` to ``z``.  Null and empty texts have no words.
    """
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    hashes, bounds, done, i = [np.empty(0, np.uint64)], np.zeros(len(texts) + 1, np.int64), 0, 0
    while i < len(texts):  # whole texts, about a quarter of a megabyte at a time
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + _SLICE_BYTES, "right")) - 1)
        at = offsets[i : j + 1] - offsets[i]
        found, starts = _slice_hashes(data[offsets[i] : offsets[j]], at, separators)
        bounds[i : j + 1] = done + np.searchsorted(starts, at)
        hashes.append(found)
        done += len(found)
        i = j
    return np.concatenate(hashes), bounds


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every ``size`` words in a row; fewer words make one shingle of them all."""
    if not len(words):
        return words
    n = max(1, len(words) - size + 1)
    total = np.full(n, min(size, len(words)), np.uint64)
    for j in range(min(size, len(words))):
        total += words[j : j + n] * _PLACES[j % len(_PLACES)]
    return mix(total)
