"""Spelling variants: words that differ in one letter from a word far more frequent.

A word's letters are a set of bits, one for each first, second, third ``e`` and so on.  Replacing a
letter changes two of these bits, adding or dropping one changes a single bit.  The bits are dealt to a few parts, and a
word gets a signature for each way to leave out as many parts as bits may change: two such words agree in
at least one signature.  So an equality join finds all candidates, whose edit distance is then checked.

Words made of the same letters are many, so a signature also holds the first or the last half of the
word.  One changed letter leaves one half of the shorter word intact, so this loses nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmill.llm.hashing import mix
from logmill.llm.storage import stored
from logmill.llm.words import counted_words
from logmill.session import ship_package

#: Words are runs of ASCII letters and of U+00C0 to U+00FF, once ``A`` to ``Z`` are lower-cased.
SEPARATORS = bytes(set(range(0xC0)) - set(ascii_letters.encode()))
#: Parts of the letter bits by how many bits change: fewer signatures, or fewer false candidates.
PARTS = {1: 3, 2: 5}

#: A word stands beside others of its length, or beside those one letter longer or shorter.
_SAME, _SHORTER, _LONGER = 0, 1, 2
_FACTORS = mix(np.arange(101, 133, dtype=np.uint64)) | np.uint64(1)


def count_words(docs: DataFrame, least_letters: int = 6) -> DataFrame:
    """``(word, n)``: how often each word of ``least_letters`` or more occurs in the whole texts of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, words, counts in counted_words(batch.column("text"), SEPARATORS):
                long = pc.greater_equal(pc.utf8_length(words), least_letters)
                words = words.filter(long).dictionary_encode()
                n = np.bincount(words.indices, counts[long], len(words.dictionary)).astype(np.int64)
                yield from pa.table({"word": words.dictionary.cast(pa.string()), "n": n}).to_batches(max_chunksize=1 << 16)

    ship_package(docs.sparkSession)
    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _letter_bits(letters: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each letter and how often it came before in its word, and the word it belongs to."""
    order = np.lexsort((letters, word))
    letters, word = letters[order], word[order]
    places = np.arange(len(letters))
    new = np.ones(len(letters), bool)
    new[1:] = (letters[1:] != letters[:-1]) | (word[1:] != word[:-1])
    earlier = places - np.maximum.accumulate(np.where(new, places, 0))
    return mix(letters << np.uint64(32) | earlier.astype(np.uint64)), word


def signatures(words: list[str]) -> Iterator[tuple[int, np.ndarray]]:
    """``(side, keys)`` for all ``words`` at once; near words meet in a key, on sides that belong together."""
    lengths = np.array([len(w) for w in words], np.int64)
    ends = np.cumsum(lengths)
    starts = ends - lengths
    word = np.repeat(np.arange(len(words)), lengths)
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    place = np.arange(len(letters)) - starts[word]
    from_end = lengths[word] - 1 - place

    def running(position: np.ndarray) -> np.ndarray:
        sums = np.cumsum(mix(letters * _FACTORS[30] + position.astype(np.uint64)), dtype=np.uint64)
        return np.append(np.uint64(0), sums)

    from_start, to_end = running(place), running(from_end)
    bits, bit_word = _letter_bits(letters, word)
    for changed, n_parts in PARTS.items():
        parts = np.zeros((len(words), n_parts), np.uint64)
        np.add.at(parts, (bit_word, (bits >> np.uint64(8)) % np.uint64(n_parts)), bits)
        for side in (_SAME,) if changed == 2 else (_SHORTER, _LONGER):
            shorter = lengths - (side == _LONGER)
            half = shorter // 2
            halves = from_start[starts + half] - from_start[starts], to_end[ends] - to_end[ends - half]
            for i, half_sum in enumerate(halves):
                for j, left_out in enumerate(combinations(range(n_parts), changed)):
                    kind = np.full(len(words), 1000 * changed + 100 * i + j, np.uint64)
                    key = half_sum * _FACTORS[29] + shorter.astype(np.uint64) * _FACTORS[28] + kind * _FACTORS[27]
                    for part in set(range(n_parts)) - set(left_out):
                        key += parts[:, part] * _FACTORS[part]
                    yield side, mix(key).view(np.int64)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for side, keys in signatures(batch.column("word").to_pylist()):
            columns = [pa.array(np.full(len(keys), side, np.int32)), pa.array(keys), batch.column("word"), batch.column("n")]
            yield pa.RecordBatch.from_arrays(columns, names=["side", "key", "word", "n"])


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n, other, other_n)`` for all ``words(word, n)`` that one added, dropped or replaced letter parts.

    Each pair comes in both directions.  ``word`` must be unique and not null.
    """
    ship_package(words.sparkSession)
    keys = stored(words.select("word", "n").mapInArrow(_sign, "side int, key long, word string, n long"), "word-signatures")
    left = keys.filter(F.col("side") != _LONGER)
    right = keys.filter(F.col("side") != _SHORTER).select("key", F.col("word").alias("other"), F.col("n").alias("other_n"))
    once = (F.col("side") == _SHORTER) | (F.col("word") < F.col("other"))
    near = left.join(right, "key").filter(once & (F.levenshtein("word", "other", 1) == 1))
    pairs = stored(near.select("word", "n", "other", "other_n").distinct(), "near-words")
    return pairs.union(pairs.select("other", "other_n", "word", "n"))


def _last_forms(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where the links of ``forms(word, form)`` lead in the end; each round doubles the steps."""
    reached = stored(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = stored(reached.join(onward, "root", "left").select("word", "root", "next"), "word-roots")
        if further.filter("next is not null").isEmpty():
            return reached
        reached = further.select("word", F.coalesce("next", "root").alias("root"))


def group_spellings(docs: DataFrame, least_letters: int = 6, least_count: int = 5, times: int = 5) -> DataFrame:
    """Lead each word of ``docs(text)`` to the form that it is probably a variant of.

    Words have ``least_letters`` letters and ``least_count`` occurrences or more in all texts together.  A word's
    ``form`` is the most frequent word within one letter (the first in code point order, if several are), if it is at least
    ``times`` as frequent.  Forms may have forms; ``root`` is the last of them, or the word itself.

    Returns ``word``, ``form``, ``root``, its count ``n``, ``n_near`` words within one letter, and ``form_n``.  Null and
    empty texts have no words; every row counts, repeated ones too; other columns are ignored.  ``times`` must
    exceed 1, so that forms can't lead in a circle.
    """
    if times <= 1:
        raise ValueError("times must exceed 1")
    words = stored(count_words(docs, least_letters).filter(F.col("n") >= least_count), "words")
    most = F.min(F.struct((-F.col("other_n")).alias("n"), F.col("other").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), most.alias("most"))
    form_n = -F.col("most.n")
    found = words.join(near, "word", "left").withColumn("is_variant", F.coalesce(form_n >= times * F.col("n"), F.lit(False)))
    found = found.select(
        "word",
        F.when(F.col("is_variant"), F.col("most.form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(F.col("is_variant"), form_n).alias("form_n"),
    )
    found = stored(found, "word-forms")
    roots = _last_forms(found.filter("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
