"""Benchmark items that occur in training documents, found by SimHash and checked exactly.

Each benchmark item is compared with document windows of its own size.  Only windows that are
aligned on a shingle of some item can be similar to one, so the others are never built.  A window's
64-bit SimHash is looked up in a multi-index: fingerprints within ``RADIUS`` bits agree up to
``RADIUS // BLOCKS`` bits in one of ``BLOCKS`` blocks at least, by the pigeonhole principle.
What it finds is checked on the exact weighted similarity of the shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmill.llm.hashing import NON_ALPHANUMERIC, hash_words, shingles
from logmill.llm.storage import stored_from_texts
from logmill.session import ship_package

BLOCKS, BLOCK_BITS = 8, 8
#: Windows at the least similarity of 0.8 lie about 10 bits from their item, 20 at the very most.
RADIUS = 20
#: Text of the benchmark that is searched for in one pass over the documents.
PASS_BYTES = 16 << 20

_FLIPS = np.array(
    [sum(1 << b for b in bits) for n in range(RADIUS // BLOCKS + 1) for bits in combinations(range(BLOCK_BITS), n)], dtype=np.int64
)
_BITS = np.arange(64, dtype=np.uint64)


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Words are runs of letters and digits in lower case: markup stuck to a word doesn't hide it."""
    return hash_words(pc.utf8_lower(texts.cast(pa.large_string())), NON_ALPHANUMERIC)


class _Items:
    """Benchmark items, indexed by shingle and by the blocks of their fingerprints."""

    def __init__(self, ids: list, texts: list, words: int, shared: tuple[np.ndarray, np.ndarray]):
        hashes, bounds = _word_hashes(pa.array(texts, pa.large_string()))
        rows = [i for i in range(len(ids)) if bounds[i + 1] - bounds[i] >= words]
        self.words, self.ids = words, [ids[i] for i in rows]
        self.sizes = np.array([bounds[i + 1] - bounds[i] for i in rows], np.int64)
        lists = [shingles(hashes[bounds[i] : bounds[i + 1]], words) for i in rows]
        self.shared, self.holders = shared
        self.sets = [np.unique(x) for x in lists]
        self.known = np.unique(np.concatenate(self.sets)) if lists else np.empty(0, np.uint64)
        self.totals = [self.weigh(s).sum() for s in self.sets]
        self.fingerprints = np.array([self.fingerprint(s) for s in self.sets], np.uint64)
        # Where each shingle stands in items, as (place, size of the item), in the order of `known`.
        at = np.concatenate([np.searchsorted(self.known, x) for x in lists]) if lists else np.empty(0, np.int64)
        places = [np.stack([np.arange(len(x)), np.full(len(x), n)], axis=1) for x, n in zip(lists, self.sizes, strict=True)]
        pairs = np.unique(np.column_stack([at, np.concatenate(places)]), axis=0) if lists else np.empty((0, 3), np.int64)
        self.places, self.place_starts = pairs[:, 1:], np.searchsorted(pairs[:, 0], np.arange(len(self.known) + 1))
        self.blocks = []
        for b in range(BLOCKS):
            values = (self.fingerprints >> np.uint64(b * BLOCK_BITS)).astype(np.int64) & ((1 << BLOCK_BITS) - 1)
            order = np.argsort(values, kind="stable")
            self.blocks.append((order, np.searchsorted(values[order], np.arange((1 << BLOCK_BITS) + 1))))

    def holds(self, items: np.ndarray) -> np.ndarray:
        """Which of the shingles ``items`` stand in some benchmark item."""
        return self.known[np.minimum(np.searchsorted(self.known, items), len(self.known) - 1)] == items

    def weigh(self, items: np.ndarray) -> np.ndarray:
        """1 over the number of items that hold a shingle: what many share says little about any one of them."""
        if not len(self.shared):
            return np.ones(len(items))
        at = np.minimum(np.searchsorted(self.shared, items), len(self.shared) - 1)
        return np.where(self.shared[at] == items, 1 / self.holders[at], 1.0)

    def fingerprint(self, items: np.ndarray) -> np.uint64:
        """The SimHash of a set; shingles that no item holds weigh no more than the others do on average."""
        weights, known = self.weigh(items), self.holds(items)
        weights[~known] = np.minimum(weights[~known], weights[known].mean())
        signs = ((items[:, None] >> _BITS) & np.uint64(1)).astype(np.float64) * 2 - 1
        return np.bitwise_or.reduce(np.where(weights @ signs > 0, np.uint64(1) << _BITS, np.uint64(0)))

    def similarity(self, window: np.ndarray, i: int) -> float:
        """Shared weight over joint weight of a window and an item.

        A shingle that the item lacks weighs no more than the item's own do on average: else one changed
        word would outweigh a passage that several items have.
        """
        own = np.isin(window, self.sets[i], assume_unique=True)
        foreign = np.minimum(self.weigh(window[~own]), self.totals[i] / len(self.sets[i])).sum()
        return float(self.weigh(window[own]).sum() / (self.totals[i] + foreign))

    def within_radius(self, fingerprint: np.uint64) -> np.ndarray:
        """Every item whose fingerprint lies within the radius."""
        near = []
        for b, (order, starts) in enumerate(self.blocks):
            value = int(fingerprint >> np.uint64(b * BLOCK_BITS)) & ((1 << BLOCK_BITS) - 1)
            near += [order[starts[v] : starts[v + 1]] for v in value ^ _FLIPS]
        found = np.unique(np.concatenate(near))
        return found[np.bitwise_count(self.fingerprints[found] ^ fingerprint) <= RADIUS]

    def windows(self, text: np.ndarray, found: np.ndarray) -> np.ndarray:
        """``(start, size)`` of the windows in which a shingle of ``text`` stands where an item has it."""
        at = np.searchsorted(self.known, found)
        spans = self.place_starts[at + 1] - self.place_starts[at]
        rows = np.repeat(self.place_starts[at] - np.cumsum(spans) + spans, spans) + np.arange(spans.sum())
        places = self.places[rows]
        starts = np.clip(np.repeat(text, spans) - places[:, 0], 0, None)
        return np.unique(np.column_stack([starts, places[:, 1]]), axis=0)


def _search(items: _Items, similarity: float, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    listed = np.zeros(1 << 22, bool)  # tells most foreign shingles apart without a search
    mask = np.uint64(len(listed) - 1)
    listed[items.known & mask] = True
    for batch in batches:
        hashes, bounds = _word_hashes(batch.column("text"))
        out = []
        for row in range(len(bounds) - 1):
            text = hashes[bounds[row] : bounds[row + 1]]
            if len(text) < items.words:
                continue
            all_shingles = shingles(text, items.words)
            at = np.flatnonzero(listed[all_shingles & mask])
            at = at[items.holds(all_shingles[at])]
            if not len(at):
                continue
            best: dict[int, tuple] = {}
            for start, size in items.windows(at, all_shingles[at]):
                window = np.unique(all_shingles[start : start + size - items.words + 1])
                near = items.within_radius(items.fingerprint(window))
                for i in near[items.sizes[near] == size]:
                    score = items.similarity(window, i)
                    if score >= similarity and score > best.get(i, (0,))[0]:
                        best[i] = (score, int(start), int(size))
            doc_id = batch.column("doc_id")[row].as_py()
            out += [(doc_id, items.ids[i], *found) for i, found in sorted(best.items())]
        columns = zip(*out, strict=True) if out else [[]] * 5
        kinds = (pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64())
        names = ["doc_id", "item_id", "similarity", "first_word", "n_words"]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)


def _shared_shingles(benchmark: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The shingles that several different texts of the whole benchmark hold, sorted, and how many do."""

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, bounds = _word_hashes(batch.column("text"))
            for a, b in zip(bounds, bounds[1:], strict=False):
                if b - a >= words:
                    found = np.unique(shingles(hashes[a:b], words))
                    yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], names=["shingle"])

    texts = benchmark.select("text").filter("text is not null").distinct()
    counts = texts.mapInArrow(held, "shingle long").groupBy("shingle").agg(F.count("*").alias("n")).filter("n > 1").toArrow()
    found = counts["shingle"].to_numpy().astype(np.int64).view(np.uint64)
    order = np.argsort(found)
    return found[order], counts["n"].to_numpy()[order]


def _passes(benchmark: DataFrame) -> Iterator[tuple[list, list]]:
    """The benchmark in parts of about ``PASS_BYTES`` of text, one at a time."""
    ids, texts, size = [], [], 0
    for item_id, text in benchmark.select(F.col("item_id").cast("long"), "text").filter("text is not null").toLocalIterator():
        ids.append(item_id)
        texts.append(text)
        size += len(text.encode())
        if size >= PASS_BYTES:
            yield ids, texts
            ids, texts, size = [], [], 0
    yield ids, texts


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """Find the items of ``benchmark(item_id, text)`` that occur in ``docs(doc_id, text)``.

    Returns one row for each document and item whose weighted ``words``-word shingles reach the
    ``similarity`` (shared weight over joint weight) with a window as long as the item:
    ``doc_id``, ``item_id``, ``similarity``, and the window with the best one as ``first_word``
    (from 0) and ``n_words``.  Words are runs of letters and digits, in lower case.  A shingle
    weighs 1 over the number of different texts in the benchmark that hold it, and one that the
    item lacks no more than the item's own do on average.

    Null and empty texts have no passages.  Items of fewer than ``words`` words tell no
    leak from chance and are not searched for.  Of rows that repeat a document's or an item's
    id, the best match counts.  Other columns are ignored.  A large benchmark takes one pass
    over the documents for every ``PASS_BYTES`` of its text, so what a task holds is bounded.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "doc_id long, item_id long, similarity double, first_word long, n_words long"
    found, shared = None, _shared_shingles(benchmark, words)
    for ids, texts in _passes(benchmark):
        items = spark.sparkContext.broadcast(_Items(ids, texts, words, shared))
        part = docs.mapInArrow(lambda batches, items=items: _search(items.value, similarity, batches), schema)
        found = part if found is None else found.union(part)
    rest = F.struct("similarity", -F.col("first_word"), "first_word", "n_words")
    best = stored_from_texts(found, "passages").groupBy("doc_id", "item_id").agg(F.max(rest).alias("best"))
    return best.select("doc_id", "item_id", "best.similarity", "best.first_word", "best.n_words")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """``docs`` without the documents that hold a passage of the benchmark.

    A row without a ``doc_id`` can't be told from others, so it goes if any such row holds a passage.
    """
    leaks = benchmark_passages(docs, benchmark, words, similarity).select(F.col("doc_id").alias("_leak")).distinct()
    return docs.join(leaks, docs["doc_id"].cast("long").eqNullSafe(leaks["_leak"]), "left_anti")
