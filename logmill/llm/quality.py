"""Quality scores from a generalised additive model with pairwise interactions.

The model learns one lookup table for each feature and for some pairs of features.  Cyclic boosting
grows them: in every round each feature in turn gets a shallow tree, fitted to what the others leave
unexplained, whose leaves are added to the feature's table.  A document's score is then the sum of
one table entry for each feature and pair, which can be read off and explained.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmill.llm.hashing import hash_words, shingles
from logmill.llm.labelled import sample_ids
from logmill.llm.storage import stored, stored_from_texts
from logmill.session import ship_package

#: Labelled documents of each class that the model is fitted on.
MOST_LABELLED = 10_000

_CLASSES = {
    "upper": [b for b in range(128) if chr(b).isupper()],
    "lower": [b for b in range(128) if chr(b).islower()],
    "digits": [b for b in range(128) if chr(b).isdigit()],
    "stops": list(b".,;:!?"),
    "symbols": [b for b in range(33, 127) if not chr(b).isalnum() and b not in b".,;:!?'\"-()"],
    "marks": list(b"!?"),
    "foreign": list(range(128, 256)),
    "lines": [10],
}
_BYTE_CLASSES = np.array([np.isin(np.arange(256), members) for members in _CLASSES.values()], float).T
FEATURES = (
    "log_words", "bytes_per_word", "upper_share", "digit_share", "stops_per_word", "symbols_per_word", "marks_per_word",
    "foreign_share", "words_per_line", "distinct_words", "top_word_share", "distinct_triples",
)


def _features(data: np.ndarray, words: np.ndarray) -> list[float]:
    upper, lower, digits, stops, symbols, marks, foreign, lines = np.bincount(data, minlength=256) @ _BYTE_CLASSES
    size, n = max(len(data), 1), max(len(words), 1)
    _, counts = np.unique(words, return_counts=True)
    triples = len(np.unique(shingles(words, 3)))
    return [
        np.log1p(len(words)), size / n, upper / max(upper + lower, 1), digits / size, stops / n, symbols / n, marks / n,
        foreign / size, n / (lines + 1), len(counts) / n, counts.max(initial=0) / n, triples / max(n - 2, 1),
    ]


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").cast(pa.large_string())
        hashes, bounds = hash_words(texts)
        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        rows = [_features(data[ends[i] : ends[i + 1]], hashes[bounds[i] : bounds[i + 1]]) for i in range(len(texts))]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.list_(pa.float64()))], names=["doc_id", "features"])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AdditiveModel:
    """Lookup tables for single features and pairs of them; their sum is the log-odds of label 1."""

    def __init__(self, bins: int = 32, rounds: int = 150, pairs: int = 6, rate: float = 0.1, smoothing: float = 5.0):
        self.bins, self.rounds, self.n_pairs, self.rate, self.smoothing = bins, rounds, pairs, rate, smoothing

    def fit(self, x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> AdditiveModel:
        """Learn from rows of features and 0/1 labels; without both labels every score is 0.5."""
        self.intercept, self.pairs, self.pair_tables = 0.0, [], []
        self.edges = [np.unique(np.quantile(c, np.linspace(0, 1, self.bins + 1)[1:-1])) for c in x.T] if len(x) else [np.empty(0)] * x.shape[1]
        self.tables = [np.zeros(len(e) + 1) for e in self.edges]
        if len(np.unique(y)) < 2:
            return self
        mean = np.average(y, weights=weight)
        self.intercept = float(np.log(mean / (1 - mean)))
        b = self._binned(x)
        score = np.full(len(y), self.intercept)
        for _ in range(self.rounds):
            for f, table in enumerate(self.tables):
                step = self._stump(*self._sums(b[f], len(table), score, y, weight))
                table += step
                score += step[b[f]]
        gains = []
        for i, j in combinations(range(len(b)), 2):
            _, gain = self._quadrants(*self._pair_sums(b, i, j, score, y, weight))
            gains.append((gain, i, j))
        self.pairs = [(i, j) for gain, i, j in sorted(gains, reverse=True)[: self.n_pairs] if gain > 0]
        self.pair_tables = [np.zeros((len(self.tables[i]), len(self.tables[j]))) for i, j in self.pairs]
        for _ in range(self.rounds // 3):
            for (i, j), table in zip(self.pairs, self.pair_tables, strict=True):
                step, _ = self._quadrants(*self._pair_sums(b, i, j, score, y, weight))
                table += step
                score += step[b[i], b[j]]
        return self

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1: table entries added up, one array operation for each table."""
        b = self._binned(x)
        total = np.full(len(x), self.intercept)
        for f, table in enumerate(self.tables):
            total += table[b[f]]
        for (i, j), table in zip(self.pairs, self.pair_tables, strict=True):
            total += table[b[i], b[j]]
        return _sigmoid(total)

    def _binned(self, x: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(e, x[:, f], "right") for f, e in enumerate(self.edges)]

    @staticmethod
    def _sums(bins, size, score, y, weight):
        p = _sigmoid(score)
        return np.bincount(bins, weight * (y - p), size), np.bincount(bins, weight * p * (1 - p), size)

    def _pair_sums(self, b, i, j, score, y, weight):
        shape = len(self.tables[i]), len(self.tables[j])
        sums = self._sums(b[i] * shape[1] + b[j], shape[0] * shape[1], score, y, weight)
        return [s.reshape(shape) for s in sums]

    def _leaf(self, g, h):
        return self.rate * g / (h + self.smoothing)

    def _stump(self, g: np.ndarray, h: np.ndarray) -> np.ndarray:
        """The best two-leaf tree over a feature's bins."""
        left_g, left_h = np.cumsum(g), np.cumsum(h)
        right_g, right_h = left_g[-1] - left_g, left_h[-1] - left_h
        gain = left_g**2 / (left_h + self.smoothing) + right_g**2 / (right_h + self.smoothing)
        cut = int(np.argmax(gain))
        return np.where(np.arange(len(g)) <= cut, self._leaf(left_g[cut], left_h[cut]), self._leaf(right_g[cut], right_h[cut]))

    def _quadrants(self, g: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, float]:
        """The best tree that cuts both features once, and what it gains over no cut."""

        def parts(s):
            low = s.cumsum(0).cumsum(1)
            rows, columns, total = low[:, -1:], low[-1:, :], low[-1, -1]
            return np.stack([low, rows - low, columns - low, total - rows - columns + low])

        pg, ph = parts(g), parts(h)
        gain = (pg**2 / (ph + self.smoothing)).sum(0)
        i, j = np.unravel_index(int(np.argmax(gain)), gain.shape)
        leaves = self._leaf(pg[:, i, j], ph[:, i, j])
        quadrant = 2 * (np.arange(len(g))[:, None] > i) + (np.arange(g.shape[1])[None, :] > j)
        return leaves[quadrant], float(gain[i, j] - g.sum() ** 2 / (h.sum() + self.smoothing))


def _matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(FEATURES))


def score_quality(docs: DataFrame, labels: DataFrame, most_labelled: int = MOST_LABELLED) -> DataFrame:
    """Score every document of ``docs(doc_id, text)``: ``doc_id`` and ``score``, the probability of label 1.

    ``labels(doc_id, label)`` marks documents with 1 (good) or 0; at most ``most_labelled`` of
    each are fitted on.  Scores depend on whole texts only.  Null and empty texts have no words and are
    scored like that.  Rows that repeat an id are scored one by one; other columns are ignored.
    Without labels of both kinds every score is 0.5.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = stored_from_texts(texts.mapInArrow(_describe, "doc_id long, features array<double>"), "quality-features")
    sample = stored(sample_ids(labels, most_labelled), "quality-labels")
    shares = {r["label"]: r["n"] for r in labels.filter("label is not null").groupBy("label").agg(F.count("*").alias("n")).collect()}
    rows = described.join(F.broadcast(sample), "doc_id").dropDuplicates(["doc_id"]).orderBy("doc_id").toPandas()
    x, y = np.array(rows["features"].tolist(), float).reshape(-1, len(FEATURES)), rows["label"].to_numpy(float)
    # Each label weighs as much as it has rows outside the sample too.
    weight = np.array([shares[v] / max((y == v).sum(), 1) for v in y])
    model = docs.sparkSession.sparkContext.broadcast(AdditiveModel().fit(x, y, weight / weight.mean() if len(y) else weight))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.value.score(_matrix(batch.column("features")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], names=["doc_id", "score"])

    return described.mapInArrow(score, "doc_id long, score double")
