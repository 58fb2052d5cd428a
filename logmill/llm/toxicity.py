"""Toxic spans from a linear-chain conditional random field over words.

The field has two states, clean and toxic.  A word's features are itself and its beginnings, so
compounds and endings of a toxic stem are known too.  Features that stand in toxic documents far more
often than in clean ones, counted over every labelled document, are marks; that a word has one is a
feature of its own, so toxic words count that are too rare for the documents the field is fitted on.
Forward and backward passes give every word's
probability of being toxic; they run over all documents of a batch at once, in blocks.  A document's
score comes from these probabilities, and words above one half are its offending spans.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmill.llm.labelled import sample_ids
from logmill.llm.hashing import mix
from logmill.llm.storage import stored
from logmill.operators.joins import checked_broadcast
from logmill.session import ship_package

#: Documents of each label that the model is fitted on, and the longest text among them in bytes.
MOST_LABELLED, LONGEST_LABELLED = 600, 20_000
#: Beginnings of a word that are features, in bytes; the last is the word up to that length.
PREFIXES = (4, 5, 6, 7, 8, 12)
BUCKETS = 1 << 18
#: The feature of all words that have a mark; ``BUCKETS`` itself stands for no feature.
MARKED = BUCKETS + 1

_LETTER = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])
_BLOCK = 256


class Words:
    """The words (runs of letters) of several texts: first and last bytes, features, and starts of texts."""

    def __init__(self, texts: list[str | None]):
        encoded = [(t or "").lower().encode("utf-8", "surrogatepass") for t in texts]
        data = np.frombuffer(b"\n".join([*encoded, b"\0" * PREFIXES[-1]]), np.uint8)
        self.text_bytes = np.cumsum([0] + [len(e) + 1 for e in encoded])
        inside = _LETTER[data]
        edge = np.diff(inside, prepend=False, append=False)
        self.starts, self.ends = np.flatnonzero(edge)[::2], np.flatnonzero(edge)[1::2]
        self.bounds = np.searchsorted(self.starts, self.text_bytes)
        lengths = self.ends - self.starts
        features, h = [], np.zeros(len(self.starts), np.uint64)
        for i in range(PREFIXES[-1]):
            if i < PREFIXES[0]:
                inside_word = lengths > i
            else:
                inside_word = inside_word & (lengths > i)
            h = np.where(inside_word, h * np.uint64(0x100000001B3) + data[self.starts + i] + np.uint64(1), h)
            if i + 1 in PREFIXES:
                # A word that is shorter than the beginning has no such feature of its own.
                features.append(np.where(lengths > i, mix(h + np.uint64(i)) & np.uint64(BUCKETS - 1), np.uint64(BUCKETS)))
        whole = mix(h ^ (lengths.astype(np.uint64) << np.uint64(56))) & np.uint64(BUCKETS - 1)
        self.features = np.stack([*features, whole], axis=1).astype(np.int32)


def _products(steps: np.ndarray) -> np.ndarray:
    """Row vectors ``v[t] = v[t - 1] @ steps[t]``, scaled to sum to 1, from an even start.

    ``steps`` holds the entries of the 2 x 2 matrices in its four rows.  Blocks of steps advance
    side by side from both unit vectors; a short pass over the blocks then tells which mixture
    of the two each block starts from.
    """
    n = steps.shape[1]
    blocks = -(-n // _BLOCK)
    padded = np.repeat([[1.0], [0.0], [0.0], [1.0]], blocks * _BLOCK, axis=1)
    padded[:, :n] = steps
    m = np.ascontiguousarray(padded.reshape(4, blocks, _BLOCK).transpose(2, 0, 1))
    units = np.empty((_BLOCK, 4, blocks))
    v = np.repeat([[1.0], [0.0], [0.0], [1.0]], blocks, axis=1)
    for t in range(_BLOCK):
        np.multiply(v[0::2], m[t, 0], out=units[t, 0::2])
        np.multiply(v[0::2], m[t, 1], out=units[t, 1::2])
        units[t, 0::2] += v[1::2] * m[t, 2]
        units[t, 1::2] += v[1::2] * m[t, 3]
        v = units[t]
        if t % 16 == 15:  # often enough that nothing overflows
            v /= v.sum(0)
    one, starts = 0.5, np.empty(blocks)
    for b, (u00, u01, u10, u11) in enumerate(units[-1].T.tolist()):
        starts[b] = one
        clean, toxic = (1 - one) * u00 + one * u10, (1 - one) * u01 + one * u11
        one = toxic / (clean + toxic)
    out = (1 - starts) * units[:, :2] + starts * units[:, 2:]
    out = out.transpose(1, 2, 0).reshape(2, -1)[:, :n]
    return out / out.sum(0)


class SpanTagger:
    """Weights of the field: one per feature for the toxic state, and a matrix of transitions."""

    def __init__(self, marks: np.ndarray):
        self.marks, self.weights = marks, np.zeros(BUCKETS + 2)
        self.moves = np.array([[0.98, 0.02], [0.8, 0.2]])
        self.bias, self.scale = -4.0, np.array([0.0, 0.0, 0.0])

    def marked(self, words: Words) -> np.ndarray:
        return self.marks[words.features].any(1)

    def _steps(self, words: Words) -> np.ndarray:
        evidence = self.weights[words.features].sum(1) + self.weights[MARKED] * self.marked(words)
        odds = np.exp(np.clip(self.bias + evidence, -12, 12))
        steps = np.repeat(self.moves.reshape(4, 1), len(odds), axis=1)
        first = words.bounds[:-1][np.diff(words.bounds) > 0]
        steps[2:, first] = steps[:2, first]  # a text starts as if after a clean word, whatever came before
        steps[1::2] *= odds
        return steps

    def marginals(self, words: Words) -> np.ndarray:
        """Each word's probability of the toxic state, given its whole text."""
        if not len(words.starts):
            return np.empty(0)
        steps = self._steps(words)
        forward, backward = _products(steps), np.full((2, len(words.starts)), 0.5)
        if len(words.starts) > 1:
            backward[:, :-1] = _products(steps[[0, 2, 1, 3], :0:-1])[:, ::-1]
        both = forward * backward
        return both[1] / both.sum(0)

    def fit(self, words: Words, tags: np.ndarray, rounds: int = 40, rate: float = 0.5, decay: float = 1e-3) -> SpanTagger:
        """Follow the likelihood's gradient: observed minus expected toxic words for every feature.

        The weight of having a mark comes first, from as many rounds of its own; the other features then
        hold only what sets a word apart from others with a mark.
        """
        squares, bias_square = np.full(BUCKETS + 2, 1e-3), 1e-3
        marked = self.marked(words)
        after = np.zeros(len(tags), bool)
        after[1:] = tags[:-1]
        after[words.bounds[:-1][np.diff(words.bounds) > 0]] = False
        for state in (0, 1):  # transitions are observed, so their best values are plain shares
            rows = tags[after == bool(state)]
            share = (rows.sum() + 1) / (len(rows) + 20)
            self.moves[state] = 1 - share, share
        self.bias = 0.0
        for i in range(-rounds, rounds):
            missing = tags - self.marginals(words)
            gradient = np.zeros(BUCKETS + 2)
            if i >= 0:
                gradient += np.bincount(words.features.ravel(), np.repeat(missing, words.features.shape[1]), BUCKETS + 2)
            gradient[MARKED] = missing[marked].sum()
            gradient -= decay * self.weights * len(PREFIXES)
            gradient[BUCKETS] = 0
            squares += gradient**2
            self.weights += rate * gradient / np.sqrt(squares)
            bias_square += missing.sum() ** 2
            self.bias += rate * missing.sum() / np.sqrt(bias_square)
        return self

    def summary(self, words: Words, marginals: np.ndarray) -> np.ndarray:
        """What a document's score is made of: expected toxic words, the most certain one, and the length."""
        rows = []
        for a, b in zip(words.bounds, words.bounds[1:], strict=False):
            p = marginals[a:b]
            rows.append((1.0, np.log(p.sum() + 0.01), p.max(initial=0.0), np.log1p(b - a)))
        return np.array(rows).reshape(-1, 4)

    def calibrate(self, summary: np.ndarray, labels: np.ndarray, weight: np.ndarray) -> SpanTagger:
        """Logistic regression from summaries to labels, by Newton's method."""
        self.scale = np.zeros(summary.shape[1])
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(summary @ self.scale, -30, 30)))
            slope = summary.T @ (weight * (labels - p)) - 0.1 * self.scale
            curve = (summary * (weight * p * (1 - p))[:, None]).T @ summary + 0.1 * np.eye(len(self.scale))
            self.scale = self.scale + np.linalg.solve(curve, slope)
        return self

    def score(self, summary: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(summary @ self.scale, -30, 30)))


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many clean and toxic documents of a task hold each feature; ``MARKED`` counts the documents."""
    held = np.zeros((2, BUCKETS + 2), np.int64)
    for batch in batches:
        for start in range(0, len(batch), 1024):
            part = batch.slice(start, 1024)
            words = Words(part.column("text").to_pylist())
            for label, a, b in zip(part.column("label").to_pylist(), words.bounds, words.bounds[1:], strict=False):
                held[label, words.features[a:b]] += 1  # adds 1 to a feature however often it is listed
                held[label, MARKED] += 1
    at = np.flatnonzero(held.any(0))
    yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(held[0, at]), pa.array(held[1, at])], names=["feature", "clean", "toxic"])


def toxic_marks(held: np.ndarray, least_documents: int = 4, least_odds: float = 15.0) -> np.ndarray:
    """The features that tell toxic words, from the numbers of clean and toxic documents that hold each.

    They are found in ``least_documents`` toxic documents or more, and there ``least_odds`` times as
    often as in clean ones.
    """
    clean, toxic = np.maximum(held[:, MARKED], 1)
    marks = (held[1] >= least_documents) & (held[1] / toxic >= least_odds * (held[0] + 0.5) / clean)
    marks[BUCKETS:] = False
    return marks


def _spans(text: str, words: Words, row: int, toxic: np.ndarray) -> list[dict]:
    """Character offsets of the toxic words of one text; neighbouring ones form one span."""
    a, b = words.bounds[row], words.bounds[row + 1]
    at = a + np.flatnonzero(toxic[a:b])
    if not len(at):
        return []
    lowered = text.lower()
    if len(lowered) != len(text):  # rare letters grow in lower case: place every character by its own length
        place = np.repeat(np.arange(len(text)), [len(c.lower().encode("utf-8", "surrogatepass")) for c in text])
    else:
        data = np.frombuffer(lowered.encode("utf-8", "surrogatepass"), np.uint8)
        place = np.cumsum((data & 0xC0) != 0x80) - 1
    spans: list[dict] = []
    for i in at:
        start, end = (int(place[min(x - words.text_bytes[row], len(place) - 1)]) for x in (words.starts[i], words.ends[i] - 1))
        if spans and last == i - 1:
            spans[-1]["end"] = end + 1
        else:
            spans.append({"start": start, "end": end + 1})
        last = i
    return spans


def score_toxicity(docs: DataFrame, labels: DataFrame, most_labelled: int = MOST_LABELLED) -> DataFrame:
    """Score every whole text of ``docs(doc_id, text)``: ``doc_id``, ``score`` and the offending ``spans``.

    ``labels(doc_id, label)`` marks documents with 1 (toxic) or 0.  Which words are toxic is counted over
    all of them; the field is fitted on at most ``most_labelled`` documents of each label, of
    ``LONGEST_LABELLED`` bytes or less.  ``spans`` holds ``start`` and ``end`` (exclusive) in characters.

    Null and empty texts have no spans and the score of a text without words.  Rows that repeat an
    id are scored one by one; other columns are ignored.  An id with several labels counts with the
    smallest.  Without labels of both kinds, every score is 0.5.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = labels.filter("doc_id is not null and label is not null").groupBy("doc_id").agg(F.min("label").cast("int").alias("label"))
    known, _ = checked_broadcast(stored(known, "toxicity-labels"))
    labelled = texts.filter("text is not null").join(known, "doc_id")
    counts = labelled.select("text", "label").mapInArrow(_document_counts, "feature long, clean long, toxic long")
    counts = counts.groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toArrow()
    held = np.zeros((2, BUCKETS + 2), np.int64)
    held[:, counts["feature"].to_numpy()] = counts["clean"].to_numpy(), counts["toxic"].to_numpy()

    short = labelled.filter(F.octet_length("text") <= LONGEST_LABELLED)
    sample = sample_ids(stored(short.select("doc_id", "label"), "toxicity-sample"), most_labelled)
    rows = short.join(F.broadcast(sample.select("doc_id")), "doc_id").dropDuplicates(["doc_id"]).orderBy("doc_id").toPandas()
    tagger = SpanTagger(toxic_marks(held))
    if rows["label"].nunique() == 2:
        words, toxic = Words(rows["text"].tolist()), rows["label"].to_numpy() == 1
        tagger.fit(words, tagger.marked(words) & np.repeat(toxic, np.diff(words.bounds)))
        weight = np.where(toxic, held[1, MARKED] / toxic.sum(), held[0, MARKED] / (~toxic).sum())
        tagger.calibrate(tagger.summary(words, tagger.marginals(words)), toxic.astype(float), weight / weight.mean())
    else:
        tagger.scale = np.zeros(4)
    model = spark.sparkContext.broadcast(tagger)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = model.value
        spans_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            for start in range(0, len(batch), 1024):  # bounds the arrays that are held at once
                part = batch.slice(start, 1024)
                texts = part.column("text").to_pylist()
                words = Words(texts)
                marginals = m.marginals(words)
                spans = [_spans(t or "", words, i, marginals > 0.5) for i, t in enumerate(texts)]
                scores = m.score(m.summary(words, marginals))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(scores), pa.array(spans, spans_type)], names=["doc_id", "score", "spans"]
                )

    return texts.mapInArrow(score, "doc_id long, score double, spans array<struct<start:int,end:int>>")
