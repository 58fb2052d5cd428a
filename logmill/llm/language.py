"""Language identification by sparse multinomial logistic regression on character n-grams.

Texts become TF-IDF weights of hashed character n-grams.  The regression is trained by
follow-the-regularised-leader steps with an elastic-net penalty, which leaves most weights at zero;
a temperature fitted on rows that training has not seen makes its probabilities honest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmill.llm.labelled import sample_ids
from logmill.session import ship_package

UNDETERMINED = "und"
BUCKETS = 1 << 13
LONGEST_NGRAM = 3
#: Documents of each language that the model is fitted on, and the longest text among them.
MOST_LABELLED, LONGEST_LABELLED = 400, 50_000

_PRIMES = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
#: ASCII other than letters reads as a blank: digits and markup have no language.
_PLAIN = np.array([c if chr(c).isalpha() else 32 for c in range(128)], np.uint32)


def ngram_counts(text: str | None) -> np.ndarray:
    """How often each bucket of n-grams, from one to ``LONGEST_NGRAM`` characters, occurs in a whole text."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32).copy()
    ascii_codes = codes < 128
    codes[ascii_codes] = _PLAIN[codes[ascii_codes]]
    counts = np.zeros(BUCKETS)
    h = np.zeros(len(codes), np.uint32)
    for n in range(min(LONGEST_NGRAM, len(codes))):
        h = (h[: len(codes) - n] ^ codes[n:]) * _PRIMES[n % len(_PRIMES)]
        h ^= h >> np.uint32(15)
        counts += np.bincount(h & np.uint32(BUCKETS - 1), minlength=BUCKETS)
    return counts


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each task: its number of documents, then how many hold each bucket."""
    total = np.zeros(BUCKETS + 1, np.int64)
    for batch in batches:
        for text in batch.column("text"):
            total[0] += 1
            total[1:] += ngram_counts(text.as_py()) > 0
    at = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["bucket", "n"])


class LanguageModel:
    """Follow-the-regularised-leader state and weights for every bucket and language."""

    def __init__(self, idf: np.ndarray, languages: list[str], alpha=0.5, beta=1.0, l1=0.02, l2=0.02):
        self.idf, self.languages, self.temperature = idf, languages, 1.0
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.weights = np.zeros((BUCKETS, len(languages)))

    def vector(self, counts: np.ndarray) -> np.ndarray:
        x = np.log1p(counts) * self.idf
        return x / max(np.sqrt(x @ x), 1e-12)

    def probabilities(self, scores: np.ndarray) -> np.ndarray:
        e = np.exp((scores - scores.max(-1, keepdims=True)) / self.temperature)
        return e / e.sum(-1, keepdims=True)

    def fit(self, texts: list[str], labels: np.ndarray, epochs: int = 4, seed: int = 0) -> LanguageModel:
        """Train on four rows of five and fit the temperature on the fifth."""
        if not texts:
            return self
        order = np.random.default_rng(seed).permutation(len(texts))
        held, seen = np.split(order, [len(order) // 5])
        z, n = np.zeros_like(self.weights), np.zeros_like(self.weights)
        for _ in range(epochs):
            for i in seen:
                x = self.vector(ngram_counts(texts[i]))  # anew each time, so that no matrix is held
                at = np.flatnonzero(x)
                gradient = self.probabilities(x[at] @ self.weights[at])
                gradient[labels[i]] -= 1
                step = x[at][:, None] * gradient
                grown = n[at] + step**2
                z[at] += step - (np.sqrt(grown) - np.sqrt(n[at])) / self.alpha * self.weights[at]
                n[at] = grown
                shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - self.l1, 0)
                self.weights[at] = -shrunk / ((self.beta + np.sqrt(grown)) / self.alpha + self.l2)
        if len(held):
            scores = np.array([self.vector(ngram_counts(texts[i])) @ self.weights for i in held])

            def loss(temperature: float) -> float:
                self.temperature = temperature
                return -np.log(self.probabilities(scores)[np.arange(len(held)), labels[held]] + 1e-12).mean()

            self.temperature = min(np.geomspace(0.02, 5, 60), key=loss)
        return self


def identify_languages(docs: DataFrame, labelled: DataFrame, most_labelled: int = MOST_LABELLED) -> DataFrame:
    """The language of every whole text of ``docs(doc_id, text)``: ``doc_id``, ``lang_pred`` and ``score``.

    ``labelled(doc_id, text, lang)`` teaches the languages, from at most ``most_labelled`` documents of
    each, of ``LONGEST_LABELLED`` bytes or less; how many documents hold an n-gram is counted over all
    of them.  ``score`` is the calibrated probability of the language.

    A text that is null or has no letter is ``und`` with a score of 0, and so is every text if
    nothing is labelled.  Rows that repeat an id are judged one by one; other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    labelled = labelled.filter("lang is not null and text is not null")
    held = labelled.select("text").mapInArrow(_document_counts, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(BUCKETS + 1)
    for bucket, n in held.collect():
        counts[bucket] = n
    idf = np.log((1 + counts[0]) / (1 + counts[1:])) + 1
    short = labelled.filter(F.octet_length("text") <= LONGEST_LABELLED)
    sample = sample_ids(short.select("doc_id", F.col("lang").alias("label")), most_labelled).select("doc_id", "label")
    rows = short.select("doc_id", "text").join(F.broadcast(sample), "doc_id").dropDuplicates(["doc_id"]).orderBy("doc_id").toPandas()
    languages = sorted(rows["label"].unique())
    fitted = LanguageModel(idf, languages).fit(rows["text"].tolist(), rows["label"].map({v: i for i, v in enumerate(languages)}).to_numpy(int))
    model = spark.sparkContext.broadcast(fitted)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = model.value
        for batch in batches:
            found, scores = [], []
            for text, letters in zip(batch.column("text"), batch.column("letters").to_pylist(), strict=True):
                if letters and m.languages:
                    p = m.probabilities(m.vector(ngram_counts(text.as_py())) @ m.weights)
                    found.append(m.languages[int(p.argmax())])
                    scores.append(float(p.max()))
                else:
                    found.append(UNDETERMINED)
                    scores.append(0.0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.string()), pa.array(scores, pa.float64())], names=["doc_id", "lang_pred", "score"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    return texts.mapInArrow(identify, "doc_id long, lang_pred string, score double")
