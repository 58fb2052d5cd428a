"""Bounded, repeatable samples of labelled rows to fit models on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str, folds: int):
    """The fold of a document, from 0: the CRC-32 of its id as text, modulo ``folds`` (null id: 0)."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds, F.lit(0))


def sample_ids(labels: DataFrame, most: int) -> DataFrame:
    """At most ``most`` rows of ``labels(doc_id, label)`` for each label, always the same ones.

    Rows without an id or label are left out; an id with several labels counts with the
    smallest.  Every task sends at most ``most`` narrow rows for each label.
    """
    known = labels.filter("doc_id is not null and label is not null").groupBy("doc_id").agg(F.min("label").alias("label"))
    kinds = [r["label"] for r in known.select("label").distinct().orderBy("label").collect()]
    order = F.xxhash64("doc_id"), F.col("doc_id")
    sample = known.limit(0)
    for kind in kinds:
        sample = sample.union(known.filter(F.col("label") == kind).orderBy(*order).limit(most))
    return sample
