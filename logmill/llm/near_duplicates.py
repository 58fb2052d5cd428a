"""Near-duplicate documents by a multi-index Hamming join over MinHash signatures.

Every document becomes a set of word shingles and a signature of ``VALUES`` MinHash values of
8 bits.  Two signatures that differ in at most ``RADIUS`` values differ in at most one value in
at least one of the ``CHUNKS`` chunks, by the pigeonhole principle.  Each chunk therefore
yields one key per value that may be wrong, made of the chunk's other values, and any two
documents within the radius share a key.  Two sets with a Jaccard similarity of 0.85 share no
key with a probability of about six in a million.

Documents that share a key are compared on their full shingle sets.  A large group that shares
a key is not expanded into pairs: its members are first compared with two of them, others for
each key, and only those that stay in different components are then compared with each other.
Up to ``FEW`` members do so as pairs, if a longer sketch of their sets allows for the similarity.
More are dealt into blocks; one task counts the shared shingles of two blocks with matrix
products and returns no more links than join up their members.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmill.llm.components import connected_components
from logmill.llm.hashing import hash_words, mix, shingles
from logmill.llm.storage import stored, stored_from_texts
from logmill.operators.joins import ID_BROADCAST_LIMIT_BYTES, checked_broadcast
from logmill.session import ship_package

CHUNKS, CHUNK_VALUES = 8, 6
VALUES = CHUNKS * CHUNK_VALUES
#: Signatures that differ in so many values, or fewer, always share a key.
RADIUS = 2 * CHUNKS - 1
#: Further MinHash values, of one bit, that tell similar sets from others before they are compared in full.
SKETCH_BITS = 256

#: Members of a group that are compared as pairs; a larger group is compared in blocks.
FEW = 32
#: Members of a block, and their shingles, on average.
BLOCK_MEMBERS, BLOCK_SHINGLES = 1024, 1 << 21

_SEEDS = mix(np.arange(1, VALUES + SKETCH_BITS + 1, dtype=np.uint64))[:, None] | np.uint64(1)
_BLOCK = 1 << 14
_COLUMNS = 1 << 12
_DESCRIBED = ["doc_id", "n_shingles", "sum", "mixed_sum", "signature"]
#: For each key: its chunk's values without the one that may be wrong.
_KEPT = np.array(
    [[c * CHUNK_VALUES + v for v in range(CHUNK_VALUES) if v != wrong] for c in range(CHUNKS) for wrong in range(CHUNK_VALUES)]
)


def _min_hashes(items: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """The MinHash values of a set of hashed shingles, one for each seed."""
    least = np.full(len(seeds), np.iinfo(np.uint64).max)
    for i in range(0, len(items), _BLOCK):
        part = items[i : i + _BLOCK]
        least = np.minimum(least, ((part[None, :] ^ seeds) * seeds).min(axis=1))
    return mix(least)


def _describe(words: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, bounds = hash_words(batch.column("text"))
            sets = [np.unique(shingles(hashes[a:b], words)) for a, b in zip(bounds, bounds[1:], strict=False)]
            columns = [
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([s.sum().view(np.int64) for s in sets], pa.int64()),
                pa.array([mix(s).sum().view(np.int64) for s in sets], pa.int64()),
                pa.array([_min_hashes(s, _SEEDS[:VALUES]).astype(np.uint8).view(np.int64) for s in sets], pa.list_(pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=_DESCRIBED)

    return describe


def _emit_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each document and key."""
    for batch in batches:
        packed = batch.column("signature").flatten().to_numpy()
        values = packed.view(np.uint8).reshape(-1, VALUES)
        keys = np.tile(np.arange(len(_KEPT), dtype=np.int64), (len(values), 1))
        for column in _KEPT.T:
            keys = (keys << 8) | values[:, column]
        ids = np.repeat(batch.column("id").to_numpy(), len(_KEPT))
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(keys.ravel())], names=["id", "key"])


def _shingle_sets(words: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, bounds = hash_words(batch.column("text"))
            items = [np.unique(shingles(hashes[a:b], words)) for a, b in zip(bounds, bounds[1:], strict=False)]
            columns = [
                pa.array([len(s) for s in items], pa.int64()),
                pa.array([np.packbits(_min_hashes(s, _SEEDS[VALUES:]) & np.uint64(1) > 0).view(np.int64) for s in items], pa.list_(pa.int64())),
                pa.array([s.view(np.int64) for s in items], pa.list_(pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=["id", "n", "sketch", "items"])

    return sets


def _bits_apart(left: str, right: str):
    """How many bits differ between two sketches."""
    return sum(F.bit_count(F.get(left, F.lit(i)).bitwiseXOR(F.get(right, F.lit(i)))) for i in range(SKETCH_BITS // 64))


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets reach the similarity."""
    sets = sets.select("id", "items")
    left = sets.select(F.col("id").alias("a"), F.col("items").alias("x"))
    right = sets.select(F.col("id").alias("b"), F.col("items").alias("y"))
    both = F.size(F.array_intersect("x", "y"))
    return (
        pairs.join(left, "a")
        .join(right, "b")
        .withColumn("both", both)
        .filter(F.col("both") * 100 >= (F.size("x") + F.size("y") - F.col("both")) * percent)
        .select("a", "b")
    )


def _shared_counts(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many items each of the ``left`` sets shares with each of the ``right`` ones."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, item, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner, item = owner[held[item] > 1], item[held[item] > 1]
    order = np.argsort(item, kind="stable")
    owner, item = owner[order], item[order]
    column = np.cumsum(np.diff(item, prepend=item[:1]) != 0)
    counts = np.zeros((len(left), len(right)))
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS):
        a, b = np.searchsorted(column, [first, first + _COLUMNS])
        holds = np.zeros((len(sets), _COLUMNS), np.float32)
        holds[owner[a:b], column[a:b] - first] = 1
        counts += holds[left] @ holds[right].T
    return counts


def _spanning_links(linked: np.ndarray) -> list[tuple[int, int]]:
    """Links that join up the same rows and columns as all those of ``linked``, without circles."""
    n_rows, kept = len(linked), []
    new_rows, new_columns = np.ones(n_rows, bool), np.ones(linked.shape[1], bool)
    for start in np.flatnonzero(linked.any(1)):
        waiting = [int(start)] if new_rows[start] else []
        new_rows[start] = False
        while waiting:
            at = waiting.pop()
            row = at < n_rows
            new = new_columns if row else new_rows
            found = np.flatnonzero((linked[at] if row else linked[:, at - n_rows]) & new)
            new[found] = False
            kept += [(at, int(f) + n_rows) if row else (int(f), at) for f in found]
            waiting += (found + n_rows if row else found).tolist()
    return kept


def _compare_blocks(percent: int):
    def compare(cell: pa.Table) -> pa.Table:
        """Links between the two blocks of a cell, or within its only one."""
        cell = cell.combine_chunks()
        ids, component, side = (cell.column(c).to_numpy() for c in ("id", "component", "side"))
        sets = [s.values.to_numpy() for s in cell.column("items")]
        left, right = (np.flatnonzero((side == s) | (side == 2)) for s in (0, 1))
        links = []
        if len(left) and len(right):
            both = _shared_counts(sets, left, right)
            sizes = np.array([len(s) for s in sets], np.float64)
            linked = both * 100 >= (sizes[left][:, None] + sizes[right] - both) * percent
            linked &= component[left][:, None] != component[right]
            links = [(ids[left[a]], ids[right[b - len(left)]]) for a, b in _spanning_links(linked)]
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": pa.array(np.minimum(a, b)), "b": pa.array(np.maximum(a, b))})

    return compare


def _links_in_blocks(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between the members ``(key, id, component, n)`` of large groups.

    A group's members are dealt into blocks by their hash, and every two blocks meet in one cell.
    """
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_MEMBERS, F.sum("n") / BLOCK_SHINGLES))
    dealt = members.join(members.groupBy("key").agg(blocks.alias("blocks")), "key")
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    side = F.when(F.col("block") == F.col("other"), 2).when(F.col("block") < F.col("other"), 0).otherwise(1)
    cells = dealt.select(
        "key", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), side.alias("side"), "id", "component"
    )
    return cells.join(sets.select("id", "items"), "id").groupBy("key", "i", "j").applyInArrow(_compare_blocks(percent), "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group the documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns one row for each
    ``doc_id``: ``n_shingles``, the size of its set of ``words``-word shingles (``A`` to ``Z``
    lower-cased, words parted by ASCII whitespace), ``component_id``, the smallest ``doc_id``
    reachable over links, and ``kept``, true for that smallest one.

    A text with fewer words than a shingle is one shingle; a null or empty text has none and
    is linked with nothing.  Rows without a ``doc_id`` are left out.  Of rows that repeat a
    ``doc_id``, the one with the greatest text counts.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter("doc_id is not null")
    described, docs = _described(docs, words)

    # Equal sets form one class, known by its smallest id; only that id is compared further.
    same = ["n_shingles", "sum", "mixed_sum"]
    first = described.groupBy(*same).agg(F.min("doc_id").alias("id"))
    members = described.select("doc_id", *same).join(first, same)
    members = members.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("id")).otherwise(F.col("doc_id")).alias("id"))
    members = stored(members, "classes")
    classes = described.filter("n_shingles > 0").join(
        members.filter("doc_id = id").select("doc_id"), "doc_id", "left_semi"
    ).select(F.col("doc_id").alias("id"), "signature")

    groups = connected_components(_links(classes, docs, words, percent))
    component = F.coalesce("component", "id")
    return members.join(groups, "id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept")
    )


def _described(docs: DataFrame, words: int) -> tuple[DataFrame, DataFrame]:
    """Set size, set hash and signature of every id, and the documents with one row per id."""
    schema = "doc_id long, n_shingles long, sum long, mixed_sum long, signature array<long>"
    described = stored_from_texts(docs.mapInArrow(_describe(words), schema), "signatures")
    repeated = described.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    if repeated.isEmpty():
        return described, docs
    repeated, _ = checked_broadcast(stored(repeated, "repeated-ids"), ID_BROADCAST_LIMIT_BYTES)
    once = docs.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(F.max("text").alias("text"))
    described = described.join(repeated, "doc_id", "left_anti").union(once.mapInArrow(_describe(words), schema))
    return stored_from_texts(described, "signatures"), docs.join(repeated, "doc_id", "left_anti").union(once)


def _links(classes: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` that join up all classes whose sets reach the similarity."""
    keyed = classes.select("id", "signature").mapInArrow(_emit_keys, "id long, key long")
    # Each key picks two other members of a group, those whose bits are closest to its hash and farthest from it.
    scrambled = F.col("id").bitwiseXOR(F.xxhash64("key"))
    shared = keyed.groupBy("key").agg(F.min(scrambled).alias("low"), F.max(scrambled).alias("high")).filter("low < high")
    picked = F.array(*[F.col(c).bitwiseXOR(F.xxhash64("key")) for c in ("low", "high")]).alias("picked")
    sharing = stored(keyed.join(shared.select("key", picked), "key"), "shared-keys")

    candidates, _ = checked_broadcast(stored(sharing.select(F.col("id").alias("doc_id")).distinct(), "candidates"), ID_BROADCAST_LIMIT_BYTES)
    texts = docs.join(candidates, "doc_id", "left_semi")
    sets = stored_from_texts(texts.mapInArrow(_shingle_sets(words), "id long, n long, sketch array<long>, items array<long>"), "shingle-sets")

    stars = sharing.select("id", F.explode("picked").alias("picked")).filter("picked <> id").select(F.least("picked", "id").alias("a"), F.greatest("picked", "id").alias("b")).distinct()
    links = stored(_linked(stars, sets, percent), "links")
    found = connected_components(links)

    # Documents that share a key and still lie apart are compared across their components.
    placed = sharing.join(found, "id", "left").select("key", "id", F.coalesce("component", "id").alias("component"))
    apart = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("members"))
    rest = placed.join(apart.filter("low < high").drop("low", "high"), "key")
    rest = stored(rest.join(sets.select("id", "n", "sketch"), "id"), "apart")
    in_blocks = _links_in_blocks(rest.filter(F.col("members") > FEW), sets, percent)

    keys = rest.groupBy("id").agg(F.collect_list("key").alias("keys"))  # no more than a signature has
    few = stored(rest.filter(F.col("members") <= FEW).join(keys, "id"), "small-groups")
    # Similar sets exceed this number of differing bits about once in a hundred thousand times.
    unlike = (1 - percent / 100) / 2
    most_apart = math.ceil(SKETCH_BITS * unlike + 4.3 * math.sqrt(SKETCH_BITS * unlike * (1 - unlike)))
    columns = ["id", "component", "n", "sketch", "keys"]
    left, right = (few.select("key", *[F.col(c).alias(f"{c}_{side}") for c in columns]) for side in "ab")
    across = (
        (left["key"] == right["key"])
        & (F.col("component_a") < F.col("component_b"))
        & (F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent)
        & (_bits_apart("sketch_a", "sketch_b") <= most_apart)
        & (F.array_min(F.array_intersect("keys_a", "keys_b")) == left["key"])  # each pair once
    )
    pairs = left.join(right, across).select(F.col("id_a").alias("a"), F.col("id_b").alias("b"))
    return links.union(in_blocks).union(_linked(pairs, sets, percent))
