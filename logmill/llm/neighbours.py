"""Nearest vectors by largest inner product, found through a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector is then filed under one of its leaves.  A query
visits leaves best-bin-first, from a priority queue of tree nodes.  How many it visits is calibrated:
true neighbours of some vectors, found by comparing them with all rows, show after how many leaves the
wanted recall is reached.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logmill.llm.storage import stored
from logmill.session import ship_package

#: Vectors that the tree is fitted on, rows of the sample under a leaf, and children of a node.
MOST_FITTED, LEAF_ROWS, BRANCHES = 50_000, 600, 8
#: Vectors whose true neighbours calibrate the search.
CALIBRATION_QUERIES = 200
#: Leaves that a query visits first.  What they hold bounds what it takes from the others.
FIRST_LEAVES = 4
#: Most vectors, and most queries, of a leaf that are compared in one step.
STEP_ROWS, STEP_QUERIES = 4_000, 4_000


class Tree:
    """Centres of all nodes, each node's children, and the leaves' numbers."""

    def __init__(self, sample: np.ndarray, seed: int = 0):
        self.rng = np.random.default_rng(seed)
        self.centres, self.children, self.leaf, self.leaves = [np.zeros(sample.shape[1])], [[]], [-1], 0
        self._grow(0, np.unique(sample, axis=0))

    def _grow(self, node: int, rows: np.ndarray) -> None:
        if len(rows) <= LEAF_ROWS:
            self.leaf[node] = self.leaves
            self.leaves += 1
            return
        branches = min(BRANCHES, -(-len(rows) // LEAF_ROWS))
        centres = rows[self.rng.choice(len(rows), branches, replace=False)]
        for _ in range(10):
            own = np.argmin((centres**2).sum(1) - 2 * rows @ centres.T, axis=1)
            centres = np.array([rows[own == c].mean(0) if (own == c).any() else centres[c] for c in range(branches)])
        own = np.argmin((centres**2).sum(1) - 2 * rows @ centres.T, axis=1)
        parts = [rows[own == c] for c in range(branches) if (own == c).any()]
        if len(parts) == 1:  # nothing tells the rows apart
            parts = np.array_split(rows, 2)
        for part in parts:
            child = len(self.centres)
            self.centres.append(part.mean(0))
            self.children.append([])
            self.leaf.append(-1)
            self.children[node].append(child)
            self._grow(child, part)

    def file(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector: from the root, always on to the closest centre."""
        out, todo = np.zeros(len(vectors), np.int64), [(0, np.arange(len(vectors)))]
        while todo:
            node, rows = todo.pop()
            if self.leaf[node] >= 0:
                out[rows] = self.leaf[node]
            elif len(rows):
                centres = np.array([self.centres[c] for c in self.children[node]])
                own = np.argmin((centres**2).sum(1) - 2 * vectors[rows] @ centres.T, axis=1)
                todo += [(c, rows[own == i]) for i, c in enumerate(self.children[node])]
        return out

    def visit(self, query: np.ndarray, most: int) -> list[int]:
        """The first ``most`` leaves for a query, the node with the largest inner product always next."""
        scores = np.asarray(self.centres) @ query
        queue, order = [(0.0, 0)], []
        while queue and len(order) < most:
            _, node = heapq.heappop(queue)
            if self.leaf[node] >= 0:
                order.append(self.leaf[node])
            for child in self.children[node]:
                heapq.heappush(queue, (-scores[child], child))
        return order


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def _best(queries: np.ndarray, query_ids: np.ndarray, least: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> list[np.ndarray]:
    """``(query, vector, score)`` of the ``k`` nearest of ``vectors`` to each query, without itself and what scores below ``least``."""
    out: list[list] = [[], [], []]
    order = np.argsort(ids, kind="stable")  # ties go to the smaller id
    ids, vectors = ids[order], vectors[order]
    for i in range(0, len(queries), 256):
        # Unlike a matrix product, this adds up every pair in the same order, so equal vectors tie.
        scores = np.einsum("qd,nd->qn", queries[i : i + 256], vectors)
        for own, bound, row in zip(query_ids[i : i + 256], least[i : i + 256], scores, strict=True):
            row = np.where((ids == own) | (row < bound), -np.inf, row)
            if len(row) > k:
                last = np.partition(row, len(row) - k)[len(row) - k]
                above, equal = np.flatnonzero(row > last), np.flatnonzero(row == last)
                at = np.concatenate([above, equal[: k - len(above)]])
            else:
                at = np.arange(len(row))
            at = at[row[at] > -np.inf]
            for values, more in zip(out, (np.full(len(at), own), ids[at], row[at]), strict=True):
                values.append(more)
    return [np.concatenate(v) if v else np.empty(0) for v in out]


def _found(columns: list[np.ndarray]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.float64())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["query_id", "vec_id", "score"])


def _nearest(found: DataFrame, k: int) -> DataFrame:
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).filter(F.col("rank") <= k)


def _visits(vectors: DataFrame, tree, sample: tuple[np.ndarray, np.ndarray], k: int, recall: float) -> int:
    """How many leaves a query must visit for the recall, by the true neighbours of some vectors."""
    ids, queries = sample[0][:CALIBRATION_QUERIES], sample[1][:CALIBRATION_QUERIES]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _found(_best(queries, ids, np.full(len(ids), -np.inf), _matrix(batch.column("vector")), batch.column("vec_id").to_numpy(), k))

    true = _nearest(vectors.mapInArrow(compare, "query_id long, vec_id long, score double"), k)
    leaf = {r["vec_id"]: r["leaf"] for r in true.select("vec_id").distinct().join(vectors.select("vec_id", "leaf"), "vec_id").collect()}
    place = {int(q): {v: i for i, v in enumerate(tree.visit(x, tree.leaves))} for q, x in zip(ids, queries, strict=True)}
    needed = np.sort([place[r["query_id"]][leaf[r["vec_id"]]] + 1 for r in true.collect()])
    return int(needed[int(np.ceil(recall * len(needed))) - 1]) if len(needed) else 1


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.95) -> DataFrame:
    """The ``k`` vectors with the largest inner product to each query: ``query_id, rank, vec_id, score``.

    ``vectors`` and ``queries`` have ``vec_id`` and ``embedding``; a query is not its own neighbour.  Scores
    are exact, in double precision, and ties go to the smaller ``vec_id``.  ``recall`` is the share of
    true neighbours that the search is widened to find; every row is indexed.

    Rows without an id, and embeddings that are null, empty, all zero or hold null or non-finite parts,
    take no part, and neither do those of another length than most.  Of rows that repeat an id, the
    greatest embedding counts.
    """
    spark = vectors.sparkSession
    ship_package(spark)

    def usable(df: DataFrame) -> DataFrame:
        x = F.col("embedding").cast("array<double>")
        fine = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(x, lambda v: v != 0)
        rows = df.filter(F.col("vec_id").isNotNull() & fine).select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
        return rows.groupBy("vec_id").agg(F.max("embedding").alias("vector"))

    rows = stored(usable(vectors), "vectors")
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if sizes is None:
        return spark.createDataFrame([], schema)
    rows = rows.filter(F.size("vector") == sizes["size"])
    share = min(1.0, MOST_FITTED / sizes["count"])
    chosen = rows.filter(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) < share * (1 << 20)).orderBy(F.xxhash64("vec_id"), "vec_id").limit(MOST_FITTED).toArrow()
    sample = chosen.column("vec_id").to_numpy(), _matrix(chosen.column("vector").combine_chunks())
    tree = Tree(sample[1])
    shared_tree = spark.sparkContext.broadcast(tree)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = pa.array(shared_tree.value.file(_matrix(batch.column("vector"))))
            yield pa.RecordBatch.from_arrays([*batch.columns, leaves], names=["vec_id", "vector", "leaf"])

    kind = rows.schema["vector"].dataType.simpleString()
    filed = stored(rows.mapInArrow(file, f"vec_id long, vector {kind}, leaf long"), "filed-vectors")
    visits = _visits(filed, tree, sample, k, recall)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = [shared_tree.value.visit(q, visits) for q in _matrix(batch.column("vector"))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaves, pa.list_(pa.int64()))], names=["vec_id", "vector", "leaves"])

    asked = usable(queries).filter(F.size("vector") == sizes["size"]).mapInArrow(spread, f"vec_id long, vector {kind}, leaves array<long>")
    asked = stored(asked.select("vec_id", "vector", F.posexplode("leaves").alias("place", "leaf")), "leaf-visits")
    first = stored(_compared(filed, asked.filter(F.col("place") < FIRST_LEAVES).withColumn("least", F.lit(float("-inf"))), k), "first-found")
    bound = _nearest(first, k).groupBy("query_id").agg(F.when(F.count("*") == k, F.min("score")).alias("least"))
    later = asked.filter(F.col("place") >= FIRST_LEAVES).join(bound.withColumnRenamed("query_id", "vec_id"), "vec_id", "left")
    rest = _compared(filed, later.withColumn("least", F.coalesce("least", F.lit(float("-inf")))), k)
    return _nearest(first.union(rest), k).select("query_id", "rank", "vec_id", "score")


def _compared(filed: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """The nearest vectors in each leaf to the queries that visit it: ``query_id, vec_id, score``."""
    # Large leaves, and leaves with many visitors, are compared part by part.
    parts = filed.groupBy("leaf").agg(F.ceil(F.count("*") / STEP_ROWS).alias("parts")).join(
        asked.groupBy("leaf").agg(F.ceil(F.count("*") / STEP_QUERIES).alias("asks")), "leaf"
    )

    def placed(df: DataFrame, own: str, other: str) -> DataFrame:
        mine = F.pmod(F.xxhash64("vec_id"), F.col(own)).alias(own)
        kept = [c for c in df.columns if c != "place"]
        return df.join(F.broadcast(parts), "leaf").select(*kept, mine, F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other))

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return pa.Table.from_batches([_found([np.empty(0)] * 3)])
        (vectors, ids), (queries, query_ids) = (
            (_matrix(t.column("vector").combine_chunks()), t.column("vec_id").to_numpy()) for t in (left, right)
        )
        return pa.Table.from_batches([_found(_best(queries, query_ids, right.column("least").to_numpy(), vectors, ids, k))])

    keys = "leaf", "parts", "asks"
    pairs = placed(filed, "parts", "asks").groupBy(*keys).cogroup(placed(asked, "asks", "parts").groupBy(*keys))
    return pairs.applyInArrow(compare, "query_id long, vec_id long, score double")
