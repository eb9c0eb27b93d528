"""Approximate nearest neighbours with a hierarchical k-means tree.

The tree is fitted on a bounded sample, and every vector is filed in the leaf it descends
to. A query walks the tree best bin first: a priority queue holds the branches not taken,
nearest centre first. How many leaves to visit is widened until the true neighbours of
calibration queries, found exactly over all vectors, are in them. Queries then meet the
vectors of their leaves, full leaves in several blocks, and exact distances decide.
"""

from __future__ import annotations

import heapq
import warnings
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridegap.llm.labelled import first_by_hash
from ridegap.session import materialize

SAMPLE = 20_000
BRANCHES = 8
LEAF_VECTORS = 50
CALIBRATION_QUERIES = 200
RECALL = 0.97
BLOCK_VECTORS = 4000
BLOCK_QUERIES = 4000


@dataclass
class VectorTree:
    """Centres of all nodes; ``children`` lists a node's branches, leaves have none."""

    centres: np.ndarray
    children: list[list[int]]
    leaf: list[int] = field(default_factory=list)  # number of each leaf node, else -1

    @staticmethod
    def fit(sample: np.ndarray, branches: int = BRANCHES, leaf_vectors: int = LEAF_VECTORS) -> VectorTree:
        centres, children = [sample.mean(axis=0)], [[]]
        rng = np.random.default_rng(0)
        open_nodes = [(0, np.unique(sample, axis=0))]
        while open_nodes:
            node, own = open_nodes.pop()
            if len(own) <= leaf_vectors:
                continue
            middle = own[rng.choice(len(own), branches, replace=False)]
            for _ in range(10):
                near = _nearest(own, middle)
                middle = np.stack([own[near == k].mean(axis=0) if (near == k).any() else middle[k] for k in range(branches)])
            near = _nearest(own, middle)
            if len(np.unique(near)) < 2:
                continue
            for k in np.unique(near):
                children[node].append(len(centres))
                open_nodes.append((len(centres), own[near == k]))
                centres.append(middle[k])
                children.append([])
        leaves = iter(range(len(centres)))
        return VectorTree(np.stack(centres), children, [-1 if c else next(leaves) for c in children])

    @property
    def leaves(self) -> int:
        return max(self.leaf) + 1

    def file(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf that each vector descends to."""
        out = np.zeros(len(vectors), np.int64)
        open_nodes = [(0, np.arange(len(vectors)))]
        while open_nodes:
            node, rows = open_nodes.pop()
            branches = self.children[node]
            if not branches:
                out[rows] = self.leaf[node]
                continue
            near = _nearest(vectors[rows], self.centres[branches])
            open_nodes += [(b, rows[near == k]) for k, b in enumerate(branches) if (near == k).any()]
        return out

    def visit(self, query: np.ndarray, leaves: int) -> list[int]:
        """The first leaves in best-bin-first order."""
        queue, found = [(0.0, 0)], []
        while queue and len(found) < leaves:
            _, node = heapq.heappop(queue)
            if not self.children[node]:
                found.append(self.leaf[node])
                continue
            branches = self.children[node]
            away = ((self.centres[branches] - query) ** 2).sum(axis=1)
            for d, b in zip(away.tolist(), branches):
                heapq.heappush(queue, (d, b))
        return found


def _nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * vectors @ centres.T).argmin(axis=1)


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def usable_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``vec_id, vector`` without null, zero or non-finite vectors.

    Vectors whose length is not the most common one are left out as well, with a warning
    that says how many.
    """
    v = F.col("vector")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<float>").alias("vector"))
    rows = rows.where(F.col("vec_id").isNotNull() & v.isNotNull() & finite & F.exists(v, lambda x: x != 0))
    lengths = rows.groupBy((-F.size("vector")).alias("negated")).count()
    total, common = lengths.agg(F.sum("count"), F.max(F.struct("count", "negated"))).first()
    if common and common["count"] < total:
        warnings.warn(f"{total - common['count']} vectors are not {-common.negated} long and take no part", stacklevel=3)
    return rows.where(F.size("vector") == (-common.negated if common else 0))


def nearest(queries: pa.Table, vectors: pa.Table, k: int, leaves: np.ndarray | None = None) -> pa.RecordBatch:
    """Each query's ``k`` nearest of the vectors, ties to the smaller id, itself left out."""
    ids = vectors["vec_id"].to_numpy()
    order = np.argsort(ids, kind="stable")
    ids, rows = ids[order], _matrix(vectors["vector"])[order]
    out: list[tuple] = []
    for query, q in zip(queries["query_id"].to_pylist(), _matrix(queries["query"])):
        away = np.sqrt(((rows - q) ** 2).sum(axis=1))
        away[ids == query] = np.inf
        limit = np.partition(away, k - 1)[k - 1] if len(away) > k else np.inf
        close = np.flatnonzero((away <= limit) & (away < np.inf))
        close = close[np.argsort(away[close], kind="stable")][:k]
        out += [(query, int(ids[i]), float(away[i]), int(leaves[order[i]]) if leaves is not None else 0) for i in close]
    columns = list(zip(*out)) or [()] * 4
    return pa.record_batch(
        {"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()), "score": pa.array(columns[2], pa.float64()), "leaf": pa.array(columns[3], pa.int64())}
    )


FOUND = "query_id long, vec_id long, score double, leaf long"


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def calibrate(filed: DataFrame, tree: VectorTree, k: int, queries: int = CALIBRATION_QUERIES, recall: float = RECALL) -> int:
    """How many leaves hold the wanted share of true neighbours, over a fixed number of queries."""
    chosen = first_by_hash(filed, "vec_id", queries).select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query")).toArrow()
    if not chosen.num_rows:
        return 1
    shared = filed.sparkSession.sparkContext.broadcast(chosen)

    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield nearest(shared.value, pa.Table.from_batches([b]), k, b.column("leaf").to_numpy())

    true = _best(filed.select("vec_id", "vector", "leaf").mapInArrow(exact, FOUND), k).select("query_id", "leaf").collect()
    ranks = {q: {leaf: i for i, leaf in enumerate(tree.visit(v, tree.leaves), 1)} for q, v in zip(chosen["query_id"].to_pylist(), _matrix(chosen["query"]))}
    needed = sorted(ranks[r.query_id][r.leaf] for r in true)
    return needed[min(int(recall * len(needed)), len(needed) - 1)] if needed else 1


def search_vectors(
    rows: DataFrame,
    is_query: Column,
    k: int = 10,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    sample: int = SAMPLE,
    recall: float = RECALL,
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest other vectors found for each query.

    ``is_query`` picks the queries by ``vec_id``; all rows are candidates. ``score`` is the
    Euclidean distance in double precision; ties go to the smaller id. Null, zero and
    non-finite vectors take no part; an empty table gives an empty result. Repeated rows are
    candidates each, but never of their own id; other columns are ignored.
    """
    vectors = materialize(usable_vectors(rows, id_col, vector_col))
    fitted = first_by_hash(vectors, "vec_id", sample, seed=1).select("vector").toArrow()
    if not fitted.num_rows:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    tree = VectorTree.fit(_matrix(fitted["vector"]))
    shared = rows.sparkSession.sparkContext.broadcast(tree)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield b.append_column("leaf", pa.array(shared.value.file(_matrix(b.column("vector")))))

    filed = materialize(vectors.mapInArrow(file, "vec_id long, vector array<float>, leaf long"))
    visits = calibrate(filed, tree, k, recall=recall)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            leaves = [shared.value.visit(q, visits) for q in _matrix(b.column("query"))]
            yield b.append_column("leaves", pa.array(leaves, pa.list_(pa.int64())))

    queries = filed.where(is_query).select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"))
    visited = queries.mapInArrow(visit, "query_id long, query array<float>, leaves array<long>")
    visited = materialize(visited.select("query_id", "query", F.explode("leaves").alias("leaf")))

    # Full leaves are cut into blocks on both sides; the tree bounds the number of leaves.
    def blocks(df: DataFrame, size: int, name: str) -> DataFrame:
        return df.groupBy("leaf").agg(F.ceil(F.count("*") / size).cast("int").alias(name))

    cuts = blocks(filed, BLOCK_VECTORS, "v_blocks").join(blocks(visited, BLOCK_QUERIES, "q_blocks"), "leaf")
    cuts = F.broadcast(materialize(cuts))

    def every(blocks_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(blocks_col) - 1))

    left = visited.join(cuts, "leaf").withColumn("q", F.pmod(F.xxhash64("query_id"), "q_blocks").cast("int")).withColumn("v", every("v_blocks"))
    right = filed.join(cuts, "leaf").withColumn("v", F.pmod(F.xxhash64("vec_id"), "v_blocks").cast("int")).withColumn("q", every("q_blocks"))
    key = ["leaf", "q", "v"]

    def meet(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        if not queries.num_rows or not vectors.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64()), "leaf": pa.array([], pa.int64())})
        return pa.Table.from_batches([nearest(queries, vectors, k)])

    found = (
        left.select(*key, "query_id", "query").groupBy(*key).cogroup(right.select(*key, "vec_id", "vector").groupBy(*key)).applyInArrow(meet, FOUND)
    )
    return _best(found, k).select("query_id", F.col("rank").cast("int"), "vec_id", "score")
