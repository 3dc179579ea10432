"""Approximate nearest neighbours by cosine, from a forest of random-projection trees.

The trees are fitted to a bounded sample of the vectors; each splits its part of the sample at the
median along the line through two of its members. Every vector is then sent down all trees.
A query searches the whole forest through one priority queue: a branch is worth the chance
that a neighbour lies on its side of every split passed so far. The vectors in the leaves it
reaches are candidates, whose cosines are computed in full.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phototrace.llm.vectors import finite, matrix, one_each, ranked
from phototrace.session import new_run_dir, ship_package

SAMPLE_ROWS = 50_000
TREES = 10
LEAF_ROWS = 50
LEAST_LEAVES = 4
QUERY_ROWS = 256
PART_ROWS = 16_384


def share_searched(rows: int) -> float:
    """The share of a table that a query is compared with, for a recall of about 0.93.

    It falls as the table grows: neighbours come closer, while chance pairs stay as far as they are. The law was
    measured on vectors without clusters, the hardest kind; others need less.
    """
    return min(1.0, 0.62 * (5000 / rows) ** 0.28)


class Forest:
    """Split nodes of all trees in flat arrays; leaves have negative numbers from -1 down."""

    def __init__(self, sample: np.ndarray, trees: int, leaf_rows: int, seed: int = 1):
        self.random = np.random.default_rng(seed)
        self.lines: list[np.ndarray] = []
        self.offsets: list[float] = []
        self.children: list[tuple[int, int]] = []
        self.leaves = 0
        self.roots = [self._split(sample, np.arange(len(sample)), leaf_rows) for _ in range(trees)]
        self.normals = np.array(self.lines).reshape(len(self.lines), sample.shape[1])
        self.medians = np.array(self.offsets)
        # How far a neighbour lies from a vector along any one line, as the sample shows it.
        few = sample[: min(len(sample), 500)]
        nearest = np.partition(few @ sample.T, -min(6, len(sample)), axis=1)[:, -min(6, len(sample))]
        self.spread = max(1e-6, float(np.sqrt(np.maximum(0, 2 - 2 * nearest).mean() / sample.shape[1])))

    def _split(self, sample: np.ndarray, rows: np.ndarray, leaf_rows: int) -> int:
        if len(rows) > leaf_rows:
            a, b = sample[self.random.choice(rows, 2, replace=False)]
            length = np.linalg.norm(a - b)
            line = (a - b) / length if length > 1e-9 else self.random.normal(size=len(a)) / len(a) ** 0.5
            along = sample[rows] @ line
            middle = float(np.median(along))
            low = along <= middle
            if 0 < low.sum() < len(rows):
                number = len(self.lines)
                self.lines.append(line)
                self.offsets.append(middle)
                self.children.append((0, 0))
                self.children[number] = (self._split(sample, rows[low], leaf_rows), self._split(sample, rows[~low], leaf_rows))
                return number
        self.leaves += 1
        return -self.leaves

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """The leaf of each point in each tree, one column per tree."""
        children = np.array(self.children, np.int64).reshape(-1, 2)
        nodes = np.tile(np.array(self.roots), (len(points), 1))
        while (inner := nodes >= 0).any():
            row, node = np.nonzero(inner)[0], nodes[inner]
            high = np.einsum("ij,ij->i", points[row], self.normals[node]) > self.medians[node]
            nodes[inner] = children[node, high.astype(int)]
        return nodes

    def leaves_for(self, points: np.ndarray, wanted: int) -> list[list[int]]:
        """For each point the ``wanted`` most promising leaves of the whole forest."""
        margins = (points @ self.normals.T - self.medians) / self.spread
        # Logarithm of the normal distribution function, by its usual logistic form.
        below = np.log1p(np.exp(np.clip(1.5976 * margins + 0.07056 * margins**3, -700, 700)))
        above = np.log1p(np.exp(np.clip(-1.5976 * margins - 0.07056 * margins**3, -700, 700)))
        found = []
        for low_cost, high_cost in zip(below.tolist(), above.tolist()):
            queue = [(0.0, root) for root in self.roots]
            heapq.heapify(queue)
            own: list[int] = []
            while queue and len(own) < wanted:
                cost, node = heapq.heappop(queue)
                if node < 0:
                    own.append(node)
                    continue
                low, high = self.children[node]
                heapq.heappush(queue, (cost + low_cost[node], low))
                heapq.heappush(queue, (cost + high_cost[node], high))
            found.append(own)
        return found


def unit(points: np.ndarray) -> np.ndarray:
    points = points.astype(np.float64)
    return points / np.abs(points).max(axis=1, keepdims=True) / np.linalg.norm(points / np.abs(points).max(axis=1, keepdims=True), axis=1, keepdims=True)


def cosines(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Cosine of each query and point. Equal vectors give equal values, whatever their place."""
    queries, points = queries.astype(np.float64), points.astype(np.float64)
    lengths = [np.sqrt(np.einsum("ij,ij->i", x, x)) for x in (queries, points)]
    return np.einsum("ij,kj->ik", queries, points) / (lengths[0][:, None] * lengths[1])


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, trees: int = TREES, share: float | None = None) -> DataFrame:
    """The ``k`` nearest vectors found for each query: ``query_id, rank, vec_id, score`` (the cosine).

    Both tables have ``vec_id`` and ``vector`` (array of float or double). Trees are fitted to ``SAMPLE_ROWS``
    vectors, drawn by a hash of their ids; all vectors are indexed. A query looks at the leaves that
    hold ``share`` times the rows of one tree, over all trees: the larger, the more neighbours
    are found. It is that of :func:`share_searched` unless given. At least ``LEAST_LEAVES`` leaves per tree are visited.

    A query never finds its own id; ties go to the smaller id. Vectors that are null, empty, all zero or hold a
    null or non-finite component take no part, nor do rows without an id. Shorter vectors are
    compared as if they ended in zeros; repeated rows count once, and of different vectors under one id the
    least does; further columns are ignored.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    folder = new_run_dir(spark, "forest")
    usable = F.col("vec_id").isNotNull() & finite(F.col("vector")) & F.exists("vector", lambda x: x != 0)
    vectors, queries = (one_each(t.select("vec_id", "vector").where(usable)) for t in (vectors, queries))
    kind = vectors.schema["vector"].dataType.simpleString()
    rows, width = vectors.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    asked, query_width = queries.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    hits = "query_id long, vec_id long, score double"
    if not rows or not asked:
        return ranked(spark.createDataFrame([], hits), k)
    width = max(width, query_width)

    drawn = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toArrow()
    sample = unit(matrix(drawn.column("vector"), width))
    shared = spark.sparkContext.broadcast(Forest(sample, trees, LEAF_ROWS))
    wanted = max(LEAST_LEAVES * trees, round((share or share_searched(rows)) * shared.value.leaves / trees))

    def index(batches):
        for batch in batches:
            leaves = shared.value.leaf_of(unit(matrix(batch.column("vector"), width)))
            for leaf in leaves.T:
                yield pa.RecordBatch.from_arrays([pa.array(leaf), *batch.columns], names=["leaf", "vec_id", "vector"])

    def visit(batches):
        for batch in (b.slice(at, QUERY_ROWS) for b in batches for at in range(0, b.num_rows, QUERY_ROWS)):
            found = shared.value.leaves_for(unit(matrix(batch.column("vector"), width)), wanted)
            row = pa.array(np.repeat(np.arange(len(found)), [len(f) for f in found]))
            yield pa.RecordBatch.from_arrays([pa.array([leaf for f in found for leaf in f]), *(c.take(row) for c in batch.columns)], names=["leaf", "query_id", "vector"])

    # Leaves share parts of about PART_ROWS rows. A leaf with more rows than that, as one of many
    # equal vectors, is spread over several parts, and its queries go to each of them.
    vectors.mapInArrow(index, f"leaf long, vec_id long, vector {kind}").write.parquet(f"{folder}/leaves")
    indexed = spark.read.schema(f"leaf long, vec_id long, vector {kind}").parquet(f"{folder}/leaves")
    parts = -(-rows * trees // PART_ROWS)
    crowded = indexed.groupBy("leaf").count().where(F.col("count") > PART_ROWS)
    spread = F.broadcast(crowded.select("leaf", F.ceil(F.col("count") / PART_ROWS).alias("slices")))  # at most one per leaf of the fitted trees
    slices = F.coalesce("slices", F.lit(1))

    def part(piece):
        return F.pmod(F.xxhash64("leaf", piece), F.lit(parts)).alias("part")

    held = indexed.join(spread, "leaf", "left").select(part(F.pmod(F.xxhash64("vec_id"), slices)), "leaf", "vec_id", "vector")
    visits = queries.mapInArrow(visit, f"leaf long, query_id long, vector {kind}").join(spread, "leaf", "left")
    asking = visits.select("*", F.explode(F.sequence(F.lit(0).cast("long"), slices - 1)).alias("slice")).select(part(F.col("slice")), "leaf", "query_id", "vector").distinct()

    def best(asked_here, held_here):
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(asked_here) and len(held_here):
            ids, points, leaf = held_here.column("vec_id").to_numpy(), matrix(held_here.column("vector"), width), held_here.column("leaf").to_numpy()
            own, queries_here, at = asked_here.column("query_id").to_numpy(), matrix(asked_here.column("vector"), width), asked_here.column("leaf").to_numpy()
            order, asked_order = np.argsort(leaf, kind="stable"), np.argsort(at, kind="stable")
            for one in np.unique(at):
                a, b = np.searchsorted(leaf[order], [one, one + 1])
                c, d = np.searchsorted(at[asked_order], [one, one + 1])
                rows_here = order[a:b]
                for low in range(c, d, 256):
                    asking_here = asked_order[low : min(low + 256, d)]
                    score = cosines(queries_here[asking_here], points[rows_here])
                    score[own[asking_here][:, None] == ids[rows_here]] = -np.inf
                    # All that tie with the k-th stay, and then the smallest ids among them.
                    least = np.partition(score, -k, axis=1)[:, -k] if score.shape[1] > k else np.full(len(score), -2.0)
                    row, column = np.nonzero((score >= least[:, None]) & (score > -2))
                    found.append(top_of(own[asking_here][row], ids[rows_here][column], score[row, column], k))
        return pa.table(top_of(*(np.concatenate(c) for c in zip(*found)), k), names=["query_id", "vec_id", "score"])

    return ranked(asking.groupBy("part").cogroup(held.groupBy("part")).applyInArrow(best, hits), k)


def top_of(query: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int) -> list[np.ndarray]:
    """The ``k`` best different ids of each query, ties to the smaller."""
    order = np.lexsort((ids, -score, query))
    query, ids, score = query[order], ids[order], score[order]
    new = np.append(True, (query[1:] != query[:-1]) | (ids[1:] != ids[:-1]))[: len(query)]
    query, ids, score = query[new], ids[new], score[new]
    heads = np.flatnonzero(np.append(True, query[1:] != query[:-1])[: len(query)])
    place = np.arange(len(query)) - np.repeat(heads, np.diff(np.append(heads, len(query))))
    return [c[place < k] for c in (query, ids, score)]


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """For every fiftieth embedding, the 5 nearest others that the forest finds."""
    stored = spark.read.parquet(f"{tables}/embeddings.parquet").select("vec_id", F.col("embedding").alias("vector"))
    return nearest_neighbours(stored, stored.where("vec_id % 50 = 0"))
