"""Exact search for the largest inner products, by M-trees of paged metric nodes.

An inner product is no metric, but one more component turns it into one: with r(x) chosen so
that |x|^2 + r(x)^2 = R^2 for all vectors, the distance from (q, 0) to (x, r(x)) falls as the product
of q and x rises. Vectors are dealt to the nearest of a few pivots, and each group becomes an
M-tree. An inner page holds pivots of its children with their covering radii, and every entry its
distance to the page's own pivot. A search takes the page with the least possible distance
first. The triangle inequality on stored distances rules out entries without computing theirs.
"""

from __future__ import annotations

import heapq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phototrace.llm.vectors import finite, matrix, one_each, ranked
from phototrace.session import new_run_dir, ship_package

PIVOTS = 256
GROUP_ROWS = 8192
PAGE_ROWS = 512
FANOUT = 16
QUERY_BLOCK = 4096
LONGS = np.iinfo(np.int64)
PAGE = "pivot int, part int, page int, leaf boolean, entries array<long>, points array<long>, rest array<double>, radii array<double>, to_own array<double>"
ARROW_PAGE = pa.schema(
    [("pivot", pa.int32()), ("part", pa.int32()), ("page", pa.int32()), ("leaf", pa.bool_()), ("entries", pa.list_(pa.int64())), ("points", pa.list_(pa.int64()))]
    + [(k, pa.list_(pa.float64())) for k in ("rest", "radii", "to_own")]
)


class Page(NamedTuple):
    """A node: vectors with their ids in a leaf, else pivots with the pages below them."""

    leaf: bool
    entries: np.ndarray
    points: np.ndarray
    rest: np.ndarray
    radii: np.ndarray
    to_own: np.ndarray


def exact_kind(points: np.ndarray, other: np.ndarray) -> type:
    """The number type for exact products: doubles, longs, or Python's whole numbers where sums may pass 64 bits."""
    reach = float(np.abs(points.astype(np.float64)).max(initial=0)) * float(np.abs(other.astype(np.float64)).max(initial=0)) * points.shape[-1]
    return np.float64 if reach < 2**53 else np.int64 if reach < 2**62 else object


def as_longs(inner: np.ndarray) -> np.ndarray:
    return (np.clip(inner, LONGS.min, LONGS.max) if inner.dtype == object else inner).astype(np.int64)


def products(points: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Exact integer products; those beyond 64 bits become the largest or least long."""
    kind = exact_kind(points, other)
    return as_longs(points.astype(kind) @ other.astype(kind))


def squares(points: np.ndarray) -> np.ndarray:
    """Squared lengths, as doubles."""
    points = points.astype(np.float64)
    return (points * points).sum(axis=1)


class MTree:
    """Builds the pages of one group of vectors; ``square`` is R^2."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, square: float):
        self.ids, self.points, self.square = ids, points, square
        self.rest = np.sqrt(np.maximum(0, square - squares(points)))
        self.pages: list[Page | None] = []
        self.random = np.random.default_rng(len(ids))
        self._add(np.arange(len(ids)), None)

    def _distances(self, rows: np.ndarray, to: int) -> np.ndarray:
        inner = products(self.points[rows], self.points[to]) + self.rest[rows] * self.rest[to]
        return np.sqrt(np.maximum(0, 2 * (self.square - inner)))

    def _add(self, rows: np.ndarray, pivot: int | None) -> int:
        number = len(self.pages)
        self.pages.append(None)  # filled in when its children are there
        leaf = len(rows) <= PAGE_ROWS
        entries, shown, radii = self.ids[rows], rows, np.zeros(len(rows))
        if not leaf:
            shown = self.random.choice(rows, min(FANOUT, 2 * len(rows) // PAGE_ROWS), replace=False)
            away = np.stack([self._distances(rows, p) for p in shown])
            nearest = away.argmin(axis=0)
            if (nearest == nearest[0]).all():  # equal vectors: any even split will do
                nearest = np.arange(len(rows)) % len(shown)
            used = np.unique(nearest)
            radii = np.array([away[i, nearest == i].max() for i in used])
            shown = shown[used]
            entries = np.array([self._add(rows[nearest == i], p) for i, p in zip(used, shown)])
        to_own = np.zeros(len(shown)) if pivot is None else self._distances(shown, pivot)
        self.pages[number] = Page(leaf, entries, self.points[shown], self.rest[shown], radii, to_own)
        return number


def search(pages: dict[int, Page], square: float, query: np.ndarray, own: int, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and products of the ``k`` best vectors of a tree, ties to smaller ids.

    Vectors below the product ``floor`` need not be found. ``own`` is left out. Pages and query
    are of one number type that is exact for their products.
    """
    length = float(query.astype(np.float64) @ query.astype(np.float64))
    slack = 1e-6 * (square**0.5 + length**0.5)
    ids, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def reach() -> float:
        return max(0, length + square - 2 * floor) ** 0.5 + slack

    waiting: list[tuple[float, int, float | None]] = [(0.0, 0, None)]
    while waiting:
        nearest, number, to_pivot = heapq.heappop(waiting)
        if nearest > reach():
            break
        page = pages[number]
        near = slice(None)
        if to_pivot is not None:
            possible = np.abs(to_pivot - page.to_own) - page.radii <= reach()
            near = near if possible.all() else np.flatnonzero(possible)
        entries, inner = page.entries[near], as_longs(page.points[near] @ query)
        if page.leaf:
            good = np.flatnonzero(inner >= floor)
            good = good[entries[good] != own]
            if not len(good):
                continue
            ids, scores = np.append(ids, entries[good]), np.append(scores, inner[good])
            best = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[best], scores[best]
            if len(ids) == k:
                floor = max(floor, int(scores[-1]))
        else:
            away = np.sqrt(np.maximum(0, length + square - 2.0 * inner))
            for child, distance, radius in zip(entries.tolist(), away.tolist(), page.radii[near].tolist()):
                heapq.heappush(waiting, (max(0.0, distance - radius), child, distance))
    return ids, scores


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query: ``query_id, rank, vec_id, score``.

    Both tables have ``vec_id`` and ``vector`` (array of long). A query never finds its own id. Ties go to
    the smaller id; with fewer than ``k`` other vectors all are returned. Vectors that are null, empty, or
    hold a null take no part, nor do rows without an id. A product beyond 64 bits counts as the largest or least long.
    Vectors of unequal length are compared as if the shorter ended in zeros. Repeated
    rows count once, and of different vectors under one id the least does. Further columns are ignored.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    folder = new_run_dir(spark, "mtree")
    usable = F.expr("vec_id is not null and size(vector) > 0 and forall(vector, x -> x is not null)")
    vectors, queries = (one_each(t.select("vec_id", "vector").where(usable)) for t in (vectors, queries))
    norm = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double"))
    rows, width, square = vectors.agg(F.count(F.lit(1)), F.max(F.size("vector")), F.max(norm)).first()
    asked = queries.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    hits = "query_id long, vec_id long, score long"
    if not rows or not asked[0]:
        return ranked(spark.createDataFrame([], hits), k)
    width = max(width, asked[1])

    # A bounded sample gives the pivots, and for each query a first product to beat.
    drawn = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(8 * PIVOTS).toArrow()
    sample_ids, sample = drawn.column("vec_id").to_numpy(), matrix(drawn.column("vector"), width)
    pivots = sample[: max(1, min(PIVOTS, len(sample), rows // GROUP_ROWS))]

    def away(points: np.ndarray) -> np.ndarray:
        rest, other = (np.sqrt(np.maximum(0, square - squares(x))) for x in (points, pivots))
        return np.sqrt(np.maximum(0, 2 * (square - products(points, pivots.T) - rest[:, None] * other)))

    def deal(batches):
        for batch in batches:
            distance = away(matrix(batch.column("vector"), width))
            nearest = distance.argmin(axis=1)
            columns = [*batch.columns, pa.array(nearest, pa.int32()), pa.array(distance[np.arange(len(nearest)), nearest])]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "vector", "pivot", "distance"])

    vectors.mapInArrow(deal, "vec_id long, vector array<long>, pivot int, distance double").write.parquet(f"{folder}/dealt")
    dealt = spark.read.schema("vec_id long, vector array<long>, pivot int, distance double").parquet(f"{folder}/dealt")
    # At most PIVOTS rows. A crowded pivot, as one of many equal vectors, gets several trees.
    groups = {r.pivot: (r.radius, -(-r.n // (2 * GROUP_ROWS))) for r in dealt.groupBy("pivot").agg(F.max("distance").alias("radius"), F.count(F.lit(1)).alias("n")).collect()}
    parts = F.element_at(F.create_map(*[F.lit(x) for p, (_, n) in groups.items() for x in (p, n)]), F.col("pivot"))

    def build(key, table):
        tree = MTree(table.column("vec_id").to_numpy(), matrix(table.column("vector"), width), square)
        rows = [{"pivot": key[0].as_py(), "part": key[1].as_py(), "page": i, **p._asdict(), "points": p.points.ravel()} for i, p in enumerate(tree.pages)]
        return pa.Table.from_pylist(rows, schema=ARROW_PAGE)

    placed = dealt.withColumn("part", F.pmod(F.xxhash64("vec_id"), parts).cast("int"))
    pages = placed.groupBy("pivot", "part").applyInArrow(build, PAGE)

    def route(batches):
        """A row for each query and pivot whose group may hold one of its best vectors."""
        for batch in batches:
            ids, points = batch.column("vec_id").to_numpy(), matrix(batch.column("vector"), width)
            known = np.where(ids[:, None] == sample_ids, LONGS.min, products(points, sample.T))
            floor = np.sort(known, axis=1)[:, -k] if known.shape[1] >= k else np.full(len(ids), LONGS.min)
            length = squares(points)
            distance = np.sqrt(np.maximum(0.0, (length + square)[:, None] - 2.0 * products(points, pivots.T)))
            limit = np.sqrt(np.maximum(0.0, length + square - 2.0 * floor)) + 1e-6 * (square**0.5 + np.sqrt(length))
            for pivot, (radius, n) in groups.items():
                near = pa.array(np.flatnonzero(distance[:, pivot] - radius <= limit))
                for part in range(n):
                    same = [pa.array(np.full(len(near), x), pa.int32()) for x in (pivot, part)]
                    yield pa.RecordBatch.from_arrays([*same, batch.column("vec_id").take(near), batch.column("vector").take(near), pa.array(floor).take(near)], names=["pivot", "part", "query_id", "vector", "floor"])

    blocks = -(-asked[0] // QUERY_BLOCK)
    routed = queries.mapInArrow(route, "pivot int, part int, query_id long, vector array<long>, floor long").withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)))
    copies = pages.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))

    def best(asking, table):
        found = [(np.zeros(0, np.int64),) * 3]
        if len(asking) and len(table):
            asked_points = matrix(asking.column("vector"), width)
            kind = exact_kind(np.append(table.column("points").combine_chunks().flatten().to_numpy(), asked_points).reshape(-1, width), asked_points)
            tree = {}
            for row in range(len(table)):
                number, leaf, *arrays = (table.column(c)[row] for c in ("page", "leaf", "entries", "points", "rest", "radii", "to_own"))
                entries, points, *others = (a.values.to_numpy() for a in arrays)
                tree[number.as_py()] = Page(leaf.as_py(), entries, points.reshape(-1, width).astype(kind), *others)
            for own, query, floor in zip(asking.column("query_id").to_pylist(), asked_points.astype(kind), asking.column("floor").to_pylist()):
                ids, scores = search(tree, square, query, own, k, floor)
                found.append((np.full(len(ids), own), ids, scores))
        return pa.table([np.concatenate(c) for c in zip(*found)], names=["query_id", "vec_id", "score"])

    keys = ["pivot", "part", "block"]
    return ranked(routed.groupBy(*keys).cogroup(copies.groupBy(*keys)).applyInArrow(best, hits), k)


def embedding_top_products(spark: SparkSession, tables: str) -> DataFrame:
    """For every fiftieth embedding, the 5 others with the largest product, in steps of 1/256."""
    stored = spark.read.parquet(f"{tables}/embeddings.parquet").where(finite(F.col("embedding")))
    whole = stored.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    return top_products(whole, whole.where("vec_id % 50 = 0"))
