"""Vector searches against brute force, with odd vectors among the others."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from phototrace.llm import mtree, rp_forest
from phototrace.llm.mtree import top_products
from phototrace.llm.rp_forest import nearest_neighbours


@pytest.fixture(scope="module")
def points():
    random = np.random.default_rng(3)
    centres = random.normal(size=(6, 16))
    rows = centres[random.integers(0, 6, 3000)] + random.normal(size=(3000, 16)) * 0.6
    rows[1000:2000] = rows[0]  # a third of all vectors are equal
    return rows


def table(spark, rows, kind):
    odd = [(-1, None), (-2, []), (-3, [None] * 16), (None, rows[0].tolist())]
    if kind == "double":
        odd += [(-4, [float("nan")] * 16), (-5, [float("inf")] * 16), (-6, [0.0] * 16)]
    data = [(i, r.tolist()) for i, r in enumerate(rows)]
    return spark.createDataFrame([*data, data[7], *odd], f"vec_id long, vector array<{kind}>").withColumn("score", F.lit("other")).repartition(5)


def best(scores, own, k):
    scores = scores.copy()
    scores[own] = -np.inf
    return np.lexsort((np.arange(len(scores)), -scores))[:k]


def test_products_are_exact(spark, points, monkeypatch):
    monkeypatch.setattr(mtree, "GROUP_ROWS", 300)
    monkeypatch.setattr(mtree, "PAGE_ROWS", 40)
    monkeypatch.setattr(mtree, "QUERY_BLOCK", 20)
    whole = np.floor(points * 256).astype(int)
    vectors = table(spark, whole, "long")
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in top_products(vectors, vectors.where("vec_id % 50 = 0")).collect()}
    assert len(found) == 60 * 5
    for query in range(0, 3000, 50):
        scores = whole @ whole[query]
        for rank, vec in enumerate(best(scores.astype(float), query, 5), 1):
            assert found[query, rank] == (vec, scores[vec])


def test_forest_finds_nine_in_ten(spark, points, monkeypatch):
    monkeypatch.setattr(rp_forest, "PART_ROWS", 700)
    vectors = table(spark, points, "double")
    found = {}
    for r in nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0")).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 3000, 50):
        scores = (unit @ unit[query]).round(12)
        own = sorted(found[query])
        assert [rank for rank, _, _ in own] == [1, 2, 3, 4, 5]
        assert np.allclose([s for _, _, s in own], scores[[v for _, v, _ in own]])
        hits += len({v for _, v, _ in own} & set(best(scores, query, 5)))
    assert hits >= 0.9 * 60 * 5


def test_few_or_no_vectors(spark):
    few = spark.createDataFrame([(0, [1, 2]), (50, [3]), (7, [1, 1, 1])], "vec_id long, vector array<long>")
    assert [(r.query_id, r.vec_id, r.score) for r in top_products(few, few.where("vec_id = 0")).collect()] == [(0, 7, 3), (0, 50, 3)]
    close = few.withColumn("vector", F.col("vector").cast("array<double>"))
    assert [r.vec_id for r in nearest_neighbours(close, close.where("vec_id = 0")).orderBy("rank").collect()] == [7, 50]
    for search, t in ((top_products, few), (nearest_neighbours, close)):
        assert search(t.where("false"), t).count() == search(t, t.where("false")).count() == 0


def test_repeated_neighbours_leave_room_for_others(spark):
    rows = [(0, [9, 1]), *[(1, [9, 2])] * 5, (2, [8, 1]), (3, [7, 1]), (4, [-5, 0])]
    whole = spark.createDataFrame(rows, "vec_id long, vector array<long>").repartition(3)
    assert [r.vec_id for r in top_products(whole, whole.where("vec_id = 0"), 3).orderBy("rank").collect()] == [1, 2, 3]
    close = whole.withColumn("vector", F.col("vector").cast("array<double>"))
    assert {r.vec_id for r in nearest_neighbours(close, close.where("vec_id = 0"), 3).collect()} == {1, 2, 3}


def test_products_of_any_size_are_exact(spark):
    random = np.random.default_rng(5)
    reach = [3, 2**20, 2**29, 2**31 + 7, 2**40]
    rows = [(i, [int(x) for x in random.integers(-reach[i % 5], reach[i % 5], 4)]) for i in range(200)]
    whole = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found: dict[int, list] = {}
    for r in top_products(whole, whole).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    for query, vector in rows:
        scores = [(-min(2**63 - 1, max(-(2**63), sum(a * b for a, b in zip(vector, other)))), i) for i, other in rows if i != query]
        assert found[query] == [(i, -s) for s, i in sorted(scores)[:5]]


def test_less_of_a_larger_table_is_searched():
    """Vectors without clusters, whose neighbours are the hardest to find."""
    shares = []
    for size in (4_000, 50_000):
        points = rp_forest.unit(np.random.default_rng(6).normal(size=(size, 32)))
        forest = rp_forest.Forest(points, rp_forest.TREES, rp_forest.LEAF_ROWS)
        leaves, asked = forest.leaf_of(points), range(0, size, size // 100)
        wanted = round(rp_forest.share_searched(size) * forest.leaves / rp_forest.TREES)
        hits, seen = 0, 0.0
        for query, own in zip(asked, forest.leaves_for(points[list(asked)], wanted)):
            reached = np.isin(leaves, own).any(axis=1)
            hits += reached[np.argsort(-(points @ points[query]))[1:6]].sum()
            seen += reached.mean() / len(asked)
        assert hits >= 0.9 * 5 * len(asked)
        shares.append(seen)
    assert shares[1] < 0.35 and shares[1] < 0.7 * shares[0]
