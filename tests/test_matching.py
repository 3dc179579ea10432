"""The indexed Hamming join equals a brute-force comparison of every pair."""

from __future__ import annotations

from collections import Counter

import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F

from phototrace.operators import duplicates

MASK = (1 << 64) - 1


def signed(v: int) -> int:
    v &= MASK
    return v - (1 << 64) if v >= 1 << 63 else v


def brute(left, right, t):
    out = Counter()
    for a in set(left):
        for b in set(right):
            d = bin((a ^ b) & MASK).count("1")
            if d <= max(t, 0):
                out[(a, b, d)] += 1
    return out


def near(base: int, flips: list[int]) -> int:
    for f in flips:
        base ^= 1 << f
    return base


hashes = st.integers(min_value=0, max_value=MASK)


def union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_connected_components_chain_star_and_cycle(spark):
    chain = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(40)]
    star = [("s0", f"s{i}") for i in range(1, 30)]
    cycle = [("c3", "c1"), ("c1", "c2"), ("c2", "c3")]
    edges = chain + star + cycle + [("z9", "z1")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in duplicates.connected_components(df).collect()}
    nodes = {n for e in edges for n in e}
    assert got == union_find(nodes, edges)


def test_duplicate_clusters_match_union_find(spark, sf001):
    from phototrace import catalog

    compacted = catalog._compacted(spark, sf001)
    pairs = duplicates.variant_distance_pairs(compacted, 5).collect()
    edges = [(r.image_a, r.image_b) for r in pairs]
    nodes = {n for e in edges for n in e}
    want = union_find(nodes, edges)
    got = {r.image_name: (r.cluster_id, r.cluster_size) for r in catalog.duplicate_clusters(spark, sf001).collect()}
    sizes = Counter(want.values())
    assert got == {n: (c, sizes[c]) for n, c in want.items()}
    assert all(v[1] >= 2 for v in got.values())


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from phototrace import catalog

    base = Counter(catalog.cross_job_duplicates(spark, sf001).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = Counter(catalog.cross_job_duplicates(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert base == other


def test_duplicate_clusters_hot_hash_and_variant_only_values(spark):
    # Made-up index rows: 40 images share one original (a hot placeholder), a chain of
    # originals 3 bits apart, two images sharing only a flip value (no edge), and rows
    # with invalid, empty or NULL hashes and a NULL name.
    rows = [(f"hot{i:02d}", "9", "ffff0000ffff0000", "1111111111111111", "2222222222222222") for i in range(40)]
    rows += [
        ("c0", "1", "0000000000000000", "a0a0a0a0a0a0a0a0", "0f0f0f0f0f0f0f0f"),
        ("c1", "1", "0000000000000007", "b0b0b0b0b0b0b0b0", "1f1f1f1f1f1f1f1f"),
        ("c2", "2", "0000000000000038", "c0c0c0c0c0c0c0c0", "2f2f2f2f2f2f2f2f"),
        ("m0", "3", "7777777777777777", "abcdefabcdefabcd", "3333333333333333"),
        ("m1", "3", "6666666666666666", "abcdefabcdefabcd", "4444444444444444"),
        ("f0", "4", "5555555555555555", "0000000000000007", None),
        ("bad", "4", "zz", "ffff0000ffff0000", ""),
        (None, "4", "8000000000000000", None, None),
        ("lone", "5", "123456789abcdef0", "fedcba9876543210", "0fedcba987654321"),
    ]
    df = spark.createDataFrame(rows, "image_name string, job_number string, original_hash string, h_flip_hash string, v_flip_hash string")
    got = {r.image_name: (r.cluster_id, r.cluster_size) for r in duplicates.duplicate_clusters(df, 5).collect()}

    def value(text):
        ok = text is not None and len(text) == 16 and all(ch in "0123456789abcdefABCDEF" for ch in text)
        return int(text, 16) if ok else None

    named = [r for r in rows if r[0] is not None]
    orig = {r[0]: value(r[2]) for r in named}
    variants = {r[0]: {v for v in map(value, r[2:]) if v is not None} for r in named}
    edges = [
        (a, b)
        for a in orig
        for b in variants
        if a != b and orig[a] is not None and any(bin(orig[a] ^ v).count("1") <= 5 for v in variants[b])
    ]
    nodes = {n for e in edges for n in e}
    want = union_find(nodes, edges)
    sizes = Counter(want.values())
    assert got == {n: (c, sizes[c]) for n, c in want.items()}
    assert "m0" not in got and "lone" not in got
    assert got["hot00"] == ("bad", 41)
    assert got["c2"] == ("c0", 4) and got["f0"] == ("c0", 4)


def small_index(spark, images: int = 9):
    """An index so small that Spark would broadcast it."""
    text = F.lpad(F.lower(F.hex("id")), 16, "0")
    hashes = [text.alias(f"{v}_hash") for v in ("original", "h_flip", "v_flip")]
    return spark.range(images).select(F.concat(F.lit("n"), "id").alias("image_name"), F.col("id").cast("string").alias("job_number"), *hashes)


def broadcasts(df) -> bool:
    return "BroadcastHashJoin" in df._jdf.queryExecution().executedPlan().toString()


def test_near_duplicates_gather_no_side_on_the_driver(spark):
    assert not broadcasts(duplicates.index_near_duplicates(small_index(spark)))


def test_pairs_of_originals_gather_no_side_on_the_driver(spark):
    assert not broadcasts(duplicates.near_duplicate_pairs(small_index(spark)))


def test_cross_job_duplicates_gather_no_side_on_the_driver(spark):
    assert not broadcasts(duplicates.cross_job_duplicates(small_index(spark)))


class Stored(Exception):
    """Carries the first table that a query stores."""


def first_checkpoint(monkeypatch, run):
    """The first table that ``run`` stores on its way; the rest is not run."""
    def stop(df):
        raise Stored(df)

    monkeypatch.setattr(duplicates, "_checkpoint", stop)
    with pytest.raises(Stored) as stopped:
        run()
    return stopped.value.args[0]


def test_clusters_gather_no_side_on_the_driver(spark, monkeypatch):
    assert not broadcasts(first_checkpoint(monkeypatch, lambda: duplicates.duplicate_clusters(small_index(spark))))


def test_job_report_gathers_no_side_on_the_driver(spark, monkeypatch):
    assert not broadcasts(first_checkpoint(monkeypatch, lambda: duplicates.job_duplicate_report(small_index(spark))))
