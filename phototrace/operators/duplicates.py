"""Near-duplicate analysis over a compacted hash index.

All pair finding goes through :func:`hamming_value_pairs` on distinct hash values;
row ids are joined back afterwards. Clusters are connected components computed with
the alternating large-star / small-star rounds of Kiveris et al. ("Connected
Components in MapReduce and Beyond", SoCC 2014), each round a join and a grouped
minimum, with lineage cut by a checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phototrace.operators.index import original_hashes, unpivot_hashes
from phototrace.operators.matching import hamming_value_pairs, holder_pairs
from phototrace.schemas import BASIC_HASH_COLUMNS


def index_near_duplicates(compacted: DataFrame, threshold: int = 5, blocks: int | None = None) -> DataFrame:
    """Pairs of distinct images ``a < b`` and hash columns within ``threshold``.

    Both column orders appear: ``(a.original, b.h_flip)`` and ``(a.h_flip,
    b.original)`` are separate rows.
    """
    rows = unpivot_hashes(compacted, ["image_name"])
    values = rows.select("hash")
    pairs = hamming_value_pairs(values, values, threshold, blocks)
    return (
        holder_pairs(pairs, rows, rows)
        .where(F.col("left.image_name") < F.col("right.image_name"))
        .select(
            F.col("left.image_name").alias("image_a"),
            F.col("right.image_name").alias("image_b"),
            F.col("left.hash_key").alias("hash_key_a"),
            F.col("right.hash_key").alias("hash_key_b"),
            F.col("distance").cast("int"),
        )
    )


def variant_distance_pairs(compacted: DataFrame, threshold: int = 5, blocks: int | None = None) -> DataFrame:
    """``image_a < image_b`` with D(a, b) <= threshold, plus both jobs.

    D(a, b) is the least distance between a's original and any basic variant of b,
    or any basic variant of a and b's original: a copy, a mirror or a flip.
    """
    basic = unpivot_hashes(compacted, ["image_name", "job_number"], BASIC_HASH_COLUMNS)
    originals = basic.where(F.col("hash_key") == "original_hash")
    pairs = hamming_value_pairs(originals.select("hash"), basic.select("hash"), threshold, blocks)
    # An image that holds a value in several columns counts once.
    own = ["image_name", "job_number", "hash"]
    hits = holder_pairs(pairs, originals.select(*own), basic.select(*own).distinct()).where(F.col("left.image_name") != F.col("right.image_name"))
    first = F.col("left.image_name") < F.col("right.image_name")
    a, b = F.when(first, F.col("left")).otherwise(F.col("right")), F.when(first, F.col("right")).otherwise(F.col("left"))
    ordered = hits.select(
        a["image_name"].alias("image_a"), a["job_number"].alias("job_a"), b["image_name"].alias("image_b"), b["job_number"].alias("job_b"), "distance"
    )
    # One index row per image, so an image's job is fixed and grouping by it as well
    # keeps a plain hash aggregate.
    return ordered.groupBy("image_a", "job_a", "image_b", "job_b").agg(
        F.min("distance").cast("int").alias("distance")
    ).select("image_a", "job_a", "image_b", "job_b", "distance")


def cross_job_duplicates(compacted: DataFrame, threshold: int = 5, blocks: int | None = None) -> DataFrame:
    """Copies, mirrors, flips or light edits whose images belong to different jobs."""
    return variant_distance_pairs(compacted, threshold, blocks).where(F.col("job_a") != F.col("job_b"))


def job_duplicate_report(compacted: DataFrame, threshold: int = 5, blocks: int | None = None) -> DataFrame:
    """Per job: its image count and how many of them have a duplicate in another job.

    Counts the images of :func:`cross_job_duplicates` without its pairs. For each hash value
    the least and greatest job among the holders of near values are enough: an image has a
    duplicate elsewhere exactly if one of the two is not its own job.
    """
    images = compacted.groupBy("job_number").agg(F.count(F.lit(1)).alias("images"))
    basic = unpivot_hashes(compacted.where(F.col("image_name").isNotNull()), ["image_name", "job_number"], BASIC_HASH_COLUMNS)
    originals = basic.where(F.col("hash_key") == "original_hash")
    pairs = _checkpoint(hamming_value_pairs(originals.select("hash"), basic.select("hash"), threshold, blocks))

    def with_partner(holders: DataFrame, own: str, others: DataFrame, other: str) -> DataFrame:
        jobs = others.groupBy(F.col("hash").alias(other)).agg(F.min("job_number").alias("least"), F.max("job_number").alias("greatest"))
        near = pairs.join(jobs.hint("merge"), other).groupBy(F.col(own).alias("hash")).agg(F.min("least").alias("least"), F.max("greatest").alias("greatest"))
        elsewhere = (F.col("least") != F.col("job_number")) | (F.col("greatest") != F.col("job_number"))
        return holders.join(near.hint("merge"), "hash").where(elsewhere).select("image_name", "job_number")

    found = with_partner(originals, "left_hash", basic, "right_hash").unionByName(with_partner(basic, "right_hash", originals, "left_hash"))
    dup = found.distinct().groupBy("job_number").agg(F.count(F.lit(1)).alias("duplicated"))
    return images.join(dup, "job_number", "left").select(
        "job_number",
        F.col("images").cast("long"),
        F.coalesce(F.col("duplicated"), F.lit(0)).cast("long").alias("duplicated"),
    )


def _checkpoint(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of an undirected graph with the least node of its component.

    ``edges``: columns ``src, dst`` (any orderable type, no NULLs). Output:
    ``node, component`` for every node that has at least one edge. Rounds go on until
    none changes an edge, so the labels are final whatever the length of a chain.
    """
    e = edges.select(
        F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v")
    ).where(F.col("u") != F.col("v")).distinct()
    e = _checkpoint(e)
    while True:
        # Large star: connect every larger neighbour of u to u's least neighbour.
        both = e.select(F.col("u").alias("a"), F.col("v").alias("b")).unionByName(
            e.select(F.col("v").alias("a"), F.col("u").alias("b"))
        )
        m = both.groupBy("a").agg(F.min("b").alias("mb")).select("a", F.least("mb", "a").alias("m"))
        large = both.where(F.col("b") > F.col("a")).join(m, "a").select(
            F.least("b", "m").alias("u"), F.greatest("b", "m").alias("v")
        ).where(F.col("u") != F.col("v")).distinct()
        # Small star: connect u and its smaller neighbours to the least of them.
        m2 = large.groupBy("v").agg(F.min("u").alias("m"))
        small = large.join(m2, "v").select(
            F.when(F.col("u") == F.col("m"), F.col("v")).otherwise(F.col("u")).alias("x"), "m"
        ).unionByName(m2.select(F.col("v").alias("x"), "m")).select(
            F.least("x", "m").alias("u"), F.greatest("x", "m").alias("v")
        ).where(F.col("u") != F.col("v")).distinct()
        small = _checkpoint(small)
        changed = (
            small.withColumn("_new", F.lit(1))
            .join(e.withColumn("_old", F.lit(1)), ["u", "v"], "full_outer")
            .where(F.col("_new").isNull() | F.col("_old").isNull())
            .limit(1)
            .count()
        )
        e = small
        if changed == 0:
            break
    # In the converged star every node v points at its component's least node u.
    roots = e.select(F.col("u").alias("node"), F.col("u").alias("component"))
    leaves = e.select(F.col("v").alias("node"), F.col("u").alias("component"))
    return leaves.unionByName(roots).groupBy("node").agg(F.min("component").alias("component"))


def duplicate_clusters(compacted: DataFrame, threshold: int = 5, blocks: int | None = None) -> DataFrame:
    """Connected components of the near-match graph (D <= threshold, any jobs).

    One row per image in a component of two or more: ``image_name, cluster_id`` (the
    component's least name) and ``cluster_size``.

    The image-pair graph is never built: a hash held by many images (a placeholder)
    would make it quadratic. Instead every image links to a node for its original
    value and to a node for each of its basic variant values, and an original-value
    node links to a variant-value node when the two lie within ``threshold``. Variant
    nodes without such a link are left out, so they cannot join the images holding
    them. All holders of linked original and variant values are joined by real edges
    (the pairs of a complete bipartite set minus self-pairs), and every real edge is
    such a path, so the images of each component are exactly those of the pair graph.
    A value pair whose only original holder and only variant holder are one image
    stands for no edge and is dropped, so images without a partner never enter the
    iterative rounds; the graph then has one edge per kept value pair plus one per
    image and kept value.
    """
    basic = unpivot_hashes(compacted.where(F.col("image_name").isNotNull()), ["image_name"], BASIC_HASH_COLUMNS)
    originals = basic.where(F.col("hash_key") == "original_hash")
    is_original = F.col("hash_key") == "original_hash"
    holders = basic.groupBy("hash").agg(
        F.min(F.when(is_original, F.col("image_name"))).alias("o_min"),
        F.max(F.when(is_original, F.col("image_name"))).alias("o_max"),
        F.min("image_name").alias("v_min"),
        F.max("image_name").alias("v_max"),
    )
    one_holder = (
        (F.col("o_min") == F.col("o_max")) & (F.col("v_min") == F.col("v_max")) & (F.col("o_min") == F.col("v_min"))
    )
    pairs = (
        hamming_value_pairs(originals.select("hash"), basic.select("hash"), threshold, blocks)
        .join(holders.select(F.col("hash").alias("left_hash"), "o_min", "o_max").hint("merge"), "left_hash")
        .join(holders.select(F.col("hash").alias("right_hash"), "v_min", "v_max").hint("merge"), "right_hash")
        .where(~one_holder)
        .select("left_hash", "right_hash")
    )
    pairs = _checkpoint(pairs)
    value_edges = pairs.select(
        F.concat(F.lit("o:"), F.hex("left_hash")).alias("src"),
        F.concat(F.lit("v:"), F.hex("right_hash")).alias("dst"),
    )
    linked = pairs.select(F.col("right_hash").alias("hash")).distinct()
    image_node = F.concat(F.lit("i:"), F.col("image_name"))
    kept_originals = pairs.select(F.col("left_hash").alias("hash")).distinct()
    to_originals = originals.join(kept_originals, "hash", "left_semi").select(
        image_node.alias("src"), F.concat(F.lit("o:"), F.hex("hash")).alias("dst")
    )
    to_variants = basic.join(linked, "hash", "left_semi").select(
        image_node.alias("src"), F.concat(F.lit("v:"), F.hex("hash")).alias("dst")
    )
    comp = connected_components(value_edges.unionByName(to_originals).unionByName(to_variants))
    images = comp.where(F.col("node").startswith("i:")).select(
        F.expr("substring(node, 3)").alias("image_name"), "component"
    )
    sizes = images.groupBy("component").agg(
        F.min("image_name").alias("cluster_id"), F.count(F.lit(1)).alias("cluster_size")
    ).where(F.col("cluster_size") >= 2)
    return images.join(sizes, "component").select("image_name", "cluster_id", F.col("cluster_size").cast("long"))


def near_duplicate_pairs(compacted: DataFrame, threshold: int = 5, blocks: int | None = None) -> DataFrame:
    """Image pairs ``a < b`` whose original hashes lie within ``threshold``.

    The multi-index join finds every true pair, so nothing is missed and every row
    carries its exact distance.
    """
    rows = original_hashes(compacted)
    values = rows.select("hash")
    pairs = hamming_value_pairs(values, values, threshold, blocks)
    return (
        holder_pairs(pairs, rows.select("image_name", "hash"), rows.select("image_name", "hash"))
        .where(F.col("left.image_name") < F.col("right.image_name"))
        .select(F.col("left.image_name").alias("image_a"), F.col("right.image_name").alias("image_b"), F.col("distance").cast("int"))
    )
