"""Near-duplicate documents: a Jaccard self-join on word sequences through bands of MinHash values.

Each text is the set of its five-word sequences. A signature has one label per tree, and texts whose
labels begin alike meet below one node. How much of a label has to agree follows from the target: a pair that
is only just similar enough meets in some tree with the wanted probability. Every pair below a common node is
then compared exactly, in the first tree where it meets, so no pair counts twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phototrace.llm.arrow_text import array_of_lists, distinct, mixed, pieces, run_hashes, span_hashes, word_hashes
from phototrace.operators.duplicates import connected_components
from phototrace.session import new_run_dir, ship_package

WORDS = 5
TREES = 16
LABEL = 8
BLOCK_TEXTS = 2000
BLOCK_SEQUENCES = 1_000_000
SIGNATURE = "doc_id long, set_key long, set_sum long, n int, nodes array<long>"


def prefix_length(threshold: float, recall: float, trees: int = TREES, label: int = LABEL) -> int:
    """The longest label prefix that still finds a pair of similarity ``threshold`` with ``recall``."""
    length = label
    while length > 1 and 1 - (1 - threshold**length) ** trees < recall:
        length -= 1
    return length


def word_sets(texts: pa.Array, words: int = WORDS) -> list[np.ndarray]:
    """The sorted hashes of each text's word sequences; a shorter text is one sequence."""
    hashes, first = word_hashes(texts)
    runs = run_hashes(hashes, words)
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= words:
            sets.append(distinct(runs[a : b - words + 1]))
        else:
            sets.append(span_hashes(hashes, np.array([a]), np.array([b])) if b > a else runs[:0])
    return sets


def forest_nodes(items: np.ndarray, prefix: int, trees: int = TREES) -> np.ndarray:
    """The node that a set hangs below in each tree, as a hash of tree and label prefix."""
    wide = mixed(np.arange(1, trees * prefix + 1, dtype=np.uint64))
    factors, offsets = (wide >> np.uint64(32)).astype(np.uint32) | np.uint32(1), wide.astype(np.uint32)
    least = np.full(trees * prefix, np.iinfo(np.uint32).max)
    short = (items >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 4096):
        least = np.minimum(least, (short[at : at + 4096, None] * factors + offsets).min(axis=0))
    labels = least.astype(np.uint64).reshape(trees, prefix)
    node = np.arange(trees, dtype=np.uint64)
    for level in range(prefix):
        node = mixed(node * np.uint64(0x9E3779B97F4A7C15) + labels[:, level])
    return node


def _signatures(docs: DataFrame, words: int, prefix: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            sets = word_sets(piece.column("text"), words)
            sizes = np.array([len(s) for s in sets], np.int64)
            bounds = np.append(0, np.cumsum(sizes))
            flat = np.concatenate(sets)
            sums = np.append(np.uint64(0), np.cumsum(mixed(flat)))
            nodes = np.array([forest_nodes(s, prefix) for s in sets], np.uint64).view(np.int64).ravel()
            yield pa.RecordBatch.from_arrays(
                [
                    piece.column("doc_id"),
                    pa.array(span_hashes(flat, bounds[:-1], bounds[1:]).view(np.int64)),
                    pa.array((sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64)),
                    pa.array(sizes, pa.int32()),
                    array_of_lists(nodes, np.arange(0, len(nodes) + 1, TREES), pa.int64()),
                ],
                names=["doc_id", "set_key", "set_sum", "n", "nodes"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, SIGNATURE)


def _with_sets(docs: DataFrame, words: int) -> DataFrame:
    """One row per text and place below a shared node, with the text's set."""
    names = ["node", "left", "right", "block", "tree", "doc_id", "copies", "nodes", "items"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text", 1 << 19):
            sets = word_sets(piece.column("text"), words)
            for i, places in enumerate(piece.column("places").to_pylist()):
                items = sets[i].tobytes()
                fixed = (piece.column("doc_id")[i].as_py(), piece.column("copies")[i].as_py(), np.array(piece.column("nodes")[i].as_py(), np.int64).tobytes())
                for at in range(0, len(places), 64):
                    rows = [(*(p[k] for k in names[:5]), *fixed, items) for p in places[at : at + 64]]
                    yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names=names)

    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.binary()]
    return docs.mapInArrow(run, "node long, left long, right long, block long, tree int, doc_id long, copies long, nodes binary, items binary")


def common_items(sets: list[np.ndarray]) -> np.ndarray:
    """The size of the intersection of each two sets."""
    values, inverse, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = counts > 1
    column = (np.cumsum(shared) - 1)[inverse]
    keep = shared[inverse]
    owner, column = owner[keep], column[keep]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(shared.sum()), 2048):
        a, b = np.searchsorted(column, [low, low + 2048])
        held = np.zeros((len(sets), min(2048, int(column[b - 1]) - low + 1)), np.float32)
        held[owner[a:b], column[a:b] - low] = 1
        common += held @ held.T
    return common.astype(np.float64)


def links_below(rows: list[tuple], threshold: float, across: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Exact links among the texts below one node: ids, number of linked documents, least id reached.

    With ``across`` only texts of different blocks are compared.
    """
    if len({row[2] for row in rows}) < len(rows):  # a repeated row is no second text
        rows = list({(row[2], row[5]): row for row in rows}.values())
    block, tree, doc_id, copies, nodes, items = zip(*rows)
    ids, block = np.array(doc_id), np.array(block)
    nodes = np.frombuffer(b"".join(nodes), np.int64).reshape(len(rows), -1)
    pairs = ids[:, None] != ids
    if across:
        pairs &= block[:, None] != block
    for earlier in range(tree[0]):
        pairs &= nodes[:, None, earlier] != nodes[None, :, earlier]
    if not pairs.any():
        return ids[:0], ids[:0], ids[:0]
    sets = [np.frombuffer(i, np.uint64) for i in items]
    sizes = np.array([len(s) for s in sets])
    common = common_items(sets)
    pairs &= common * (1 + threshold) >= threshold * (sizes[:, None] + sizes) - 1e-6
    links = pairs @ np.array(copies)
    reached = ids
    while True:
        nearer = np.minimum(reached, np.where(pairs, reached, np.iinfo(np.int64).max).min(axis=1))
        if (nearer == reached).all():
            break
        reached = nearer
    linked = links > 0
    return ids[linked], links[linked], reached[linked]


def _compare(places: DataFrame, threshold: float) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        at = None
        out: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            for node, left, right, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if (node, left, right) != at:
                    if len(held) > 1:
                        out.append(links_below(held, threshold, at[1] != at[2]))
                    held, at = [], (node, left, right)
                held.append(row)
            yield from flush(out)
        if len(held) > 1:
            out.append(links_below(held, threshold, at[1] != at[2]))
        yield from flush(out)

    def flush(out: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], names=["doc_id", "links", "reached"])
            out.clear()

    sorted_places = places.repartition("node", "left", "right").sortWithinPartitions("node", "left", "right")
    return sorted_places.mapInArrow(run, "doc_id long, links long, reached long")


def near_duplicates(docs: DataFrame, threshold: float = 0.8, recall: float = 0.9995, words: int = WORDS) -> DataFrame:
    """One row per document: ``doc_id, class_id, n_links``.

    Documents link where the Jaccard similarity of their sets of word sequences is at least
    ``threshold``; ``n_links`` counts them, copies included. ``class_id`` is the least id that
    links lead to. Texts with equal sets are compared once, for all their copies. A pair at the
    threshold is found with probability ``recall``, a closer one more surely; no link is false.

    A text without words, as a null one, links to none and is a class of its own. Texts of fewer than
    ``words`` words link where they are equal. Rows that repeat an id all appear; equal texts count as
    copies, and links of different texts under one id are added up. A row without an id
    stands alone, with a null class.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = new_run_dir(spark, "near-duplicates")
    prefix = prefix_length(threshold, recall)
    _signatures(docs, words, prefix).write.parquet(f"{folder}/signatures")
    signatures = spark.read.schema(SIGNATURE).parquet(f"{folder}/signatures")

    of_set = ["set_key", "set_sum", "n"]
    worded = signatures.where("n > 0 and doc_id is not null")
    texts = worded.groupBy(*of_set).agg(F.min("doc_id").alias("text_id"), F.count(F.lit(1)).alias("copies"), F.first("nodes").alias("nodes"))
    texts.write.parquet(f"{folder}/texts")
    texts = spark.read.schema("set_key long, set_sum long, n int, text_id long, copies long, nodes array<long>").parquet(f"{folder}/texts")

    below = texts.select("text_id", "n", F.posexplode("nodes").alias("tree", "node"))
    crowds = below.groupBy("node").agg(F.count(F.lit(1)).alias("texts"), F.sum(F.col("n").cast("long")).alias("items")).where("texts > 1")
    # A node with many texts is cut into blocks, and each two blocks are compared apart.
    blocks = F.ceil(F.greatest(F.col("texts") / BLOCK_TEXTS, F.col("items") / BLOCK_SEQUENCES))
    own = F.pmod(F.xxhash64("text_id"), F.col("blocks"))
    placed = below.join(crowds.select("node", blocks.alias("blocks")), "node").select(
        "text_id", "tree", "node", own.alias("block"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    )
    place = F.struct("node", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"), "block", "tree")
    wanted = placed.groupBy("text_id").agg(F.collect_list(place).alias("places")).join(texts.select("text_id", "copies", "nodes"), "text_id")
    found = _compare(_with_sets(docs.select("doc_id", "text").join(wanted.withColumnRenamed("text_id", "doc_id"), "doc_id"), words), threshold)
    found.write.parquet(f"{folder}/links")
    links = spark.read.schema("doc_id long, links long, reached long").parquet(f"{folder}/links")

    classes = connected_components(links.select(F.col("doc_id").alias("src"), F.col("reached").alias("dst")))
    linked = links.groupBy(F.col("doc_id").alias("text_id")).agg(F.sum("links").alias("links"))
    known = texts.join(linked, "text_id", "left").join(classes.withColumnRenamed("node", "text_id"), "text_id", "left")
    named = known.select(
        *of_set, F.coalesce("component", "text_id").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    alone = signatures.where("n = 0 or doc_id is null").select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links"))
    return worded.join(named, of_set).select("doc_id", "class_id", "n_links").unionByName(alone)


def document_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Find the near-duplicates of every stored document, at a similarity of 0.8 or more."""
    return near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"))
