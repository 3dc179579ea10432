"""Near-duplicate documents by SuperMinHash signatures, banding, verification and union-find.

A SuperMinHash signature (Ertl, 2017) sends each element to the slots in an order of its own: the
slot of turn j gets j plus a random fraction, and keeps its least value. Since no element visits a slot
twice, signatures estimate similarity with less variance than independent minima. Later turns
only bring larger values, so a signature is complete once no slot is above the turn.

Texts that agree on a band of slots are compared exactly. All texts of a band are listed below the
first of them, in chunks of bounded size that each hold it too. Within a chunk a union-find
structure leaves out pairs that are joined already, so near copies cost one comparison each. Only
texts that stay apart from the first text of a list of several chunks are compared with all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phototrace.llm.arrow_text import array_of_lists, mixed, pieces, span_hashes
from phototrace.llm.ngram_join import word_sets
from phototrace.operators.duplicates import connected_components
from phototrace.operators.key_filter import possible_rows
from phototrace.session import new_run_dir, ship_package

WORDS = 4
BANDS = 20
BAND_SLOTS = 4
CHUNK_TEXTS = 1000
CHUNK_ITEMS = 1_000_000
SIGNATURE = "doc_id long, set_key long, set_sum long, n long, bands array<long>"
PLACED = "first long, chunk long, other long, doc_id long, joined long, items binary"


def signatures(items: np.ndarray, bounds: np.ndarray, slots: int) -> np.ndarray:
    """The SuperMinHash signature of each set ``items[bounds[i]:bounds[i + 1]]``, one row per set."""
    sets = len(bounds) - 1
    owner = np.repeat(np.arange(sets), np.diff(bounds))
    values = np.full((sets, slots), float(slots))
    order: np.ndarray | None = None
    for turn in range(slots):
        random = mixed(items + np.uint64(turn * 0x9E3779B97F4A7C15 % 2**64))
        fraction = (random >> np.uint64(32)).astype(np.float64) / 2**32
        pick = turn + (random & np.uint64(0xFFFFFFFF)).astype(np.int64) * (slots - turn) // 2**32
        if turn == 0:
            slot = pick
        else:
            row = np.arange(len(items))
            slot = order[row, pick].astype(np.int64)
            order[row, pick] = order[row, turn]
        np.minimum.at(values.reshape(-1), owner * slots + slot, turn + fraction)
        going = (values.max(axis=1) > turn + 1)[owner]
        if not going.any():
            break
        if turn == 0:  # most sets fill all slots at once, and only the others need their order kept
            items, owner, pick = items[going], owner[going], pick[going]
            order = np.tile(np.arange(slots, dtype=np.int16), (len(items), 1))
            order[np.arange(len(items)), pick] = 0
        elif going.sum() < len(items):
            items, owner, order = items[going], owner[going], order[going]
    return values


def band_keys(values: np.ndarray) -> np.ndarray:
    """One hash per set and band of slots."""
    bits = mixed(values.view(np.uint64))
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(values), 1))
    for slot in range(BAND_SLOTS):
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + bits[:, slot::BAND_SLOTS])
    return keys


def _lowered_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    lowered = [None if t is None else t.encode().lower() for t in texts.to_pylist()]
    return word_sets(pa.array(lowered, pa.binary()).cast(pa.string()), words)


def _signed(docs: DataFrame, words: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            sets = _lowered_sets(piece.column("text"), words)
            sizes = np.array([len(s) for s in sets], np.int64)
            bounds = np.append(0, np.cumsum(sizes))
            flat = np.concatenate(sets)
            sums = np.append(np.uint64(0), np.cumsum(mixed(flat)))
            keys = band_keys(signatures(flat, bounds, BANDS * BAND_SLOTS)).view(np.int64).ravel()
            columns = [span_hashes(flat, bounds[:-1], bounds[1:]).view(np.int64), (sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64), sizes]
            lists = array_of_lists(keys, np.arange(0, len(keys) + 1, BANDS), pa.int64())
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), *map(pa.array, columns), lists], names=["doc_id", "set_key", "set_sum", "n", "bands"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SIGNATURE)


def joined_texts(ids: np.ndarray, joined: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join what is similar among the texts, given which are ``joined`` already.

    Each text in turn is compared exactly with the texts that it is not joined with yet.
    """
    values, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    sizes = np.array([len(s) for s in sets])
    bounds = np.append(0, np.cumsum(sizes))
    marked = np.zeros(len(values), bool)
    root = np.unique(joined, return_inverse=True)[1]
    links = []
    for one in range(len(ids) - 1):
        apart = one + 1 + np.flatnonzero(root[one + 1 :] != root[one])
        least, most = np.minimum(sizes[apart], sizes[one]), np.maximum(sizes[apart], sizes[one])
        apart = apart[100 * least >= percent * most]
        if not len(apart):
            continue
        own = numbers[bounds[one] : bounds[one + 1]]
        marked[own] = True
        if len(apart) * 2 > len(ids):
            common = np.add.reduceat(marked[numbers], bounds[:-1], dtype=np.int64)[apart]
        else:
            common = np.array([marked[numbers[bounds[i] : bounds[i + 1]]].sum() for i in apart.tolist()])
        marked[own] = False
        for other in apart[100 * common >= percent * (sizes[apart] + sizes[one] - common)].tolist():
            if root[other] != root[one]:
                links.append((int(ids[one]), int(ids[other])))
                root[root == root[other]] = root[one]
    return links


def _verified(docs: DataFrame, places: DataFrame, path: str, words: int, percent: int) -> DataFrame:
    """Compare the texts that ``doc_id, first, chunk, other, joined`` puts together: links ``src, dst``.

    The places of each text are kept in ``path``, a new folder.
    """

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text", 1 << 19):
            sets = _lowered_sets(piece.column("text"), words)
            for items, doc_id, wanted in zip(sets, piece.column("doc_id").to_pylist(), piece.column("places").to_pylist()):
                for at in range(0, len(wanted), 64):
                    some = wanted[at : at + 64]
                    columns = [pa.array([p[name] for p in some], pa.int64()) for name in ("first", "chunk", "other")]
                    columns += [pa.array([doc_id] * len(some), pa.int64()), pa.array([p["joined"] for p in some], pa.int64()), pa.array([items.tobytes()] * len(some), pa.binary())]
                    yield pa.RecordBatch.from_arrays(columns, names=["first", "chunk", "other", "doc_id", "joined", "items"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, tuple[int, np.ndarray]] = {}
        at = None
        links: list[tuple[int, int]] = []

        def finish() -> None:
            if len(held) > 1:
                joined, sets = zip(*held.values())
                links.extend(joined_texts(np.array(list(held)), np.array(joined), list(sets), percent))
            held.clear()

        def found() -> Iterator[pa.RecordBatch]:
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*links)], names=["src", "dst"])
                links.clear()

        for batch in batches:
            for *group, doc_id, joined, items in zip(*(c.to_pylist() for c in batch.columns)):
                if group != at:
                    finish()
                    at = group
                held[doc_id] = (joined, np.frombuffer(items, np.uint64))
            yield from found()
        finish()
        yield from found()

    placed = places.groupBy("doc_id").agg(F.collect_list(F.struct("first", "chunk", "other", "joined")).alias("places"))
    placed.write.parquet(path)
    wanted = docs.sparkSession.read.schema(placed.schema).parquet(path)
    texts = possible_rows(docs.select(F.col("doc_id").cast("long"), "text"), "doc_id", wanted)
    sets = texts.join(wanted, "doc_id").mapInArrow(place, PLACED)
    keys = ["first", "chunk", "other"]
    return sets.repartition(*keys).sortWithinPartitions(*keys, "doc_id").mapInArrow(compare, "src long, dst long")


def near_duplicate_components(docs: DataFrame, percent: int = 80, words: int = WORDS) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    A document is the set of its runs of ``words`` words, with A to Z lower-cased; a shorter text is one run.
    Documents link where the sets' intersection is at least ``percent`` percent of their union. ``component_id`` is the
    least id that links lead to, and the document with that id is ``kept``. Each link is confirmed on full sets. Two
    texts of similarity 0.8 share a band with a probability above 0.9999, closer ones more surely.

    A text without words, null ones included, has an empty set and links with none. Every row of a repeated id gets
    the same component, and each is kept or none. A row without an id stands alone, with a null component, and is kept.
    Further columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = new_run_dir(spark, "super-minhash")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    signed = stored(_signed(docs, words), "signatures")
    of_set = ["set_key", "set_sum", "n"]
    worded = signed.where("n > 0 and doc_id is not null")
    texts = stored(worded.groupBy(*of_set).agg(F.min("doc_id").alias("text_id"), F.first("bands").alias("bands")), "texts")

    # Many bands bring together the same texts; such a list is compared once.
    below = texts.select("text_id", "n", F.explode("bands").alias("band"))
    lists = below.groupBy("band").agg(F.min("text_id").alias("first"), F.count(F.lit(1)).alias("texts")).where("texts > 1")
    members = below.join(lists.select("band", "first"), "band").select("first", "text_id", "n").distinct()
    sizes = members.groupBy("first").agg(F.ceil(F.greatest(F.count(F.lit(1)) / CHUNK_TEXTS, F.sum("n") / CHUNK_ITEMS)).alias("chunks"))
    members = stored(members.join(sizes, "first").withColumn("chunk", F.pmod(F.xxhash64("text_id"), F.col("chunks"))), "members")

    nowhere = F.lit(-1).cast("long").alias("other")
    own = members.where("text_id != first").select(F.col("text_id").alias("doc_id"), "first", "chunk", nowhere)
    heads = members.where("text_id = first").select(F.col("text_id").alias("doc_id"), "first", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)).alias("chunk"), nowhere)
    links = stored(_verified(docs, own.unionByName(heads).withColumn("joined", F.col("doc_id")), f"{folder}/places", words, percent), "links")
    components = connected_components(links)

    crowded = members.where("chunks > 1")
    if not crowded.isEmpty():
        components = stored(components, "components")
        known = crowded.join(components.withColumnRenamed("node", "text_id"), "text_id", "left").withColumn("joined", F.coalesce("component", "text_id"))
        of_first = components.select(F.col("node").alias("first"), F.col("component").alias("of_first"))
        known = stored(known.join(of_first, "first", "left").select("first", "text_id", "n", "chunk", "chunks", "joined", (F.col("joined") != F.coalesce("of_first", "first")).alias("apart")), "crowds")
        # Texts apart from the first one meet every chunk of the list, in chunks of their own.
        apart = known.where("apart")
        packs = apart.groupBy("first").agg(F.ceil(F.greatest(F.count(F.lit(1)) / CHUNK_TEXTS, F.sum("n") / CHUNK_ITEMS)).alias("packs"))
        every = [F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1)).alias(to) for n, to in (("packs", "other"), ("chunks", "chunk"))]
        all_texts = known.join(packs, "first").select(F.col("text_id").alias("doc_id"), "first", "chunk", every[0], "joined")
        strays = apart.join(packs, "first").select(F.col("text_id").alias("doc_id"), "first", every[1], F.pmod(F.xxhash64("text_id"), F.col("packs")).alias("other"), "joined")
        more = stored(_verified(docs, all_texts.unionByName(strays).distinct(), f"{folder}/more-places", words, percent), "more-links")
        components = connected_components(links.unionByName(more))

    named = texts.join(components.withColumnRenamed("node", "text_id"), "text_id", "left").select(*of_set, F.coalesce("component", "text_id").alias("component_id"))
    alone = signed.where("n = 0 or doc_id is null").select("doc_id", "n", F.col("doc_id").alias("component_id"))
    rows = worded.join(named, of_set).select("doc_id", "n", "component_id").unionByName(alone)
    return rows.select("doc_id", F.col("n").alias("n_shingles"), "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))


def document_components(spark: SparkSession, tables: str) -> DataFrame:
    """Group all stored documents that share four fifths of their runs of four words."""
    return near_duplicate_components(spark.read.parquet(f"{tables}/documents.parquet"))
