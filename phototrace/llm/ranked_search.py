"""Ranked lexical search over bit-sliced Bloom signatures.

The index holds blocks of documents of like length. A block is a bit matrix with one column per
document and one row per place of a Bloom filter, so a few rows and-ed together show which
documents may hold a term. Terms enter once more for each tier of occurrences that they reach,
which bounds their frequency too. Sums of weighted slices are therefore never below a document's
score. A search takes the documents with the highest bounds, scores them exactly, and then
scores every document whose bound reaches the k-th best of these: no other can be among the best.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from phototrace.llm.arrow_text import distinct, mixed, pieces, span_hashes, utf8, word_bounds
from phototrace.session import new_run_dir, ship_package

# Least number of occurrences of each tier; a tier ends where the next one begins.
TIERS = (1, 2, 3, 4, 6, 9, 14, 22)
SLICES = 4
BITS_PER_KEY = 14
BLOCK_BYTES = 1 << 23
QUESTION_CHARS = 1 << 21
INDEX = "doc_ids array<long>, sizes array<long>, places long, slices binary, terms binary, holders binary"
# Bytes of a term are lower-cased letters, digits and all of other alphabets; others are blanks.
_TERM_BYTES = np.array([b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)], np.uint8)
_TERM_BYTES[65:91] += 32


class Questions(NamedTuple):
    """Some of the questions: ids, their different terms in order, and how often each asks for each."""

    ids: np.ndarray
    terms: np.ndarray
    asked: np.ndarray


class Collection(NamedTuple):
    """Documents with at least one term, and the terms of all documents."""

    documents: int
    terms: int

    def length_factor(self, sizes: np.ndarray) -> np.ndarray:
        return 75 + 25 * sizes * self.documents // self.terms

    def weights(self, holders: np.ndarray) -> np.ndarray:
        return np.array([math.floor(1000 * math.log((2 * self.documents + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)


def frequency_score(times: np.ndarray, factor: np.ndarray) -> np.ndarray:
    return 1_000_000_000 * times // (1000 * times + 12 * factor)


def term_lists(texts: pa.Array) -> list[np.ndarray]:
    """The hash of every term of each text, repeats included."""
    data, bounds = utf8(texts)
    data = _TERM_BYTES[data]
    starts, ends, first = word_bounds(data, bounds)
    hashes = span_hashes(data, starts, ends)
    return [hashes[a:b] for a, b in zip(first[:-1].tolist(), first[1:].tolist())]


def places_of(terms: np.ndarray, tier: int, places: int) -> np.ndarray:
    """The rows of the bit matrix that stand for terms at a tier: one column per term."""
    key = mixed(terms + np.uint64(tier))
    return np.stack([(mixed(key + np.uint64(i)) % np.uint64(places)).astype(np.int64) for i in range(SLICES)])


def signature_blocks(counted: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
    """Blocks of documents of like length: their numbers, the places of the filter, and the packed bits."""
    keys = np.array([sum(int((times >= least).sum()) for least in TIERS) for _, times in counted])
    order = np.argsort(keys, kind="stable")
    order = order[keys[order] > 0]
    while len(order):
        end = int(np.searchsorted(keys[order], 2 * keys[order[0]], side="right"))
        block, order = order[:end], order[end:]
        places = BITS_PER_KEY * int(keys[block].max())
        bits = np.zeros((places, len(block)), bool)
        for column, number in enumerate(block):
            terms, times = counted[number]
            for tier, least in enumerate(TIERS):
                bits[places_of(terms[times >= least], tier, places), column] = True
        yield block, places, np.packbits(bits, axis=1)


def build_index(docs: DataFrame, path: str) -> DataFrame:
    """Write the signature index of ``doc_id, text`` to ``path``, a new folder, and read it back."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text", BLOCK_BYTES):
            lists = term_lists(piece.column("text"))
            counted = [np.unique(terms, return_counts=True) for terms in lists]
            for block, places, bits in signature_blocks(counted):
                terms, holders = np.unique(np.concatenate([counted[i][0] for i in block]), return_counts=True)
                row = [piece.column("doc_id").take(pa.array(block)).to_pylist(), [len(lists[i]) for i in block], places, bits.tobytes(), terms.tobytes(), holders.tobytes()]
                kinds = [pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)], names=["doc_ids", "sizes", "places", "slices", "terms", "holders"])

    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, INDEX).write.parquet(path)
    return docs.sparkSession.read.schema(INDEX).parquet(path)


def read_questions(rows: list) -> Questions:
    lists = term_lists(pa.array([r.text for r in rows], pa.string()))
    terms = distinct(np.concatenate(lists))
    asked = np.zeros((len(rows), len(terms)))
    for row, own in enumerate(lists):
        np.add.at(asked[row], np.searchsorted(terms, own), 1)
    return Questions(np.array([r.item_id for r in rows]), terms, asked)


def holders_of(index: DataFrame, terms: np.ndarray) -> np.ndarray:
    """The number of documents that hold each of the terms, which are in order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms), np.int64)
        for batch in batches:
            for known, holders in zip(*(c.to_pylist() for c in batch.columns)):
                known, holders = np.frombuffer(known, np.uint64), np.frombuffer(holders, np.int64)
                at = np.minimum(np.searchsorted(known, terms), len(known) - 1)
                total += np.where(known[at] == terms, holders[at], 0)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["term", "holders"])

    counts = np.zeros(len(terms), np.int64)
    found = index.select("terms", "holders").mapInArrow(run, "term long, holders long").groupBy("term").agg(F.sum("holders").alias("holders")).toArrow()
    counts[found.column("term").to_numpy()] = found.column("holders").to_numpy()
    return counts


def upper_bounds(places: int, slices: bytes, sizes: np.ndarray, questions: Questions, weights: np.ndarray, collection: Collection) -> np.ndarray:
    """For each question and document of a block a number that its score does not pass."""
    bits = np.frombuffer(slices, np.uint8).reshape(places, -1)
    factor = collection.length_factor(sizes)
    gains = np.zeros((len(questions.terms), len(sizes)))
    alive = np.arange(len(questions.terms))
    held = np.full((len(alive), bits.shape[1]), 255, np.uint8)
    for tier in range(len(TIERS)):
        held &= np.bitwise_and.reduce(bits[places_of(questions.terms[alive], tier, places)], axis=0)
        some = held.any(axis=1)
        alive, held = alive[some], held[some]
        if not len(alive):
            break
        most = np.full(len(sizes), TIERS[tier + 1] - 1) if tier + 1 < len(TIERS) else np.maximum(sizes, TIERS[tier])
        present = np.unpackbits(held, axis=1, count=len(sizes)).astype(bool)
        gains[alive] = np.where(present, frequency_score(most, factor), gains[alive])
    known = gains.any(axis=1)
    return (questions.asked[:, known] * weights[known]) @ gains[known]


def _bounded(index: DataFrame, questions: Questions, weights: np.ndarray, collection: Collection, least: np.ndarray, k: int | None) -> DataFrame:
    """``item_id, doc_id, bound`` where the bound is at least the question's; with ``k`` only each block's highest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, sizes, places, slices in zip(*(c.to_pylist() for c in batch.columns)):
                bounds = upper_bounds(places, slices, np.array(sizes), questions, weights, collection)
                floor = least
                if k is not None and len(ids) > k:
                    floor = np.maximum(least, np.partition(bounds, -k, axis=1)[:, -k])
                item, document = np.nonzero(bounds >= floor[:, None])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(questions.ids[item]), pa.array(ids, pa.int64()).take(pa.array(document)), pa.array(bounds[item, document])], names=["item_id", "doc_id", "bound"]
                )

    return index.select("doc_ids", "sizes", "places", "slices").mapInArrow(run, "item_id long, doc_id long, bound double").where("doc_id is not null")


def _scored(docs: DataFrame, wanted: DataFrame, path: str, questions: Questions, weights: np.ndarray, collection: Collection) -> DataFrame:
    """The exact scores above 0 of the wanted pairs of question and document.

    The pairs are stored in ``path`` first: Spark then knows their size, and sends them to the texts if they are few.
    """
    row_of = {item: row for row, item in enumerate(questions.ids.tolist())}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            out: list[tuple[int, int, int]] = []
            for own, doc_id, items in zip(term_lists(piece.column("text")), piece.column("doc_id").to_pylist(), piece.column("items").to_pylist()):
                terms, times = np.unique(own, return_counts=True)
                _, here, there = np.intersect1d(questions.terms, terms, assume_unique=True, return_indices=True)
                gain = weights[here] * frequency_score(times[there], collection.length_factor(np.array(len(own))))
                out += [(item, doc_id, int(questions.asked[row_of[item], here].astype(np.int64) @ gain)) for item in items]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], names=["item_id", "doc_id", "score"])

    wanted.groupBy("doc_id").agg(F.collect_set("item_id").alias("items")).write.parquet(path)
    pairs = docs.sparkSession.read.schema("doc_id long, items array<long>").parquet(path)
    found = docs.select(F.col("doc_id").cast("long"), "text").join(pairs, "doc_id").mapInArrow(run, "item_id long, doc_id long, score long")
    return found.where("score > 0").groupBy("item_id", "doc_id").agg(F.max("score").alias("score"))


def _first(scored: DataFrame, k: int, by: str) -> DataFrame:
    order = Window.partitionBy("item_id").orderBy(F.desc(by), "doc_id")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def best_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents with the highest score for each item: ``item_id, rank, doc_id, score``.

    ``docs`` has ``doc_id, text`` and ``items`` has ``item_id, text``. Terms are runs of ASCII letters and digits and of
    all other characters beyond ASCII; only A to Z are lower-cased. Rare terms weigh more, repeats in a document
    count ever less, and long documents need more of them. Equal scores are ranked by ascending ``doc_id``;
    documents that share no weighty term with an item are left out, so there may be fewer than ``k``.

    A null or empty text has no terms. A repeated document counts in the statistics each time and is
    ranked once, with its best score; a row without an id counts there only. Of items that share an
    id the least text is asked; items without id or text get no rows. Further columns are ignored.

    Items are searched in groups of about ``QUESTION_CHARS`` characters, each of which is sent to all tasks.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = new_run_dir(spark, "ranked-search")
    index = build_index(docs, f"{folder}/index")
    totals = index.select(F.sum(F.size("sizes")), F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, n: a + n))).first()
    asked = items.where("item_id is not null and text is not null").groupBy(F.col("item_id").cast("long")).agg(F.min("text").alias("text"))
    chars = asked.agg(F.sum(F.length("text"))).first()[0]
    empty = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    if not totals[0] or not chars:
        return empty
    collection, groups = Collection(*totals), -(-chars // QUESTION_CHARS)
    written = []
    for group in range(groups):
        rows = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group).collect()
        if not rows:
            continue
        questions = read_questions(rows)
        weights = collection.weights(holders_of(index, questions.terms))
        known = (questions, weights, collection)
        # A first look at the highest bounds gives for each item a score that the k-th best reaches.
        highest = _first(_bounded(index, *known, np.ones(len(questions.ids)), k), k, "bound")
        reached = _first(_scored(docs, highest, f"{folder}/highest-{group}", *known), k, "score").where(F.col("rank") == k).toArrow()
        least = np.ones(len(questions.ids))
        row_of = {item: row for row, item in enumerate(questions.ids.tolist())}
        for item, score in zip(reached.column("item_id").to_pylist(), reached.column("score").to_pylist()):
            least[row_of[item]] = score
        best = _first(_scored(docs, _bounded(index, *known, least, None), f"{folder}/possible-{group}", *known), k, "score")
        written.append(f"{folder}/found-{group}")
        best.select("item_id", "rank", "doc_id", "score").write.parquet(written[-1])
    return spark.read.schema(empty.schema).parquet(*written)


def benchmark_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 stored documents that rank highest for each benchmark item."""
    return best_documents(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
