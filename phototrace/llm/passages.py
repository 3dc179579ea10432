"""Removal of passages that an earlier document holds already.

A passage is a window of consecutive words. Every window is known by its anchor, the
ten-word sequence in it with the least hash, so equal windows have equal anchors wherever
they stand. Neighbouring windows with one anchor form a run. Only runs whose anchor more
than one document has can hold repeated windows; they are dealt by anchor to shards of
bounded size. Each shard indexes its runs in an FM-index and streams them through it, which
finds for every window the first document that has it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from phototrace.llm.arrow_text import pieces, run_hashes, span_hashes, utf8, word_bounds, word_hashes
from phototrace.llm.fm_index import WordIndex
from phototrace.session import new_run_dir, ship_package

ANCHOR_WORDS = 10
SHARD_WORDS = 400_000
REPORT = "anchor long, content long, at int, to int, first_doc long, window long"


def window_anchors(words: np.ndarray, window: int) -> np.ndarray:
    """The least hash of ``ANCHOR_WORDS`` words in each window, by the window's first word."""
    least, span, wanted = run_hashes(words, ANCHOR_WORDS), 1, window - ANCHOR_WORDS + 1
    while span < wanted:
        step = min(span, wanted - span)
        least, span = np.minimum(least[:-step], least[step:]), span + step
    return least


def runs_of(words: np.ndarray, first: np.ndarray, window: int) -> dict[str, np.ndarray]:
    """Runs of windows with one anchor: the text of each, its place in it, and its hashes."""
    if len(words) < window:
        return {k: np.zeros(0, np.int64) for k in ("text", "anchor", "content", "at", "windows")}
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    anchors = window_anchors(words, window)
    starts = np.flatnonzero(text[: len(anchors)] == text[window - 1 :])
    own, anchor = text[starts], anchors[starts]
    heads = np.flatnonzero(np.append(True, (own[1:] != own[:-1]) | (anchor[1:] != anchor[:-1]))) if len(starts) else starts
    windows = np.diff(np.append(heads, len(starts)))
    begins = starts[heads]
    return {
        "text": own[heads],
        "anchor": anchor[heads].view(np.int64),
        "content": span_hashes(words, begins, begins + windows + window - 1).view(np.int64),
        "at": begins - first[own[heads]],
        "windows": windows,
    }


def _runs(docs: DataFrame, window: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            found = runs_of(*word_hashes(piece.column("text")), window)
            text = pa.array(found.pop("text"))
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id").take(text), piece.column("row_key").take(text), *(pa.array(found[k]) for k in ("anchor", "content")), *(pa.array(found[k], pa.int32()) for k in ("at", "windows"))],
                names=["doc_id", "row_key", "anchor", "content", "at", "windows"],
            )

    return docs.select("doc_id", "row_key", "text").mapInArrow(run, "doc_id long, row_key long, anchor long, content long, at int, windows int")


def _with_words(holders: DataFrame, window: int) -> DataFrame:
    """The word hashes of the runs in ``runs``, taken from the document that holds them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            words, first = word_hashes(piece.column("text"))
            runs = piece.column("runs")
            flat, text = runs.flatten(), pc.list_parent_indices(runs).to_numpy()
            begins = first[text] + flat.field("at").to_numpy()
            ends = begins + flat.field("windows").to_numpy() + window - 1
            # Long texts have many runs; they go out in portions.
            for at in range(0, len(begins), 20_000):
                part = slice(at, at + 20_000)
                cut = pa.array([words[a:b].tobytes() for a, b in zip(begins[part], ends[part])], pa.binary())
                few = flat.slice(at, 20_000)
                yield pa.RecordBatch.from_arrays(
                    [*(few.field(k) for k in ("shard", "salted", "anchor", "content", "docs")), piece.column("doc_id").take(pa.array(text[part])), cut],
                    names=["shard", "salted", "anchor", "content", "docs", "first_doc", "words"],
                )

    return holders.mapInArrow(run, "shard long, salted boolean, anchor long, content long, docs long, first_doc long, words binary")


def first_holders(table: pa.Table, window: int) -> pa.Table:
    """For each run of a shard, which document first has each of its windows.

    Rows give stretches of windows with one answer. A run that only one document has, and has
    first, needs no row. Where the runs of an anchor are spread over several shards, a window
    that the run's own document has first here gets a row of its own with a hash of its words,
    since another shard may know an earlier document.
    """
    words = np.frombuffer(b"".join(table.column("words").to_pylist()), np.uint64)
    sizes = pc.binary_length(table.column("words")).to_numpy() // 8
    bounds = np.append(0, np.cumsum(sizes))
    index = WordIndex(words, bounds, window)
    own_first = table.column("first_doc").to_numpy()
    doc_at = np.insert(np.repeat(own_first, sizes), bounds[1:], np.iinfo(np.int64).max)[index.order]
    edges = np.flatnonzero(np.append(True, index.block[1:] != index.block[:-1]))
    least = np.minimum.reduceat(doc_at, edges)
    found = index.matches()
    windows = np.flatnonzero(found >= 0)
    first = least[np.searchsorted(edges, found[windows])]
    run = np.repeat(np.arange(len(sizes)), sizes)[windows]
    is_open = table.column("salted").to_numpy()[run] & (first == own_first[run])
    needed = is_open | (first < own_first[run]) | (table.column("docs").to_numpy()[run] > 1)
    windows, first, run, is_open = windows[needed], first[needed], run[needed], is_open[needed]
    new = np.append(True, (run[1:] != run[:-1]) | (first[1:] != first[:-1]) | (windows[1:] != windows[:-1] + 1) | is_open[1:] | is_open[:-1])
    heads = np.flatnonzero(new[: len(windows)])
    last = np.append(heads[1:], len(windows))[: len(heads)] - 1
    run, at, is_open = run[heads], windows[heads], is_open[heads]
    return pa.table(
        {
            "anchor": table.column("anchor").take(pa.array(run)),
            "content": table.column("content").take(pa.array(run)),
            "at": pa.array(at - bounds[run], pa.int32()),
            "to": pa.array(windows[last] + window - bounds[run], pa.int32()),
            "first_doc": pa.array(first[heads]),
            "window": pa.array(span_hashes(words, at, at + window).view(np.int64), mask=~is_open),
        }
    )


def _cut_words(docs: DataFrame) -> DataFrame:
    """Take the words in ``cuts`` out of each text, with the blanks that follow them."""
    kept = [f for f in docs.schema.fields if f.name not in ("cuts", "row_key")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            texts, cuts = piece.column("text"), piece.column("cuts")
            data, bounds = utf8(texts)
            starts, _, first = word_bounds(data, bounds)
            flat, text = cuts.flatten(), pc.list_parent_indices(cuts).to_numpy()
            change = np.zeros(len(starts) + 1, np.int64)
            np.add.at(change, first[text] + flat.field("at").to_numpy(), 1)
            np.add.at(change, first[text] + flat.field("to").to_numpy(), -1)
            gone = np.cumsum(change)[:-1] > 0
            n_gone = np.append(0, np.cumsum(gone))[first]
            # A word's bytes reach to the next word or to the end of its text.
            until = np.append(starts[1:], len(data))[: len(starts)]
            until = np.minimum(until, np.repeat(bounds[1:], np.diff(first)))
            edge = np.zeros(len(data) + 1, np.int8)
            np.add.at(edge, starts[gone], 1)
            np.add.at(edge, until[gone], -1)
            keep = np.cumsum(edge[:-1], dtype=np.int8) == 0
            left = np.append(0, np.cumsum(keep))[bounds]
            shorter = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(left), pa.py_buffer(data[keep])).cast(pa.string())
            new = {"text": pc.if_else(pc.is_valid(texts), shorter, texts), "n_words": pa.array(np.diff(first)), "n_removed": pa.array(np.diff(n_gone))}
            names = [f.name for f in kept] + ["n_words", "n_removed"]
            yield pa.RecordBatch.from_arrays([new.get(n, piece.column(n) if n not in new else None) for n in names], names=names)

    return docs.mapInArrow(run, T.StructType([*kept, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())]))


def remove_repeated_passages(docs: DataFrame, window: int = 50, shard_words: int = SHARD_WORDS) -> DataFrame:
    """Remove every word in a window of ``window`` words that a document with a smaller id has too.

    Windows are judged on the texts as given. ``text`` keeps what is left, with its blanks and line
    breaks; ``n_words`` and ``n_removed`` are added and replace columns of these names. Words are
    runs of characters other than U+0020 and U+0009 to U+000D.

    A null text stays null and has no words. A row without a ``doc_id`` comes before no other
    and loses nothing. Rows that repeat an id are compared with other ids only. Texts may have any
    length; an empty table gives no rows; further columns pass unchanged.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = new_run_dir(spark, "passages")
    # Further columns are kept apart, so that they may have any names.
    further = [c for c in docs.columns if c not in ("doc_id", "text", "n_words", "n_removed")]
    packed = [F.struct(*[F.col(f"`{c}`") for c in further]).alias("further")] if further else []
    keyed = docs.select("doc_id", "text", *packed, F.xxhash64("doc_id", "text").alias("row_key"))

    runs_schema = "doc_id long, row_key long, anchor long, content long, at int, windows int"
    _runs(keyed.where("doc_id is not null"), window).write.parquet(f"{folder}/runs")
    runs = spark.read.schema(runs_schema).parquet(f"{folder}/runs")
    repeated = runs.groupBy("anchor").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select("anchor")
    runs.join(repeated, "anchor", "left_semi").write.parquet(f"{folder}/shared")
    shared = spark.read.schema(runs_schema).parquet(f"{folder}/shared")

    # Equal runs are indexed once, with the first document that holds them.
    held = shared.groupBy("anchor", "content").agg(
        F.min(F.struct("doc_id", "row_key", "at", "windows")).alias("holder"), F.count(F.lit(1)).alias("docs")
    )
    size = (F.col("holder.windows") + (window - 1)).cast("long")
    crowds = held.groupBy("anchor").agg(F.sum(size).alias("words"))
    total = crowds.agg(F.sum("words")).first()[0] or 0
    shards = -(-total // shard_words) or 1
    crowded = crowds.where(F.col("words") > shard_words).select("anchor", F.ceil(F.col("words") / shard_words).alias("salts"))
    salt = F.coalesce(F.pmod("content", "salts"), F.lit(0))
    dealt = held.join(crowded, "anchor", "left").select(
        F.col("holder.row_key").alias("row_key"),
        F.struct(
            F.pmod(F.xxhash64("anchor", salt), F.lit(shards)).alias("shard"),
            F.col("salts").isNotNull().alias("salted"),
            "anchor", "content", "docs", F.col("holder.at").alias("at"), F.col("holder.windows").alias("windows"),
        ).alias("run"),
    )
    wanted = dealt.groupBy("row_key").agg(F.collect_list("run").alias("runs"))
    segments = _with_words(keyed.join(wanted, "row_key"), window)
    reports = segments.groupBy("shard").applyInArrow(lambda table: first_holders(table, window), REPORT)
    if crowded.limit(1).count():
        # Each shard names a window at most once for each document that has it first there.
        known = F.min("first_doc").over(Window.partitionBy("window"))
        reports = reports.where("window is null").unionByName(reports.where("window is not null").withColumn("first_doc", known))
    cuts = (
        shared.select("doc_id", "row_key", "anchor", "content", F.col("at").alias("from"))
        .join(reports, ["anchor", "content"])
        .where("first_doc < doc_id")
        .groupBy("row_key")
        .agg(F.collect_list(F.struct((F.col("from") + F.col("at")).alias("at"), (F.col("from") + F.col("to")).alias("to"))).alias("cuts"))
    )
    columns = [F.col("further")[c].alias(c) if c in further else F.col(c) for c in docs.columns if c not in ("n_words", "n_removed")]
    return _cut_words(keyed.join(cuts, "row_key", "left")).select(*columns, "n_words", "n_removed")


def passage_digests(docs: DataFrame, window: int = 50) -> DataFrame:
    """One row per document: its words, how many were removed, and a digest of the others."""
    left = remove_repeated_passages(docs.select("doc_id", "text"), window)
    plain = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(plain, 256).alias("kept_sha256"))


def document_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Remove from every stored document the passages of 50 words that an earlier one has."""
    return passage_digests(spark.read.parquet(f"{tables}/documents.parquet"))
