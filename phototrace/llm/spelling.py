"""Spelling variants: words one edit apart, found by scanning sorted lists of words.

Two words that differ by one inserted, deleted or replaced letter agree on two thirds of their
letters: all but the first, the middle or the last third. Words that agree on two of the thirds meet
in one list, so a list differs in few letters only. Each list is sorted, and the lengths of the
prefixes that neighbours share mark ranges of words with a common beginning. A row of the edit
matrix, of which one edit leaves a band of three cells, is worked out once for such a range, and
a range is passed over as soon as its row shows more than one edit.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phototrace.llm.arrow_text import pieces
from phototrace.session import new_run_dir, ship_package

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
LEAST_LETTERS = 6
BATCH_WORDS = 20_000
BATCH_BYTES = 1 << 24
NEAR = "word string, near long, best struct<less: long, word: string>"


def word_counts(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = 5) -> DataFrame:
    """``word, n``: the runs of Latin letters in all texts, with only A to Z lower-cased."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text", 1 << 24):
            found: Counter[str] = Counter()
            for text in piece.column("text").to_pylist():
                if text:
                    found.update(LETTERS.findall(text.encode().lower().decode()))
            kept = [(w, n) for w, n in found.items() if len(w) >= least_letters]
            if kept:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*kept)], names=["word", "n"])

    ship_package(docs.sparkSession)
    counts = docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counts.where(F.col("n") >= least_count)


def one_edit_apart(group: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All ordered pairs of rows of one group that differ by exactly one edit.

    Rows hold code points, filled up with zeros, and are sorted by group and letters. In a group no
    two rows are equal, and lengths differ by one at most.
    """
    rows, width = letters.shape
    letters = np.hstack([letters, np.zeros((rows, 2), letters.dtype)])
    length = (letters > 0).sum(axis=1)
    same = np.cumprod(letters[1:] == letters[:-1], axis=1).sum(axis=1)
    shared = np.append(-1, np.where(group[1:] == group[:-1], np.minimum(same, np.minimum(length[1:], length[:-1])), -1))

    # A range of words with ``depth`` common letters, and the row of the edit matrix of ``word`` with these.
    bounds = np.append(np.flatnonzero(shared < 0), rows)
    word = np.arange(rows)
    at = np.searchsorted(bounds, word, side="right") - 1
    first, last = bounds[at], bounds[at + 1]
    band = np.tile(np.array([2, 0, 1], np.int8), (rows, 1))
    found = []
    for depth in range(width + 1):
        ends = length[first] == depth  # the word that ends here stands first in its range
        place = length[word] - depth + 1
        ends &= (place >= 0) & (place <= 2)
        ends[ends] = (band[ends, place[ends]] == 1) & (word[ends] != first[ends])
        found.append((word[ends], first[ends]))

        bounds = np.flatnonzero(shared <= depth)
        starts = bounds[length[bounds] > depth]
        stops = np.append(bounds, rows)[np.searchsorted(bounds, starts) + 1]
        low, high = np.searchsorted(starts, first), np.searchsorted(starts, last)
        parent = np.repeat(np.arange(len(word)), high - low)
        child = np.arange(len(parent)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + low[parent]
        word, first, last, band = word[parent], starts[child], stops[child], band[parent]
        letter = letters[first, depth]
        before = band[:, 0] + (letters[word, max(depth - 1, 0)] != letter)
        here = band[:, 1] + (letters[word, depth] != letter)
        after = band[:, 2] + (letters[word, depth + 1] != letter)
        before = np.minimum(before, band[:, 1] + 1)
        here = np.minimum(np.minimum(here, band[:, 2] + 1), before + 1)
        band = np.stack([before, here, np.minimum(after, here + 1)], axis=1)
        alive = band.min(axis=1) <= 1
        word, first, last, band = word[alive], first[alive], last[alive], band[alive]
        if not len(word):
            break
    return np.concatenate([w for w, _ in found]), np.concatenate([o for _, o in found])


def _lists(counts: DataFrame) -> DataFrame:
    """Each word in the six lists where its near words may stand: ``key, free, own, word, n``.

    ``own`` are the letters in which the words of a list may differ: ``free`` of them, or one more. A list
    is for pairs whose shorter word has a given length, so a word is in lists of its length and of one less.
    """
    third = F.floor(F.col("least") / 3).cast("int")
    middle = (F.col("least") - 2 * third).cast("int")
    more = F.length("word") - F.col("least")

    def part(kind: int, skip: Column, free: Column) -> Column:
        before, own = F.substring("word", F.lit(1), skip), F.substring("word", skip + 1, free + more)
        key = F.concat_ws("/", F.lit(kind), F.col("least"), before, F.substring("word", skip + free + more + 1, F.length("word")))
        return F.struct(key.alias("key"), free.alias("free"), own.alias("own"))

    lists = F.array(part(0, third + middle, third), part(1, third, middle), part(2, F.lit(0), third))
    sized = counts.select("word", "n", F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("least"))
    return sized.select("word", "n", F.explode(lists).alias("list")).select("list.*", "word", "n")


def _near_in_lists(table: pa.Table) -> pa.RecordBatch:
    """Per word of some whole lists the number of its near words there, and the most frequent one."""
    key = table.column("key").combine_chunks().dictionary_encode()
    group = key.indices.to_numpy()
    own = np.array(table.column("own").to_pylist())
    letters = own.view(np.uint32).reshape(len(own), -1)
    free, last = table.column("free").to_numpy(), np.array([k[0] == "0" for k in key.dictionary.to_pylist()])[group]
    word, other = one_edit_apart(group, letters)
    # A pair meets in more than one list if its edit lies at the border of two thirds, or if both words
    # are longer than the list's least length. It counts in the first list only.
    length = (letters > 0).sum(axis=1)
    beginning = (letters[word] == letters[other]) | (np.arange(letters.shape[1]) >= free[word][:, None])
    counts = (np.minimum(length[word], length[other]) == free[word]) & (last[word] | ~beginning.all(axis=1))
    word, other = word[counts], other[counts]
    words, n = np.array(table.column("word").to_pylist()), table.column("n").to_numpy()
    order = np.lexsort((words[other], -n[other], word))
    word, other = word[order], other[order]
    heads = np.flatnonzero(np.append(True, word[1:] != word[:-1])[: len(word)])
    best = pa.StructArray.from_arrays([pa.array(-n[other[heads]]), pa.array(words[other[heads]].tolist(), pa.string())], names=["less", "word"])
    near = np.diff(np.append(heads, len(word)))
    return pa.RecordBatch.from_arrays([pa.array(words[word[heads]].tolist(), pa.string()), pa.array(near), best], names=["word", "near", "best"])


def _by_length(table: pa.Table) -> Iterator[pa.RecordBatch]:
    """The near words of whole lists, those of like length together, so that few letters are filled up."""
    sizes = np.maximum(4, np.ceil(np.log2(table.column("free").to_numpy() + 1)))
    for size in np.unique(sizes):
        yield _near_in_lists(table.filter(pa.array(sizes == size)))


def near_words(counts: DataFrame) -> DataFrame:
    """``word, n_near, best``: words with near words, their number, and the most frequent one (``less`` is -n)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= BATCH_WORDS or sum(b.nbytes for b in held) >= BATCH_BYTES:
                table = pa.Table.from_batches(held)
                keys = table.column("key")
                end = table.num_rows
                while end and keys[end - 1] == keys[-1]:
                    end -= 1
                if end:  # the last list may go on in the next batch
                    yield from _by_length(table.slice(0, end))
                held = table.slice(end).to_batches()
        if held:
            yield from _by_length(pa.Table.from_batches(held))

    ship_package(counts.sparkSession)
    found = _lists(counts).repartition("key").sortWithinPartitions("key", "own").mapInArrow(run, NEAR)
    return found.groupBy("word").agg(F.sum("near").alias("n_near"), F.min("best").alias("best"))


def spelling_variants(counts: DataFrame, ratio: int = 5) -> DataFrame:
    """Group the words of ``word, n`` by spelling: ``word, form, root, n, n_near, form_n``.

    Two words are near if one inserted, deleted or replaced letter turns one into the other; ``n_near``
    counts a word's near words. Its ``form`` is the most frequent of them (ties: the first in code-point
    order) if that is at least ``ratio`` times as frequent as the word, else null. ``root`` is the last
    word reached by going from form to form, or the word itself.

    Words have at least 6 letters and come once each; null words and counts take no part, nor do shorter words.
    Further columns are ignored.
    """
    spark = counts.sparkSession
    folder = new_run_dir(spark, "spelling")
    usable = counts.where(F.col("n").isNotNull() & (F.length("word") >= LEAST_LETTERS)).select("word", F.col("n").cast("long"))
    usable.write.parquet(f"{folder}/words")
    words = spark.read.schema("word string, n long").parquet(f"{folder}/words")
    form_n = -F.col("best.less")
    taken = form_n >= ratio * F.col("n")
    named = words.join(near_words(words), "word", "left").select(
        "word", F.when(taken, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(taken, form_n).alias("form_n")
    )
    named.write.parquet(f"{folder}/forms")
    named = spark.read.schema("word string, form string, n long, n_near long, form_n long").parquet(f"{folder}/forms")

    # Each step multiplies n, so no path from form to form is long; a round doubles the steps taken.
    paths = named.where("form is not null").select("word", F.col("form").alias("root"))
    most = words.agg(F.max("n")).first()[0] or 1
    for turn in range(math.ceil(math.log2(max(2, math.log(most, ratio))))):
        onward = paths.select(F.col("word").alias("root"), F.col("root").alias("next"))
        paths.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")).write.parquet(f"{folder}/roots-{turn}")
        paths = spark.read.schema("word string, root string").parquet(f"{folder}/roots-{turn}")
    return named.join(paths, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
