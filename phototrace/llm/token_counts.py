"""Token counts of documents under a word-end byte-pair vocabulary.

Words that were not met before are held together as ragged arrays: one flat array of
symbols and the sequence each belongs to. In every round each sequence merges all places
of its lowest-ranked pair at once, and the arrays are compacted. The symbols that survive
are the tokens. A word of thousands of bytes would need thousands of rounds, so it merges alone.
"""

from __future__ import annotations

import functools
import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from phototrace.llm.arrow_text import pieces
from phototrace.llm.bpe import NO_MERGE, PairRanks, byte_characters, merge_long, tokenizer_text
from phototrace.session import ship_package

CACHED_CHUNKS = 500_000
LONG_WORD = 2000


def normalized(text: str) -> str:
    """Composed and in lower case, letter by letter (no special form of a final sigma)."""
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


class WordCounter:
    """Counts tokens by one vocabulary, given as its JSON text."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        vocab, end = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.split_special = regex.compile("|".join(map(regex.escape, special)) or r"(?!)")
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.inner, self.last = np.zeros(256, np.int64), np.zeros(256, np.int64)
        for char, byte in byte_characters().items():
            self.inner[byte], self.last[byte] = vocab[char], vocab[char + end]
        merges = [pair if isinstance(pair, list) else pair.split(" ") for pair in spec["model"]["merges"]]
        pairs = [vocab[a] << 20 | vocab[b] for a, b in merges]
        self.ranks, self.rank_of = PairRanks(np.array(pairs)), {pair: rank for rank, pair in enumerate(pairs)}
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        self.cache: dict[str, int] = {}

    def count_sequences(self, words: list[bytes]) -> np.ndarray:
        """Number of tokens of each word; the words must not be empty."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"".join(words), np.uint8)
        symbols, owner = self.inner[data], np.repeat(np.arange(len(words)), sizes)
        ends = np.cumsum(sizes) - 1
        symbols[ends] = self.last[data[ends]]
        counts = np.zeros(len(words), np.int64)
        long = np.flatnonzero(sizes > LONG_WORD)
        for i in long:
            counts[i] = len(merge_long(symbols[ends[i] + 1 - sizes[i] : ends[i] + 1].tolist(), self.rank_of, self.merged))
        if len(long):
            short = (sizes <= LONG_WORD)[owner]
            symbols, owner = symbols[short], owner[short]
        while len(symbols):
            ranks = np.append(np.where(owner[:-1] == owner[1:], self.ranks(symbols[:-1], symbols[1:]), NO_MERGE), NO_MERGE)
            firsts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            lengths = np.diff(np.append(firsts, len(symbols)))
            least = np.minimum.reduceat(ranks, firsts)
            done = least == NO_MERGE
            counts[owner[firsts[done]]] = lengths[done]
            chosen = np.flatnonzero((ranks == np.repeat(least, lengths)) & (ranks != NO_MERGE))
            # Where chosen pairs overlap, as in a run of one letter, every second one merges.
            heads = np.flatnonzero(np.append(True, np.diff(chosen) != 1)) if len(chosen) else chosen
            place = np.arange(len(chosen)) - np.repeat(heads, np.diff(np.append(heads, len(chosen))))
            chosen = chosen[place % 2 == 0]
            symbols[chosen] = self.merged[ranks[chosen]]
            keep = np.repeat(~done, lengths)
            keep[chosen + 1] = False
            symbols, owner = symbols[keep], owner[keep]
        return counts

    def count(self, texts: list[str]) -> list[int]:
        """Number of tokens of each text; a special string inside a text is one token."""
        found: list[list[str]] = []
        specials: list[int] = []
        for text in texts:
            parts = self.split_special.split(text)
            # No word holds a blank or a line break, so what stands between them counts alone.
            found.append([c for part in parts for c in normalized(part).replace("\n", " ").split(" ")])
            specials.append(len(parts) - 1)
        new = list({c for chunks in found for c in chunks}.difference(self.cache))
        split = [self.words.findall(c) for c in new]
        words = list({w for inner in split for w in inner})
        sizes = dict(zip(words, self.count_sequences([w.encode() for w in words]).tolist()))
        self.cache.update((c, sum(map(sizes.__getitem__, inner))) for c, inner in zip(new, split))
        counts = [n + sum(map(self.cache.__getitem__, chunks)) for n, chunks in zip(specials, found)]
        if len(self.cache) > CACHED_CHUNKS:
            self.cache.clear()
        return counts


@functools.cache
def counter_of(definition: str) -> WordCounter:
    """One counter for all tasks of a worker process, so that known words stay known."""
    return WordCounter(definition)


def count_tokens(docs: DataFrame, tokenizer: str, text: str = "text", n_tokens: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of each text; null counts as empty and has none.

    ``tokenizer`` is the JSON text of the vocabulary, of fixed size. Other columns pass
    unchanged, but one named like the new one is replaced. Repeated rows are counted each.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(tokenizer)
    kept = docs.drop(n_tokens)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = counter_of(shared.value)
        for piece in pieces(batches, text):
            counts = counter.count([t or "" for t in piece.column(text).to_pylist()])
            yield pa.RecordBatch.from_arrays([*piece.columns, pa.array(counts, pa.int64())], names=[*piece.schema.names, n_tokens])

    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, T.StructField(n_tokens, T.LongType(), False)]))


def token_report(docs: DataFrame, tokenizer: str, limit: int = 2048) -> DataFrame:
    """One row per document: bytes, tokens, and whether it has more than ``limit`` tokens."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    counted = count_tokens(docs.select("doc_id", "text", size), tokenizer)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def document_token_counts(spark: SparkSession, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Count the tokens of every document by the lower-case vocabulary with word ends."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return token_report(docs, tokenizer_text(os.path.join(folder, "word_bpe_49k.json")))
