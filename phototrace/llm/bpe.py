"""Byte-pair encoding of documents and decoding of token ids.

A text is cut at the tokenizer's special strings, then into short words by its split
pattern. A word's parts stand in one contiguous array beside the merge rank of each part
with its right neighbour. The least rank is looked up again and again; the boundary it
belongs to is deleted and the two ranks beside it are refreshed, until no neighbours merge.
Words not met before take these steps together, as the rows of a matrix.
"""

from __future__ import annotations

import functools
import heapq
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from phototrace.llm.arrow_text import array_of_lists, mixed, pieces
from phototrace.session import ship_package

# Split pattern of byte-level tokenizers that keep a leading blank with its word.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
NO_MERGE = 1 << 30
SHORT = 64
ROW_CELLS = 1 << 18
CACHED_CHUNKS = 300_000
CUT = "\ue000"


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class PairRanks:
    """Looks up merge ranks of many symbol pairs at once, in hash tables without chains.

    A pair that finds its slot taken goes on to the next, smaller-filled table.
    """

    BITS = 18

    def __init__(self, pairs: np.ndarray):
        self.tables = []
        ranks = np.arange(len(pairs))
        while len(pairs):
            slots = self._slots(pairs, len(self.tables))
            taken, first = np.unique(slots, return_index=True)
            keys, values = np.full(1 << self.BITS, -1), np.full(1 << self.BITS, NO_MERGE)
            keys[taken], values[taken] = pairs[first], ranks[first]
            self.tables.append((keys, values))
            rest = np.ones(len(pairs), bool)
            rest[first] = False
            pairs, ranks = pairs[rest], ranks[rest]

    def _slots(self, pairs: np.ndarray, table: int) -> np.ndarray:
        return (mixed(pairs.astype(np.uint64) + np.uint64(table << 40)) >> np.uint64(64 - self.BITS)).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 20 | right
        found = np.full(pairs.shape, NO_MERGE)
        for i, (keys, values) in enumerate(self.tables):
            slots = self._slots(pairs, i)
            found = np.where(keys[slots] == pairs, values[slots], found)
        return found


def merge_long(parts: list[int], ranks: dict[int, int], merged: np.ndarray) -> list[int]:
    """The same merges for one long word, in time that hardly grows faster than the word.

    A queue gives the pairs by rank, then place; parts are linked to their neighbours.
    ``ranks`` is keyed by the left id shifted by 20 bits, plus the right id.
    """
    end = len(parts)
    before, after = list(range(-1, end - 1)), list(range(1, end + 1))
    queue = [(ranks[pair], i) for i in range(end - 1) if (pair := parts[i] << 20 | parts[i + 1]) in ranks]
    heapq.heapify(queue)
    while queue:
        rank, at = heapq.heappop(queue)
        right = after[at]
        # A pair is out of date if one of its parts has merged since.
        if parts[at] < 0 or right == end or ranks.get(parts[at] << 20 | parts[right]) != rank:
            continue
        parts[at], parts[right] = int(merged[rank]), -1
        after[at] = after[right]
        if after[at] < end:
            before[after[at]] = at
        for left in (before[at], at):
            if left >= 0 and after[left] < end and (pair := parts[left] << 20 | parts[after[left]]) in ranks:
                heapq.heappush(queue, (ranks[pair], left))
    return [part for part in parts if part >= 0]


class BytePairCodec:
    """Encoder and decoder of one byte-level vocabulary, given as its JSON text."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        vocab, to_byte = spec["model"]["vocab"], byte_characters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.split_special = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self.words = regex.compile(WORDS)
        self.byte_ids = np.zeros(256, np.int32)
        for char, byte in to_byte.items():
            self.byte_ids[byte] = vocab[char]
        merges = [pair if isinstance(pair, list) else pair.split(" ") for pair in spec["model"]["merges"]]
        pairs = [vocab[a] << 20 | vocab[b] for a, b in merges]
        self.ranks, self.rank_of = PairRanks(np.array(pairs)), {pair: rank for rank, pair in enumerate(pairs)}
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int32)
        self.token_bytes = {i: bytes(to_byte[c] for c in token) for token, i in vocab.items()}
        self.token_bytes |= {i: text.encode() for text, i in self.special.items()}
        self.cache: dict[str, bytes] = {}
        self.separate: set[str] = set()  # chunks that begin with one blank and a visible character

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word, as 32-bit integers end to end; no word may be empty.

        Words of like length share a matrix, one row for each word's contiguous arrays.
        """
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        found: list[bytes] = [b""] * len(words)
        order = np.argsort(sizes, kind="stable")
        at = 0
        while at < len(order):
            width = int(sizes[order[at]])
            if width > SHORT:
                parts = self.byte_ids[np.frombuffer(words[order[at]], np.uint8)].tolist()
                found[order[at]] = np.array(merge_long(parts, self.rank_of, self.merged), np.int32).tobytes()
                at += 1
                continue
            end = int(np.searchsorted(sizes[order], width + 3, side="right"))
            end = min(end, at + max(1, ROW_CELLS // (width + 4)))
            self._merge_rows(words, sizes, order[at:end], found)
            at = end
        return found

    def _merge_rows(self, words: list[bytes], sizes: np.ndarray, rows: np.ndarray, found: list[bytes]) -> None:
        width = int(sizes[rows].max())
        parts = self.byte_ids[np.frombuffer(b"".join(words[i].ljust(width, b"\0") for i in rows), np.uint8)].reshape(len(rows), width)
        size = sizes[rows]
        column = np.arange(width)
        ranks = np.full((len(rows), width), NO_MERGE)
        ranks[:, :-1] = np.where(column[1:] < size[:, None], self.ranks(parts[:, :-1], parts[:, 1:]), NO_MERGE)
        while len(rows):
            line, at = np.arange(len(rows)), ranks.argmin(axis=1)
            least = ranks[line, at]
            ended = least == NO_MERGE
            if ended.any():
                for i, row, n in zip(rows[ended].tolist(), parts[ended], size[ended].tolist()):
                    found[i] = row[:n].tobytes()
                go = ~ended
                rows, parts, ranks, size, at, least = rows[go], parts[go], ranks[go], size[go], at[go], least[go]
                line = line[: len(rows)]
                if not len(rows):
                    return
            # Delete the boundary after the chosen part: what lies beyond moves up by one.
            beyond = column[:-1] > at[:, None]
            parts[line, at] = self.merged[least]
            np.copyto(parts[:, :-1], parts[:, 1:].copy(), where=beyond)
            np.copyto(ranks[:, :-1], ranks[:, 1:].copy(), where=beyond | (column[:-1] == at[:, None]))
            size = size - 1
            after, before = np.minimum(at + 1, width - 1), np.maximum(at - 1, 0)
            ranks[line, at] = np.where(at + 1 < size, self.ranks(parts[line, at], parts[line, after]), NO_MERGE)
            ranks[line, before] = np.where(at > 0, self.ranks(parts[line, before], parts[line, at]), ranks[line, before])

    def _chunks(self, text: str) -> list[str]:
        """The text cut before each blank that a visible character follows.

        No word of the split pattern reaches over such a cut, so chunks encode alone.
        """
        if CUT in text:
            return [text]
        chunks = text.replace(" ", CUT + " ").split(CUT)
        new = set(chunks[1:]).difference(self.separate)
        if any(c[1:2].isspace() or len(c) < 2 for c in new):
            joined = chunks[:1]
            for chunk in chunks[1:]:
                if len(chunk) < 2 or chunk[1].isspace():
                    joined[-1] += chunk
                else:
                    joined.append(chunk)
            return joined
        self.separate |= new
        return chunks

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text."""
        cut: list[list[str]] = []
        for text in texts:
            chunks: list[str] = []
            at = 0
            for special in self.split_special.finditer(text):
                chunks += [*self._chunks(text[at : special.start()]), special[0]]
                at = special.end()
            cut.append(chunks + self._chunks(text[at:]))
        new = list({c for chunks in cut for c in chunks}.difference(self.cache))
        split = [[] if c in self.special else self.words.findall(c) for c in new]
        words = list({w for found in split for w in found})
        ids = dict(zip(words, self.encode_words([w.encode() for w in words])))
        self.cache.update((c, b"".join(map(ids.__getitem__, found))) for c, found in zip(new, split))
        self.cache.update((c, np.int32(i).tobytes()) for c, i in self.special.items())
        encoded = [np.frombuffer(b"".join(map(self.cache.__getitem__, chunks)), np.int32) for chunks in cut]
        if len(self.cache) > CACHED_CHUNKS:
            self.cache.clear()
            self.separate.clear()
        return encoded

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids; bytes that are not UTF-8 become replacement characters."""
        return b"".join(map(self.token_bytes.__getitem__, ids.tolist())).decode("utf-8", errors="replace")


@functools.cache
def codec_of(definition: str) -> BytePairCodec:
    """One codec for all tasks of a worker process, so that known words stay known."""
    return BytePairCodec(definition)


def tokenizer_text(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def encode_and_decode(docs: DataFrame, tokenizer: str, text: str = "text", ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add the token ids of each text and the text that these ids decode to.

    ``tokenizer`` is the JSON text of a byte-level vocabulary; it has a fixed size and
    travels with the tasks. Null counts as an empty text: no ids, decoded to "". Other columns
    pass unchanged, but those named like the two new ones are replaced. Repeated rows are
    encoded each; texts and single words may have any length.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(tokenizer)
    kept = docs.drop(ids, decoded)
    schema = T.StructType([*kept.schema.fields, T.StructField(ids, T.ArrayType(T.IntegerType(), False), False), T.StructField(decoded, T.StringType(), False)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(shared.value)
        for piece in pieces(batches, text):
            found = codec.encode([t or "" for t in piece.column(text).to_pylist()])
            bounds = np.cumsum([0, *map(len, found)])
            columns = [*piece.columns, array_of_lists(np.concatenate(found), bounds, pa.int32()), pa.array(map(codec.decode, found), pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=[*piece.schema.names, ids, decoded])

    return kept.mapInArrow(run, schema)


def encoding_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """One row per document: its number of tokens and digests of its ids and decoded text."""
    found = encode_and_decode(docs.select("doc_id", "text"), tokenizer)
    return found.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_encodings(spark: SparkSession, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document with the byte-level vocabulary of 50,000 merges."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return encoding_digests(docs, tokenizer_text(os.path.join(folder, "byte_bpe_50k.json")))
