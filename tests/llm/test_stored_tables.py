"""Jobs over stored tables, compared column by column with plain computations on the same rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re

import pytest
from tokenizers import Tokenizer

from phototrace.llm.bpe import document_encodings
from phototrace.llm.mtree import embedding_top_products
from phototrace.llm.passages import document_passages
from phototrace.llm.token_counts import document_token_counts
from phototrace.llm.warc import page_archive


@pytest.fixture(scope="module")
def tables(spark, odd_docs, tmp_path_factory):
    """Made-up rows of documents, embeddings and pages, each id once."""
    folder = str(tmp_path_factory.mktemp("tables"))
    odd_docs.where("doc_id is not null").dropDuplicates(["doc_id"]).write.parquet(f"{folder}/documents.parquet")
    numbers = random.Random(8)
    vectors = [(i, [numbers.uniform(-1, 1) for _ in range(6)]) for i in range(120)]
    vectors += [(200, [0.0] * 6), (201, [math.nan] * 6), (202, None), (250, vectors[3][1])]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>").write.parquet(f"{folder}/embeddings.parquet")
    long, short = "<p>é</p>" * 130, "<p>é</p>"
    pages = [(1, long), (2, short), (3, long), (4, None), (5, long + "!"), (6, short), (7, long), (8, "")]
    spark.createDataFrame([(i, f"http://a.example/{i % 3}", html) for i, html in pages], "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    return folder


def texts(spark, tables: str) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_passages(spark, tables):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", text) for i, text in texts(spark, tables).items()}
    first: dict[tuple, int] = {}
    for i in sorted(words):
        for at in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][at : at + 50]), i)
    expected = set()
    for i, own in words.items():
        removed = {at + k for at in range(len(own) - 49) if first[tuple(own[at : at + 50])] < i for k in range(50)}
        expected.add((i, len(own), len(removed), sha256(" ".join(w for at, w in enumerate(own) if at not in removed))))
    assert any(removed for _, _, removed, _ in expected)
    assert {(r.doc_id, r.n_words, r.n_removed, r.kept_sha256) for r in document_passages(spark, tables).collect()} == expected


def test_encodings(spark, tables, tokenizers_dir):
    library = Tokenizer.from_file(os.path.join(tokenizers_dir, "byte_bpe_50k.json"))
    expected = set()
    for i, text in texts(spark, tables).items():
        ids = library.encode(text, add_special_tokens=False).ids
        expected.add((i, len(ids), sha256(",".join(map(str, ids))), sha256(library.decode(ids, skip_special_tokens=False))))
    found = document_encodings(spark, tables, tokenizers_dir).collect()
    assert {(r.doc_id, r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in found} == expected


def test_token_counts(spark, tables, tokenizers_dir):
    library = Tokenizer.from_file(os.path.join(tokenizers_dir, "word_bpe_49k.json"))
    counts = {i: (len(text.encode()), len(library.encode(text, add_special_tokens=False).ids)) for i, text in texts(spark, tables).items()}
    found = document_token_counts(spark, tables, tokenizers_dir).collect()
    assert {(r.doc_id, r.n_bytes, r.n_tokens, r.over_limit) for r in found} == {(i, size, n, n > 2048) for i, (size, n) in counts.items()}


def test_products(spark, tables):
    stored = spark.read.parquet(f"{tables}/embeddings.parquet").collect()
    whole = {r.vec_id: [math.floor(256 * x) for x in r.embedding] for r in stored if r.embedding and all(map(math.isfinite, r.embedding))}
    expected = set()
    for query in (i for i in whole if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[query], v)), i) for i, v in whole.items() if i != query)
        expected |= {(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:5], 1)}
    assert {(r.query_id, r.rank, r.vec_id, r.score) for r in embedding_top_products(spark, tables).collect()} == expected


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_archived_pages(spark, tables, zone):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{tables}/pages.parquet").collect()}
    expected = set()
    for i, payload in pages.items():
        holder = max(j for j, other in pages.items() if other == payload) if len(payload) >= 1000 else i
        expected.add((i, len(payload), hashlib.sha1(payload).hexdigest(), "response" if holder == i else "revisit", None if holder == i else holder, i))
    usual = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        found = page_archive(spark, tables).selectExpr("*", "unix_seconds(captured_at) as second").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", usual)
    assert {(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, r.second) for r in found} == expected
    assert len(found) == len(pages)
