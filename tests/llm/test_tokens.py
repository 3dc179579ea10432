"""Encoding, decoding and counting against the tokenizer library."""

from __future__ import annotations

import os
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from phototrace.llm.bpe import BytePairCodec, codec_of, encode_and_decode, encoding_digests, tokenizer_text
from phototrace.llm.token_counts import count_tokens, counter_of, token_report

PIECES = st.lists(st.sampled_from([" ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "　", "the", "ing", "aaaa", "É", "é", "Σς", "İ", "½", "中", "😀", "'ll", "'S", "12", "!", "<|endoftext|>", "", "_"]), max_size=14).map("".join)


def load(folder: str, name: str) -> tuple[str, Tokenizer]:
    path = os.path.join(folder, name)
    return tokenizer_text(path), Tokenizer.from_file(path)


@settings(max_examples=400, deadline=None)
@given(text=PIECES | st.text(max_size=20))
def test_ids_text_and_counts_equal_the_library(text):
    folder = os.environ["TOKENIZER_DIR"]
    definition, library = load(folder, "byte_bpe_50k.json")
    ids = library.encode(text, add_special_tokens=False).ids
    codec = codec_of(definition)
    assert codec.encode([text])[0].tolist() == ids
    assert codec.decode(np.array(ids, int)) == library.decode(ids, skip_special_tokens=False)
    definition, library = load(folder, "word_bpe_49k.json")
    assert counter_of(definition).count([text]) == [len(library.encode(text, add_special_tokens=False).ids)]


def test_runs_of_blanks_do_not_depend_on_earlier_texts(tokenizers_dir):
    definition, library = load(tokenizers_dir, "byte_bpe_50k.json")
    codec = BytePairCodec(definition)
    for text in (" \xa0 word", "x y", "x \xa0 \xa0 y"):
        assert codec.encode([text])[0].tolist() == library.encode(text, add_special_tokens=False).ids


def test_very_long_words_equal_the_library(tokenizers_dir):
    letters = random.Random(5)
    words = ["".join(letters.choices("etaoinshr", k=60_000)), "a" * 20_001, "ab" * 5000 + "é" * 3000, "".join(letters.choices("the", k=2001))]
    definition, library = load(tokenizers_dir, "byte_bpe_50k.json")
    assert [ids.tolist() for ids in codec_of(definition).encode(words)] == [library.encode(w, add_special_tokens=False).ids for w in words]
    definition, library = load(tokenizers_dir, "word_bpe_49k.json")
    assert counter_of(definition).count(words) == [len(library.encode(w, add_special_tokens=False).ids) for w in words]


def test_any_ids_decode_as_the_library_does(tokenizers_dir):
    definition, library = load(tokenizers_dir, "byte_bpe_50k.json")
    ids = np.random.default_rng(0).integers(0, 50257, 500)
    assert codec_of(definition).decode(ids) == library.decode(ids.tolist(), skip_special_tokens=False)


def test_odd_documents_round_trip(odd_docs, no_docs, tokenizers_dir):
    definition, library = load(tokenizers_dir, "byte_bpe_50k.json")
    rows = encode_and_decode(odd_docs.withColumnRenamed("lang", "ids"), definition).collect()
    assert len(rows) == odd_docs.count()
    for row in rows:
        assert row.decoded == (row.text or "")
        assert row.ids == library.encode(row.text or "", add_special_tokens=False).ids
    assert encoding_digests(no_docs, definition).count() == 0


def test_odd_documents_are_counted(odd_docs, no_docs, tokenizers_dir):
    definition, library = load(tokenizers_dir, "word_bpe_49k.json")
    for row in count_tokens(odd_docs.withColumnRenamed("lang", "n_tokens"), definition).collect():
        assert row.n_tokens == len(library.encode(row.text or "", add_special_tokens=False).ids)
    long = token_report(odd_docs, definition).where("over_limit").collect()
    assert {r.doc_id for r in long} == {10, 11}
    assert token_report(no_docs, definition).count() == 0
