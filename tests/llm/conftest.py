"""Small tables of documents and vectors for the corpus operators; all texts are made up."""

from __future__ import annotations

import os
import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def tokenizers_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


def made_up_text(seed: int, words: int) -> list[str]:
    random_words = random.Random(seed)
    return ["".join(random_words.choices("abcdefgh", k=random_words.randint(2, 7))) for _ in range(words)]


def odd_rows() -> list[tuple]:
    """Null, empty and blank texts, null sources and ids, repeated rows, copies and one very long text."""
    base = made_up_text(1, 200)
    near = [*base[:100], "changed", *base[101:]]
    texts = [
        " ".join(base), " ".join(near), " ".join(base), None, "", " \n\t ", "one", "one", "two words",
        " ".join(made_up_text(2, 60) + base[20:90]), " ".join(made_up_text(3, 60_000)), "x" * 50_000, "É ß Σς <|endoftext|> 中文 😀",
    ]
    rows = [(i, t, "en", f"src{i % 3}" if i % 5 else None, None if t is None else len(t)) for i, t in enumerate(texts)]
    return [*rows, rows[0], (None, " ".join(base), None, None, 7), (None, None, None, None, None)]


@pytest.fixture(scope="session")
def odd_docs(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
