"""Ranked search against scores of every document, worked out one by one."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from phototrace.llm import ranked_search
from phototrace.llm.ranked_search import best_documents
from tests.llm.conftest import SCHEMA, made_up_text

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text: str | None) -> list[str]:
    return [t.encode().lower().decode() for t in TERM.findall(text or "")]


def ranked(docs: list, items: list, k: int = 20) -> set[tuple]:
    """The rows wanted, with every document scored for every item."""
    own = [(doc_id, terms_of(text)) for doc_id, text in docs]
    n_docs, length = sum(bool(t) for _, t in own), sum(len(t) for _, t in own)
    holders = Counter(t for _, terms in own for t in set(terms))
    counted = [(doc_id, Counter(terms), 75 + 25 * len(terms) * n_docs // length) for doc_id, terms in own if doc_id is not None]
    rows = set()
    for item, text in items:
        scores: dict[int, int] = {}
        for doc_id, times, factor in counted:
            score = 0
            for t in terms_of(text):
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1)))
                score += weight * (1_000_000_000 * times[t] // (1000 * times[t] + 12 * factor))
            scores[doc_id] = max(score, scores.get(doc_id, 0))
        best = sorted((-s, d) for d, s in scores.items() if s > 0)[:k]
        rows |= {(item, rank, d, -s) for rank, (s, d) in enumerate(best, 1)}
    return rows


def found(docs, items) -> set[tuple]:
    rows = [tuple(r) for r in best_documents(docs, items).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_ranks_equal_scores_of_all_documents(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", 20_000)
    monkeypatch.setattr(ranked_search, "QUESTION_CHARS", 400)
    random_words = random.Random(4)
    words = ["The", "of", "ÉTÉ", *made_up_text(8, 300)]
    shares = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, " ".join(random_words.choices(words, shares, k=random_words.choice([1, 5, 40, 900])))) for i in range(500)]
    docs += [(1000 + i, docs[3][1]) for i in range(60)]  # copies tie, and the smaller ids come first
    items = [(i, ", ".join(random_words.choices(words, k=20))) for i in range(12)] + [(50, docs[3][1]), (51, "unheard-of zzzz")]
    table = spark.createDataFrame([(d, t, "en", "s", 0) for d, t in docs], SCHEMA).repartition(4)
    wanted = ranked(docs, items)
    assert len(wanted) > 200
    assert found(table, spark.createDataFrame(items, "item_id long, text string")) == wanted


def test_odd_rows(spark, odd_docs, no_docs):
    docs = [(r.doc_id, r.text) for r in odd_docs.collect()]
    items = [(1, docs[0][1]), (2, None), (3, ""), (4, "one ONE two"), (5, "中文 É endoftext"), (None, "one")]
    asked = spark.createDataFrame([(i, t, 0) for i, t in items], "item_id long, text string, score int")
    wanted = ranked(docs, [(i, t) for i, t in items if i is not None])
    assert found(odd_docs.withColumnRenamed("lang", "items"), asked) == wanted
    assert found(no_docs, asked) == set()
    assert found(odd_docs, asked.where("false")) == set()
