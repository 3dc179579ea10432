"""Near-duplicates and repeated passages against brute force on odd rows."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from phototrace.llm.fm_index import WordIndex
from phototrace.llm.ngram_join import near_duplicates, prefix_length
from phototrace.llm.passages import passage_digests, remove_repeated_passages
from tests.llm.conftest import SCHEMA, made_up_text


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sequences(text: str | None) -> set[tuple[str, ...]]:
    words = words_of(text)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.fixture(scope="module")
def copies(spark):
    """Two hundred near copies of one text, pairs of each similarity, and texts on their own."""
    base = made_up_text(5, 300)
    rows = []
    for i in range(200):
        edited = list(base)
        edited[i % 290] = f"edit{i}"
        rows.append(edited)
    for i in range(40):
        own = made_up_text(100 + i, 200)
        rows += [own, [*own[: 170 + i % 25], *made_up_text(900 + i, 20)]]
    return spark.createDataFrame([(i, " ".join(w), "en", "s", 0) for i, w in enumerate(rows)], SCHEMA).repartition(4)


def check_links(docs) -> None:
    rows = [r for r in docs.collect() if r.doc_id is not None]
    sets = [sequences(r.text) for r in rows]
    near = [[j for j, b in enumerate(sets) if i != j and a and 5 * len(a & b) >= 4 * len(a | b)] for i, a in enumerate(sets)]
    reached = [r.doc_id for r in rows]
    while True:
        nearer = [min([reached[i], *(reached[j] for j in near[i])]) for i in range(len(rows))]
        if nearer == reached:
            break
        reached = nearer
    wanted = Counter((r.doc_id, c, len(n)) for r, c, n in zip(rows, reached, near))
    found = [r for r in near_duplicates(docs).collect() if r.doc_id is not None]
    assert Counter((r.doc_id, r.class_id, r.n_links) for r in found) == wanted


def test_links_equal_brute_force(copies):
    check_links(copies)


def test_links_among_odd_rows(odd_docs, no_docs):
    check_links(odd_docs)
    assert [(r.class_id, r.n_links) for r in near_duplicates(odd_docs).where("doc_id is null").collect()] == [(None, 0)] * 2
    assert near_duplicates(no_docs).count() == 0


def test_crowded_nodes_are_compared_in_blocks(copies, monkeypatch):
    monkeypatch.setattr("phototrace.llm.ngram_join.BLOCK_TEXTS", 30)
    check_links(copies)


def test_few_long_texts_leave_blocks_empty(spark, monkeypatch):
    monkeypatch.setattr("phototrace.llm.ngram_join.BLOCK_SEQUENCES", 150)
    base = made_up_text(7, 300)
    for ids in ((0, 1), (2, 3, 4)):
        texts = [" ".join([*base[:290], *made_up_text(50 + i, 4)]) for i in ids]
        check_links(spark.createDataFrame([(i, t, "en", "s", 0) for i, t in zip(ids, texts)], SCHEMA))


def test_prefix_is_as_long_as_recall_allows():
    assert prefix_length(0.8, 0.9995) == 4
    assert prefix_length(0.95, 0.9995) > 4
    assert 1 - (1 - 0.8**4) ** 16 >= 0.9995


@pytest.mark.parametrize("depth", [2, 3, 7, 50])
def test_index_finds_equal_sequences(depth):
    random = np.random.default_rng(depth)
    bounds = np.append(0, np.cumsum(random.integers(0, 120, 25)))
    words = random.integers(0, 2, bounds[-1]).astype(np.uint64)
    words[bounds[20] : bounds[21]] = words[: bounds[21] - bounds[20]]
    found = WordIndex(words, bounds, depth).matches()
    places: dict[tuple, set[int]] = {}
    for a, b in zip(bounds, bounds[1:]):
        for at in range(a, b):
            if at + depth <= b:
                places.setdefault(tuple(words[at : at + depth]), set()).add(int(found[at]))
            else:
                assert found[at] == -1
    assert all(len(p) == 1 for p in places.values())
    assert len(set.union(*places.values())) == len(places)


def check_passages(docs, **options) -> None:
    rows = [r for r in docs.collect() if r.doc_id is not None]
    first: dict[tuple, int] = {}
    for r in rows:
        words = words_of(r.text)
        for i in range(len(words) - 49):
            key = tuple(words[i : i + 50])
            first[key] = min(first.get(key, r.doc_id), r.doc_id)
    wanted = Counter()
    for r in rows:
        words = words_of(r.text)
        gone = [False] * len(words)
        for i in range(len(words) - 49):
            if first[tuple(words[i : i + 50])] < r.doc_id:
                gone[i : i + 50] = [True] * 50
        wanted[(r.doc_id, len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g))] += 1
    found = remove_repeated_passages(docs, **options).where("doc_id is not null").collect()
    assert Counter((r.doc_id, r.n_words, r.n_removed, " ".join(words_of(r.text))) for r in found) == wanted


def test_passages_equal_brute_force(copies, odd_docs):
    check_passages(copies)
    check_passages(odd_docs)


def test_passages_of_crowded_anchors(copies):
    check_passages(copies, shard_words=2000)


def test_texts_without_repeats_stay_as_they_are(odd_docs, no_docs):
    before = {r.doc_id: r.text for r in odd_docs.where("doc_id is not null").collect()}
    after = remove_repeated_passages(odd_docs.withColumnRenamed("lang", "n_words")).where("n_removed = 0 and doc_id is not null").collect()
    assert len(after) > 8 and all(before[r.doc_id] == r.text for r in after)
    assert passage_digests(no_docs).count() == 0


def test_further_columns_of_any_name_stay(odd_docs):
    named = odd_docs.selectExpr("lang as runs", "doc_id", "text", "source as row_key", "n_chars as cuts", "n_chars as `further`", "lang as `a.b`")
    left = remove_repeated_passages(named)
    assert left.columns == [*named.columns, "n_words", "n_removed"]
    assert Counter(tuple(r) for r in left.drop("text", "n_words", "n_removed").collect()) == Counter(tuple(r) for r in named.drop("text").collect())
