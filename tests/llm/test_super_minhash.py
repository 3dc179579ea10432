"""SuperMinHash signatures, and components against comparisons of every two documents."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from phototrace.llm import super_minhash
from phototrace.llm.super_minhash import near_duplicate_components, signatures
from tests.llm.conftest import SCHEMA, made_up_text


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())
    return {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def check_components(docs) -> None:
    rows = [r for r in docs.collect() if r.doc_id is not None]
    sets = [shingles(r.text) for r in rows]
    near = [[j for j, b in enumerate(sets) if i != j and a and 100 * len(a & b) >= 80 * len(a | b)] for i, a in enumerate(sets)]
    reached = [r.doc_id for r in rows]
    while True:
        nearer = [min([reached[i], *(reached[j] for j in near[i])]) for i in range(len(rows))]
        if nearer == reached:
            break
        reached = nearer
    wanted = Counter((r.doc_id, len(s), c, c == r.doc_id) for r, s, c in zip(rows, sets, reached))
    found = [r for r in near_duplicate_components(docs).collect() if r.doc_id is not None]
    assert Counter(tuple(r) for r in found) == wanted


@pytest.fixture(scope="module")
def crowd(spark):
    """Near copies of one text, a chain of texts that drifts away from it, pairs of each similarity, and capitals."""
    base = made_up_text(5, 250)
    texts = []
    for i in range(150):
        edited = list(base)
        edited[i % 240] = f"edit{i}"
        texts.append(edited)
    drifting = list(base)
    for i in range(30):
        drifting[8 * i] = f"drift{i}"
        texts.append(list(drifting))
    for i in range(40):
        own = made_up_text(100 + i, 200)
        texts += [own, [w.upper() if j % 9 else w for j, w in enumerate([*own[: 165 + i % 30], *made_up_text(900 + i, 20)])]]
    return spark.createDataFrame([(500 - i, " ".join(t), "en", "s", 0) for i, t in enumerate(texts)], SCHEMA).repartition(4)


def test_components_equal_brute_force(crowd):
    check_components(crowd)


def test_crowds_are_compared_in_chunks(crowd, monkeypatch):
    monkeypatch.setattr(super_minhash, "CHUNK_TEXTS", 20)
    check_components(crowd)


def test_odd_rows(odd_docs, no_docs):
    check_components(odd_docs.withColumnRenamed("lang", "joined"))
    alone = near_duplicate_components(odd_docs).where("doc_id is null").collect()
    assert [(r.component_id, r.kept) for r in alone] == [(None, True)] * 2
    assert near_duplicate_components(no_docs).count() == 0


def test_signatures_estimate_similarity():
    random = np.random.default_rng(1)
    slots, misses = 80, []
    for size in (10, 60, 2000):
        for _ in range(150):
            items = random.integers(0, 2**63, 3 * size // 2).astype(np.uint64)
            both = signatures(np.concatenate([items[:size], items[size // 2 :]]), np.array([0, size, 2 * size]), slots)
            assert (both < slots).all()
            misses.append((both[0] == both[1]).mean() - (size - size // 2) / (3 * size // 2))
    assert abs(np.mean(misses)) < 0.01
    # The spread stays below that of independent minima.
    assert np.std(misses) < (1 / 3 * 2 / 3 / slots) ** 0.5


def test_small_sets_visit_no_slot_twice():
    one = signatures(np.array([12345], np.uint64), np.array([0, 1]), 80)
    assert sorted(np.floor(one[0]).astype(int).tolist()) == list(range(80))
