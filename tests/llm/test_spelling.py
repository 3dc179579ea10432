"""Near words and their groups against comparisons of every two words."""

from __future__ import annotations

import random
import re
from collections import Counter

from phototrace.llm import spelling
from phototrace.llm.spelling import spelling_variants, word_counts


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(b) - len(a) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def grouped(counts: dict[str, int], ratio: int = 5) -> set[tuple]:
    near = {w: [o for o in counts if one_edit(w, o)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        form[w] = best if best is not None and counts[best] >= ratio * counts[w] else None
    rows = set()
    for w, n in counts.items():
        root = w
        while form[root] is not None:
            root = form[root]
        rows.add((w, form[w], root, n, len(near[w]), form[w] and counts[form[w]]))
    return rows


def test_groups_equal_comparison_of_all_words(spark, monkeypatch):
    monkeypatch.setattr(spelling, "BATCH_WORDS", 50)
    letters = random.Random(2)
    words = {"".join(letters.choices("abé", k=letters.randint(6, 9))) for _ in range(700)}
    words |= {"aaaaaa", "aaaaaaa", "aaaaaaaa", "abababab", "babababa", "bababab"}
    words |= {w[:i] + letters.choice("xyz") + w[i + letters.randint(0, 1) :] for w in list(words)[:100] for i in (0, 3, len(w) - 1)}
    counts = {w: int(5 * 5 ** letters.uniform(0, 6)) for w in sorted(words)}
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert {tuple(r) for r in spelling_variants(table).collect()} == grouped(counts)


def test_long_chains_of_forms_lead_to_the_root(spark):
    words = ["abcdefgh"[:8 - i] + "z" * i for i in range(7)]
    counts = {w: 5 * 6**i for i, w in enumerate(words)}
    rows = {tuple(r) for r in spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()}
    assert rows == grouped(counts)
    assert {root for _, _, root, *_ in rows} == {words[-1]}


def test_words_of_odd_texts(spark, odd_docs, no_docs):
    rows = odd_docs.collect()
    counts = Counter(w.encode().lower().decode() for r in rows for w in re.findall("[A-Za-zÀ-ÿ]+", r.text or ""))
    wanted = {(w, n) for w, n in counts.items() if len(w) >= 6 and n >= 5}
    assert {tuple(r) for r in word_counts(odd_docs.withColumnRenamed("lang", "word")).collect()} == wanted
    assert word_counts(odd_docs, 6, 1).where("length(word) = 50000").count() == 1
    assert spelling_variants(word_counts(no_docs)).count() == 0
    odd = spark.createDataFrame([(None, 9, 1), ("letters", None, 1), ("short", 9, 1), ("lettres", 9, 1), ("l" * 5000, 7, 1)], "word string, n long, root int")
    assert {tuple(r) for r in spelling_variants(odd).collect()} == {("lettres", None, "lettres", 9, 0, None), ("l" * 5000, None, "l" * 5000, 7, 0, None)}
