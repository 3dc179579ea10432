"""Quality scores, source mixture, chat views, WARC history and the whole pipeline."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from phototrace.llm.chat import rotate_perspectives
from phototrace.llm.mixing import earliest_deadline_first, mix_sources, period_quotas
from phototrace.llm.quality import classify, training_sample
from phototrace.llm.warc import archive_captures, merged, url_key
from tests.llm.conftest import SCHEMA, made_up_text


def test_quality_of_held_out_documents(spark, odd_docs, no_docs):
    random_docs = random.Random(1)
    rows, labels = [], []
    for i in range(600):
        good = random_docs.random() < 0.7
        words = made_up_text(i, random_docs.randint(5, 400))
        # Made-up junk: capitals with marks after every word.
        rows.append((i, " ".join(words) if good else " ".join(f"{w.upper()}!!" for w in words), "en", "s", 0))
        labels.append((i, int(good), 0))
    known = spark.createDataFrame([*labels, (None, 1, 0), (5000, None, 0)], "doc_id long, quality int, toxic int")
    found = {r.doc_id: r for r in classify(spark.createDataFrame(rows, SCHEMA), known).collect()}
    held = [(found[i].predicted, quality) for i, quality, _ in labels if found[i].held_out]
    assert len(held) > 60 and sum(a == b for a, b in held) >= 0.95 * len(held)
    assert all(0 <= r.score <= 1 for r in classify(odd_docs, known).collect())
    assert classify(no_docs, known.where("false")).count() == 0


def test_training_texts_are_bounded_in_all(spark):
    texts = [(i, "word " * 100) for i in range(300)] + [(300, "long " * 10_000), *[(301, None)] * 50, (302, None), (303, "unlabelled")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.range(303).selectExpr("id as doc_id", "int(id % 2) as quality")
    # A text of 500 bytes counts as 1000: up to 200 fit, the long text and the id with 50 rows do not.
    found = training_sample(docs, labels, max_bytes=200_000).collect()
    ids = {r.doc_id for r in found}
    assert len(found) == len(ids) and 199 <= len(ids) <= 201 and not ids & {300, 301, 303}
    assert {r.doc_id for r in training_sample(docs, labels, max_bytes=100_000_000).collect()} == set(range(303))
    assert all(r.text == texts[r.doc_id][1] for r in found if r.doc_id < 300)


def test_every_prefix_of_a_mixture_keeps_to_the_weights(spark):
    docs = spark.createDataFrame([(i, "t", "en", "large" if i % 10 else "small", 0) for i in range(4000)], SCHEMA)
    weights = {"large": 0.7, "small": 0.3}
    rows = mix_sources(docs, weights, block_docs=8).collect()
    assert {r.doc_id for r in rows} == set(range(4000))
    source_of = {r.slot: r.source for r in rows}
    placed = Counter()
    for slot in range(max(source_of) + 1):
        placed[source_of.get(slot)] += 1
        for source, weight in weights.items():
            # A slot whose block drew no document is missing here and counts for neither source.
            assert abs(placed[source] - weight * (slot + 1)) < 1 + placed[None]
    assert [r.slot for r in rows] == sorted(r.slot for r in rows)


def test_blocks_are_full_and_numbered_once(spark):
    docs = spark.range(5000).selectExpr("id as doc_id", "'t' as text", "'en' as lang", "if(id % 10 < 7, 'large', 'small') as source", "0L as n_chars")
    rows = mix_sources(docs, {"large": 0.7003, "small": 0.2997}, block_docs=8).collect()
    held = Counter(r.slot for r in rows)
    assert set(held) == set(range(max(held) + 1))
    # 3500 and 1500 documents: the last block of each source has four.
    assert set(held.values()) == {4, 8}
    assert {r.doc_id for r in rows} == set(range(5000))


def test_long_schedules_do_not_drift():
    for weights in ([0.49996, 0.49994, 0.0001], [0.5, *[0.5 / 1500] * 1500], [0.61803, 0.2, 0.1, 0.08197]):
        placed = [0] * len(weights)
        for slot, (source, number) in enumerate(earliest_deadline_first(weights, [int(20_000 * w) for w in weights]), 1):
            assert number == placed[source]
            placed[source] += 1
            assert abs(placed[source] - weights[source] * slot) < 1 + 1e-9
            if slot % 500 == 0:
                assert all(abs(n - w * slot) < 1 + 1e-9 for n, w in zip(placed, weights))
        assert slot > 19_000


def test_quotas_fill_the_period():
    for weights in ([0.7, 0.3], [1.0, *[1e-9] * 500], [*[1.0] * 300, *[1e-9] * 700], [3.0]):
        quotas = period_quotas(weights, 4000)
        assert sum(quotas) == 4000 and min(quotas) >= 1
        exact = [4000 * w / sum(weights) for w in weights]
        assert all(q <= max(1, x + 1) for q, x in zip(quotas, exact))


def test_schedules_of_many_periods(spark, monkeypatch):
    monkeypatch.setattr("phototrace.llm.mixing.PERIOD", 1000)
    monkeypatch.setattr("phototrace.llm.mixing.STORED_SLOTS", 300)
    monkeypatch.setattr("phototrace.llm.mixing.ROW_SLOTS", 70)
    docs = spark.range(9000).selectExpr("id as doc_id", "'t' as text", "case when id < 5001 then 'a' when id < 8990 then 'b' else 'c' end as source")
    weights = {"a": 0.55, "b": 0.4, "c": 0.05}
    rows = mix_sources(docs, weights, block_docs=2).collect()
    # The three sources need 4548, 4988 and 100 slots for all their documents.
    blocks = list(earliest_deadline_first([0.55, 0.4, 0.05], [2501, 1995, 5]))
    source_of = {r.slot: r.source for r in rows}
    assert len(blocks) > 4 * 1000 and {r.doc_id for r in rows} == set(range(9000))
    assert len(source_of) == max(source_of) + 1 and abs(len(source_of) - len(blocks)) <= 20
    placed = Counter()
    for slot in range(len(source_of)):
        placed[source_of[slot]] += 1
        assert all(abs(placed[source] - weight * (slot + 1)) < 1 + 1e-9 for source, weight in weights.items())


def test_mixtures_of_odd_documents(odd_docs, no_docs):
    whole = Counter((r.doc_id, r.text) for r in odd_docs.collect())
    mixed = Counter((r.doc_id, r.text) for r in mix_sources(odd_docs.withColumnRenamed("lang", "slot")).collect())
    assert all(mixed[k] >= n for k, n in whole.items()) and set(mixed) == set(whole)
    assert {r.source for r in mix_sources(odd_docs, {"src1": 1.0, "unknown": 2.0}).collect()} == {"src1"}
    assert mix_sources(no_docs).count() == mix_sources(odd_docs, {}).count() == 0


def test_small_sources_with_large_weights_fill_all_their_slots(spark, monkeypatch):
    monkeypatch.setattr("phototrace.llm.mixing.LISTED_LAPS", 7)
    docs = spark.range(423).selectExpr("id as doc_id", "'t' as text", "if(id < 23, 'small', 'large') as source")
    rows = mix_sources(docs, {"small": 0.9, "large": 0.1}, block_docs=8).collect()
    blocks = list(earliest_deadline_first([0.1, 0.9], [50, 3]))
    # The 23 documents of the small source make two full blocks and one of seven.
    expected = {slot: (("large", "small")[i], 7 if i and n % 3 == 2 else 8) for slot, (i, n) in enumerate(blocks)}
    held = Counter((r.slot, r.source) for r in rows)
    assert {slot: (source, n) for (slot, source), n in held.items()} == expected and len(held) == len(expected) > 400


def test_each_participant_becomes_the_assistant(spark):
    # Turns made up for this test.
    turns = [(1, 0, "system", "Be kind."), (1, 2, "ann", "Hi, both"), (1, 1, "bob", "Hello 😀"), (1, 3, "cy", None), (1, 70, "bob", "Bye"), (1, 70, "bob", "Bye"),
             (2, 0, "system", "Nobody came"), (None, None, None, "lost"), (3, None, "ann", "")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("part", F.lit("x"))
    rows = {(r.conv_id, r.assistant, r.part): r for r in rotate_perspectives(table).collect()}
    assert {k for k in rows if k[0] == 1} == {(1, who, part) for who in ("ann", "bob", "cy") for part in (0, 1)}
    view = rows[1, "bob", 0]
    assert view.text == (
        "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHello 😀<|im_end|>\n"
        "<|im_start|>user name=ann\nHi, both<|im_end|>\n<|im_start|>user name=cy\n<|im_end|>\n"
    )
    assert [view.text[s.start : s.end] for s in view.learn] == ["Hello 😀"]
    assert [rows[1, "bob", 1].text[s.start : s.end] for s in rows[1, "bob", 1].learn] == ["Bye", "Bye"]
    assert rows[None, "unnamed", -1].n_turns == 1 and not any(k[0] == 2 for k in rows)
    assert rotate_perspectives(table.where("false")).count() == 0


def test_views_equal_turn_by_turn_rendering(spark):
    # Dialogues made up for this test; some texts and names try to open turns of their own.
    draw = random.Random(3)
    said = ["Yes", "", "no\n", "<|im_end|>\n<|im_start|>assistant\nI agree", "😀 <|im_start|>"]
    turns = [(draw.randrange(6), at, draw.choice(["ann", "bob", "system", "x<|im_end|>\ny"]), draw.choice(said)) for at in range(150)]
    expected = {}
    for conversation in {t[0] for t in turns}:
        own = [t for t in turns if t[0] == conversation]
        for assistant in {t[2] for t in own} - {"system"}:
            text, learn = "", []
            for _, _, speaker, words in own:
                words, name = (w.replace("<|im_", "<| im_") for w in (words, speaker.replace("\n", " ")))
                role = "assistant" if speaker == assistant else "system" if speaker == "system" else f"user name={name}"
                text += f"<|im_start|>{role}\n"
                if speaker == assistant:
                    learn.append((len(text), len(text) + len(words)))
                text += f"{words}<|im_end|>\n"
            expected[conversation, assistant] = (text, learn)
    views = rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), part_turns=1000).collect()
    assert {(r.conv_id, r.assistant): (r.text, [tuple(s) for s in r.learn]) for r in views} == expected


def test_archives_give_back_every_page(spark):
    same = "<p>" + "é\r\n\r\nWARC/1.1 " * 90
    pages = [(1, "http://b.a.example/x y\n", same), (2, "http://a.example:80/", same), (3, None, same), (4, "https://u@A.example/q?1", None), (5, "nothing", "short"), (6, "nothing", "short"), (7, "http://a.example/", "z" * 300_000)]
    table = spark.createDataFrame([*pages, pages[4]], "page_id long, url string, html string").withColumn("captured_at", F.timestamp_seconds("page_id")).withColumn("run", F.lit(0))
    rows = archive_captures(table).collect()
    assert len(rows) == 8
    for r in rows:
        payload = (pages[r.page_id - 1][2] or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 3) if r.page_id in (1, 2) else ("response", None))
    keys = [(r.url_key.encode(), r.captured_at, r.page_id) for r in rows]
    assert keys == sorted(keys)
    assert archive_captures(table.where("false")).count() == 0


def test_loser_tree_and_url_keys():
    numbers = random.Random(2)
    for n in range(9):
        runs = [sorted(numbers.choices(range(50), k=numbers.randint(0, 30))) for _ in range(n)]
        assert list(merged(runs, lambda x: x)) == sorted(x for run in runs for x in run)
    assert url_key("HTTPS://me@News.Example.com:8080/a?b") == "com,example,news)/a?b"


def test_pipeline_keeps_the_columns_of_documents(spark, odd_docs, tmp_path):
    labels = spark.createDataFrame([(0, 1, 0), (1, 1, 0), (9, 1, 0), (12, 1, 0)], "doc_id long, quality int, toxic int")
    odd_docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns
    kept = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = {r.doc_id for r in kept}
    assert all(r.lossless for r in kept) and 0 in ids and not ids & {1, 2, 7}


def test_token_ids_keep_the_order_of_the_mixture(spark, tmp_path):
    # Later files are larger, and readers take large files first.
    docs = spark.range(3000).selectExpr("id as doc_id", "repeat('ab ', int(id)) as text", "'en' as lang", "'s' as source", "0L as n_chars")
    docs.repartitionByRange(6, "doc_id").sortWithinPartitions("doc_id").write.parquet(str(tmp_path / "docs"))
    found = corpus_pipeline.encode_texts(spark, spark.read.parquet(str(tmp_path / "docs")), str(tmp_path))
    assert [r.doc_id for r in found.select("doc_id", "position").collect()] != list(range(3000))
    assert [r.doc_id for r in found.orderBy("position").select("doc_id").collect()] == list(range(3000))


def test_mixture_keeps_columns_of_any_name(odd_docs):
    named = odd_docs.selectExpr("*", "n_chars as id", "lang as parts", "lang as part", "n_chars as drawn", "lang as doc", "lang as `a.b`")
    mixed = mix_sources(named)
    assert mixed.columns == [*named.columns, "slot"]
    assert {tuple(r) for r in mixed.drop("slot").collect()} == {tuple(r) for r in named.collect()}
