"""Streams of listing files: each change is emitted once, across restarts."""

from __future__ import annotations

import uuid
from datetime import datetime

import numpy as np

from phototrace import catalog
from phototrace.plans.indexing import IndexSettings
from phototrace.schemas import LISTING, OBJECT_BYTES, SEEN_STATE, SIDECARS
from phototrace.session import work_root
from phototrace.sources.tables import read_table, stream_table
from phototrace.streaming import updates
from tests import plain_codecs

B, ROOT = "bucket-a", "root/"
T = datetime(2024, 1, 1)


def write_listing(spark, folder, name, rows):
    df = spark.createDataFrame([(B, k, f'"{e}"', 1, T) for k, e in rows], LISTING).coalesce(1)
    written = f"{folder}-written/{name}"
    df.write.parquet(written)
    # Move the finished part file into the table's folder.
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    src_dir = jvm.org.apache.hadoop.fs.Path(written)
    fs = src_dir.getFileSystem(conf)
    part = [s.getPath() for s in fs.listStatus(src_dir) if s.getPath().getName().startswith("part-")][0]
    fs.mkdirs(jvm.org.apache.hadoop.fs.Path(folder))
    fs.rename(part, jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}.parquet"))


def emitted(spark, run):
    return sorted((r.key, r.etag, r.batch_id) for r in updates.emitted(spark, run).collect())


def test_changes_emitted_once_across_restarts(spark):
    base = f"{work_root(spark)}/tests/stream-{uuid.uuid4().hex}"
    src, run = f"{base}/listing.parquet", f"{base}/run"
    sidecars = spark.createDataFrame([], SIDECARS)
    seen = spark.createDataFrame([(f"{ROOT}j/a.jpg", "A")], SEEN_STATE)

    write_listing(spark, src, "listing-1", [(f"{ROOT}j/a.jpg", "A"), (f"{ROOT}j/b.jpg", "B")])
    updates.changed_object_updates(spark, stream_table(spark, base, "listing", LISTING), sidecars, seen, run, B, ROOT)
    first = emitted(spark, run)
    assert [(k, e) for k, e, _ in first] == [(f"{ROOT}j/b.jpg", "B")]

    # Restart with nothing new: nothing more is emitted.
    updates.changed_object_updates(spark, stream_table(spark, base, "listing", LISTING), sidecars, seen, run, B, ROOT)
    assert emitted(spark, run) == first

    # A later page repeats b unchanged, changes a, and adds c.
    write_listing(spark, src, "listing-2", [(f"{ROOT}j/b.jpg", "B"), (f"{ROOT}j/a.jpg", "A2"), (f"{ROOT}j/c.png", "C")])
    updates.changed_object_updates(spark, stream_table(spark, base, "listing", LISTING), sidecars, seen, run, B, ROOT)
    pairs = [(k, e) for k, e, _ in emitted(spark, run)]
    assert sorted(pairs) == sorted([(f"{ROOT}j/b.jpg", "B"), (f"{ROOT}j/a.jpg", "A2"), (f"{ROOT}j/c.png", "C")])
    assert len({number for _, _, number in emitted(spark, run)}) == 2


def test_a_table_of_several_files_streams_whole(spark, sf0001, tmp_path):
    for name in ("listing", "sidecars", "seen_state"):
        read_table(spark, sf0001, name).repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    whole = {tuple(r) for r in catalog.changed_objects(spark, str(tmp_path)).select("key", "etag", "job_number").collect()}
    streamed = [tuple(r) for r in updates.stream_changed_objects(spark, str(tmp_path)).collect()]
    assert whole and set(streamed) == whole and len(streamed) == len(whole)


def png(seed: int) -> bytearray:
    cells = np.random.default_rng(seed).integers(0, 256, (8, 8), dtype=np.uint8)
    return bytearray(plain_codecs.encode_png_gray(np.kron(cells, np.ones((4, 4), np.uint8))))


def test_index_stream_logs_failures_and_passes_over_torn_batches(spark):
    base = f"{work_root(spark)}/tests/stream-{uuid.uuid4().hex}"
    run, good, bad = f"{base}/run", f"{ROOT}j/good.png", f"{ROOT}j/bad.png"
    write_listing(spark, f"{base}/listing.parquet", "listing-1", [(good, "G"), (bad, "X")])
    stored = spark.createDataFrame([(B, good, "G", png(1)), (B, bad, "X", bytearray(b"no image"))], OBJECT_BYTES)
    # What an attempt leaves that was stopped before its data became current.
    spark.createDataFrame([(good, "torn")], "image_name string, etag string").write.parquet(f"{run}/state/data/torn")
    seen = spark.createDataFrame([(good, "old"), ("other", "O")], SEEN_STATE)
    listing = stream_table(spark, base, "listing", LISTING)
    log = updates.index_updates(spark, listing, spark.createDataFrame([], SIDECARS), stored, run, IndexSettings(bucket=B, root=ROOT), seen_state=seen)
    assert {tuple(r) for r in log.read().seen_state().collect()} == {(good, "G"), ("other", "O")}
    failures = log.read().fetch_failures().collect()
    assert [r.image_name for r in failures] == [bad] and failures[0].error
