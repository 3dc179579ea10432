"""Index runs over a small store built here: incremental behaviour and restarts."""

from __future__ import annotations

import uuid
from dataclasses import replace
from datetime import datetime, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from phototrace.operators.images import widely_read
from phototrace.operators.incremental import changed_objects, stored_objects
from phototrace.operators.key_filter import possible_rows
from phototrace.sources.tables import path_exists
from tests import plain_codecs as codecs
from phototrace.plans import indexing, runs
from phototrace.plans.links import LinkSettings
from phototrace.schemas import HASH_INDEX, LINK_INDEX, LINK_STATE, LISTING, OBJECT_BYTES, SEEN_STATE, SIDECARS
from phototrace.session import work_root

B, ROOT = "bucket-a", "root/"
T = datetime(2024, 1, 1)


def png(seed: int) -> bytes:
    rng = np.random.default_rng(seed)
    return codecs.encode_png_gray(np.kron(rng.integers(0, 256, (8, 8), dtype=np.uint8), np.ones((5, 5), np.uint8)))


def store(spark, objects: dict[str, tuple[str, bytes | None]], seen=(), index_rows=()):
    """objects: key -> (etag, content or None when the bytes are gone)."""
    listing = spark.createDataFrame([(B, k, f'"{e}"' if e else None, 10, T) for k, (e, _) in objects.items()], LISTING)
    stored = spark.createDataFrame([(B, k, e, bytearray(c)) for k, (e, c) in objects.items() if c is not None], OBJECT_BYTES)
    sidecars = spark.createDataFrame([(B, f"{ROOT}j1/job_data.txt", bytearray(b"https://x/j1\n0007\n"))], SIDECARS)
    return indexing.IndexInputs(
        listing=listing,
        sidecars=sidecars,
        object_bytes=stored,
        seen_state=spark.createDataFrame(list(seen), SEEN_STATE),
        hash_index=spark.createDataFrame(list(index_rows), HASH_INDEX),
    )


def run_dir(spark) -> str:
    return f"{work_root(spark)}/tests/{uuid.uuid4().hex}"


SETTINGS = indexing.IndexSettings(bucket=B, root=ROOT)


def then(spark, inputs, result):
    """Inputs of the next run: the previous run's index and state (line_no follows order)."""
    if not result.wrote:
        return inputs
    idx = spark.read.parquet(result.index_path)
    idx = idx.select(*idx.columns, F.monotonically_increasing_id().alias("line_no"))
    full = HASH_INDEX.fieldNames()
    idx = idx.select(*[F.col(c) if c in idx.columns else F.lit(None).cast("string").alias(c) for c in full])
    return indexing.IndexInputs(inputs.listing, inputs.sidecars, inputs.object_bytes, spark.read.parquet(result.seen_path), idx)


def test_second_run_does_nothing(spark):
    inputs = store(spark, {f"{ROOT}j1/a.png": ("e1", png(1)), f"{ROOT}j1/b.jpg": ("e2", png(2))})
    first = indexing.build_index(spark, inputs, SETTINGS, run_dir(spark))
    assert first.wrote and first.counts["todo"] == 2 and first.counts["failed"] == 0
    rows = {r.image_name: r for r in spark.read.parquet(first.index_path).collect()}
    assert rows[f"{ROOT}j1/a.png"].job_id == "0007" and rows[f"{ROOT}j1/a.png"].job_url == "https://x/j1"
    second = indexing.build_index(spark, then(spark, inputs, first), SETTINGS, run_dir(spark))
    assert not second.wrote and second.counts["todo"] == 0


def test_etag_a_b_a_is_hashed_each_time(spark):
    key = f"{ROOT}j1/a.png"
    a = store(spark, {key: ("A", png(1))})
    r1 = indexing.build_index(spark, a, SETTINGS, run_dir(spark))
    b = store(spark, {key: ("B", png(2))})
    b = indexing.IndexInputs(b.listing, b.sidecars, b.object_bytes, spark.read.parquet(r1.seen_path), then(spark, a, r1).hash_index)
    r2 = indexing.build_index(spark, b, SETTINGS, run_dir(spark))
    assert r2.counts["todo"] == 1
    a2 = store(spark, {key: ("A", png(1))})
    a2 = indexing.IndexInputs(a2.listing, a2.sidecars, a2.object_bytes, spark.read.parquet(r2.seen_path), then(spark, b, r2).hash_index)
    r3 = indexing.build_index(spark, a2, SETTINGS, run_dir(spark))
    assert r3.counts["todo"] == 1
    final = spark.read.parquet(r3.index_path).collect()
    first = spark.read.parquet(r1.index_path).collect()
    assert len(final) == 1 and final[0].original_hash == first[0].original_hash


def test_empty_etag_deleted_objects_and_failures(spark):
    old_row = (f"{ROOT}j1/gone.png", "j1", "", "", None, None, None, None, "0" * 16, "1" * 16, None, None, "2" * 16, None, 5)
    inputs = store(
        spark,
        {
            f"{ROOT}j1/noetag.png": ("", png(3)),
            f"{ROOT}j1/ok.bmp": ("e", png(4)),
            f"{ROOT}j1/broken.jpg": ("x", png(5)[:40]),
            f"{ROOT}j1/missing.png": ("m", None),
        },
        index_rows=[old_row],
    )
    log = f"{run_dir(spark)}/failures.csv"
    r1 = indexing.build_index(spark, inputs, SETTINGS, run_dir(spark), failure_log=log)
    assert r1.counts == {**r1.counts, "todo": 4, "failed": 2, "succeeded": 2}
    names = {r.image_name for r in spark.read.parquet(r1.index_path).collect()}
    assert names == {f"{ROOT}j1/noetag.png", f"{ROOT}j1/ok.bmp", f"{ROOT}j1/gone.png"}
    seen = {r.key for r in spark.read.parquet(r1.seen_path).collect()}
    assert seen == {f"{ROOT}j1/ok.bmp"}
    r2 = indexing.build_index(spark, then(spark, inputs, r1), SETTINGS, run_dir(spark), failure_log=log)
    # The image without an ETag and both failures are tried again; failures are logged again.
    assert r2.counts["todo"] == 3 and r2.counts["failed"] == 2
    logged = indexing.read_failure_log(spark, log).collect()
    assert len(logged) == 4 and all(r.error for r in logged)


def test_only_failures_still_refresh_links(spark):
    inputs = store(spark, {f"{ROOT}j1/bad.png": ("e", b"not an image")},
                   index_rows=[(f"{ROOT}j1/old.png", "j1", "", "", *([None] * 4), "0" * 16, "1" * 16, None, None, "2" * 16, None, 1)])
    settings = LinkSettings(bucket=B, region="us-east-1", access_key="AKIDEXAMPLE", secret_key="made-up-secret")
    as_of = datetime(2025, 1, 1, tzinfo=timezone.utc)
    run = runs.run_index_and_links(
        spark, inputs, SETTINGS, spark.createDataFrame([], LINK_STATE), spark.createDataFrame([], LINK_INDEX), as_of, settings, run_dir(spark)
    )
    assert run.index.counts["failed"] == 1
    links = run.links.index(spark).collect()
    assert [r.image_name for r in links] == [f"{ROOT}j1/old.png"]
    assert links[0].generated_at == "2025-01-01T00:00:00Z" and links[0].expires_at == "2025-01-08T00:00:00Z"


def test_resume_after_stop_equals_uninterrupted_run(spark):
    objects = {f"{ROOT}j1/p{i:02d}.png": (f"e{i}", png(i)) for i in range(60)}
    objects[f"{ROOT}j1/bad.png"] = ("z", b"junk")
    inputs = store(spark, objects)
    straight = indexing.build_index(spark, inputs, SETTINGS, run_dir(spark))
    want = sorted(tuple(r) for r in spark.read.parquet(straight.index_path).collect())

    # The first attempt stops at one image, after other tasks have stored theirs.
    settings, rd = replace(SETTINGS, slice_size=2), run_dir(spark)
    stop = F.when(F.col("key").endswith("p17.png"), F.raise_error(F.lit("stopped")).cast("binary")).otherwise(F.col("content"))
    parts = inputs.object_bytes.repartition(40, "key")
    with pytest.raises(Exception, match="stopped"):
        indexing.build_index(spark, replace(inputs, object_bytes=parts.withColumn("content", stop)), settings, rd)
    before = {r.key for r in indexing.stored_slices(spark, f"{rd}/slices", settings).collect()}
    assert 0 < len(before) < 61
    # Stored images are not read again: their bytes are gone now.
    resumed = indexing.build_index(spark, replace(inputs, object_bytes=parts.where(~F.col("key").isin(before))), settings, rd)
    assert sorted(tuple(r) for r in spark.read.parquet(resumed.index_path).collect()) == want
    assert resumed.counts["todo"] == 61 and resumed.counts["failed"] == 1
    assert [r.image_name for r in resumed.batch.where("error is not null").collect()] == [f"{ROOT}j1/bad.png"]
    sizes = indexing.stored_slices(spark, f"{rd}/slices", settings).groupBy("_metadata.file_path").count().collect()
    assert max(r["count"] for r in sizes) <= 2


def test_a_run_with_nothing_to_do_leaves_no_file(spark):
    rd = run_dir(spark)
    inputs = store(spark, {f"{ROOT}j1/a.png": ("e1", png(1))}, seen=[(f"{ROOT}j1/a.png", "e1")])
    assert indexing.build_index(spark, inputs, SETTINGS, rd, f"{rd}/failures.csv").counts["discovered"] == 1
    assert not path_exists(spark, rd)


def test_no_exchange_carries_image_bytes(spark, monkeypatch):
    """Where a table is read by enough tasks, images are hashed in these, also in a full rebuild."""
    objects = {f"{ROOT}j1/p{i}.png": (f"e{i}", png(i)) for i in range(9)}
    inputs = store(spark, objects)
    path = run_dir(spark)
    inputs.object_bytes.repartition(12).write.parquet(path)
    monkeypatch.setattr("phototrace.operators.images.default_parallelism", lambda _: 2)
    objects = stored_objects(spark.read.parquet(path), B)
    read = widely_read(possible_rows(objects, "key", inputs.listing), objects, "key")
    plan = read._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning(key" not in plan and "REPARTITION" not in plan


def test_rows_of_one_large_row_group_are_dealt_out(spark, monkeypatch):
    """Only one of the tasks that read such a file has rows, however many splits there are."""
    path = run_dir(spark)
    rows = spark.range(3000).select(F.concat(F.lit("p"), "id").alias("key"), F.sha2(F.col("id").cast("string"), 512).cast("binary").alias("content"))
    rows.coalesce(1).write.parquet(path)
    monkeypatch.setattr("phototrace.operators.images.default_parallelism", lambda _: 2)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        stored = spark.read.parquet(path)
        assert stored.rdd.getNumPartitions() > 8 and stored.select(F.spark_partition_id()).distinct().count() == 1
        read = widely_read(stored, stored, "key")
        shares = [r["count"] for r in read.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(shares) == 3000 and len(shares) >= 4 and max(shares) < 1500
        assert read.exceptAll(rows).count() == 0
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_full_rebuild_ignores_state(spark):
    inputs = store(spark, {f"{ROOT}j1/a.png": ("e1", png(1))}, seen=[(f"{ROOT}j1/a.png", "e1")])
    assert not indexing.build_index(spark, inputs, SETTINGS, run_dir(spark)).wrote
    rebuilt = indexing.build_index(spark, inputs, SETTINGS, run_dir(spark), full_rebuild=True)
    assert rebuilt.wrote and rebuilt.counts["todo"] == 1


def test_advanced_mode_writes_ten_hashes(spark):
    inputs = store(spark, {f"{ROOT}j1/a.png": ("e1", png(1))})
    settings = indexing.IndexSettings(bucket=B, root=ROOT, mode="advanced")
    r = indexing.build_index(spark, inputs, settings, run_dir(spark))
    row = spark.read.parquet(r.index_path).collect()[0].asDict()
    hashes = {k: v for k, v in row.items() if k.endswith("_hash")}
    assert len(hashes) == 10 and all(len(v) == 16 for v in hashes.values())
    with pytest.raises(ValueError):
        indexing.build_index(spark, inputs, indexing.IndexSettings(bucket=B, root=ROOT, mode="fancy"), run_dir(spark))


def test_incremental_runs_end_equal_to_a_rebuild(spark):
    objects = {f"{ROOT}j1/p{i}.png": (f"e{i}", png(30 + i)) for i in range(8)}
    first_half = dict(list(objects.items())[:4])
    r1 = indexing.build_index(spark, store(spark, first_half), SETTINGS, run_dir(spark))
    everything = store(spark, objects)
    after_first = then(spark, store(spark, first_half), r1)
    nxt = indexing.IndexInputs(everything.listing, everything.sidecars, everything.object_bytes, after_first.seen_state, after_first.hash_index)
    r2 = indexing.build_index(spark, nxt, SETTINGS, run_dir(spark))
    assert r2.counts["todo"] == 4
    rebuilt = indexing.build_index(spark, everything, SETTINGS, run_dir(spark), full_rebuild=True)
    def rows(path):
        return sorted(tuple(r) for r in spark.read.parquet(path).collect())

    assert rows(r2.index_path) == rows(rebuilt.index_path)


def test_compact_index_merge_matches_full_merge(spark):
    objects = {f"{ROOT}j1/p{i}.png": (f"e{i}", png(50 + i)) for i in range(6)}
    first = dict(list(objects.items())[:3])
    r1 = indexing.build_index(spark, store(spark, first), SETTINGS, run_dir(spark))
    prior = then(spark, store(spark, first), r1)
    everything = store(spark, objects)
    nxt = indexing.IndexInputs(everything.listing, everything.sidecars, everything.object_bytes, prior.seen_state, prior.hash_index)
    full = indexing.build_index(spark, nxt, SETTINGS, run_dir(spark))
    compact = indexing.IndexSettings(bucket=B, root=ROOT, index_is_compact=True)
    quick = indexing.build_index(spark, nxt, compact, run_dir(spark))

    def rows(path):
        return sorted(tuple(r) for r in spark.read.parquet(path).collect())

    assert rows(full.index_path) == rows(quick.index_path) and len(rows(quick.index_path)) == 6


def test_seen_state_and_new_hashes_are_not_gathered_on_the_driver(spark):
    inputs = store(spark, {f"{ROOT}j1/a.png": ("e1", png(1)), f"{ROOT}j1/b.png": ("e2", png(2))}, seen=[(f"{ROOT}j1/a.png", "e1")])
    listed = spark.createDataFrame([(f"{ROOT}j1/{n}.png", e, "j1", "", "") for n, e in (("a", "e1"), ("b", "e2"))], "key string, etag string, job_number string, job_id string, job_url string")
    todo = changed_objects(listed, inputs.seen_state)
    hashed = indexing.hash_todo(todo, inputs.object_bytes, SETTINGS, run_dir(spark)).where("error is null")
    for df in (todo, hashed):
        assert "BroadcastHashJoin" not in df._jdf.queryExecution().executedPlan().toString()
    assert [r.image_name for r in hashed.collect()] == [f"{ROOT}j1/b.png"]
