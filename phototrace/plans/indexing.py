"""Build and update the hash index.

A run lists the images of every job and keeps those that are new or changed since the
stored state. Their bytes are hashed in the tasks that read them, so only hash text is
ever shuffled, and each task stores its hashes as it ends. A run that is started again
in the same folder takes these over and hashes only what is missing. It then writes:

* the batch: one row per to-do image, with its hashes or an error,
* failure rows appended to the failure log,
* the de-duplicated index: one row per image, a new row beating stored ones and,
  among stored rows, the largest ``line_no`` winning,
* the new seen state: key and ETag of every image hashed with a non-empty ETag.

Nothing is written when no image is to do. Every output goes to a new folder; no
input path is ever overwritten, because a plan reading a path it overwrites would
destroy its own input.

Runs that share a state folder add their batch to its log instead (see ``state_log``).
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from phototrace.operators.images import hash_images, index_hash_columns, spread, variants_for, widely_read
from phototrace.operators.incremental import changed_objects, route_failures, stored_objects, upsert_seen
from phototrace.operators.index import keep_latest
from phototrace.operators.key_filter import possible_rows
from phototrace.operators.manifest import image_manifest
from phototrace.schemas import FETCH_FAILURES, INDEX_META_COLUMNS
from phototrace.sources.state_log import StateLog
from phototrace.sources.store import fetch_from_store
from phototrace.sources.tables import append_table, list_folders, path_exists, read_csv_log

log = logging.getLogger(__name__)

@dataclass
class IndexInputs:
    """What a run reads: the listing and sidecars, the stored bytes, and the state,
    index and failure log that earlier runs left behind."""

    listing: DataFrame
    sidecars: DataFrame
    object_bytes: DataFrame | None
    seen_state: DataFrame
    hash_index: DataFrame | None = None
    # Failures of earlier runs, which a new failure log begins with.
    fetch_failures: DataFrame | None = None
    # When set, image bytes are read from this store (a pyarrow filesystem URI) inside
    # the hashing task instead of being joined from ``object_bytes``.
    store_uri: str | None = None


@dataclass
class IndexSettings:
    bucket: str
    root: str
    mode: str = "basic"
    size: tuple[int, int] = (256, 256)
    algorithm: str = "phash"
    max_jobs: int | None = None
    # Most images in one stored slice of hashes; a live store is read in tasks of about this many.
    slice_size: int = 500
    # True when the stored index already holds one row per image (the output of an
    # earlier run). New rows then replace old ones with an anti-join on the new keys
    # instead of re-aggregating the whole index.
    index_is_compact: bool = False


@dataclass
class RunResult:
    wrote: bool
    index_path: str | None
    seen_path: str | None
    batch: DataFrame | None
    counts: dict = field(default_factory=dict)


def output_columns(mode: str) -> list[str]:
    return INDEX_META_COLUMNS + index_hash_columns(variants_for(mode))


def stored_slices(spark: SparkSession, folder: str, settings: IndexSettings) -> DataFrame:
    """What all attempts have hashed: ``key``, hash columns and ``error``. A slice counts once its task has ended."""
    schema = StructType([StructField(n, StringType()) for n in ("key", *index_hash_columns(variants_for(settings.mode)), "error")])
    attempts = list_folders(spark, folder)
    return spark.read.schema(schema).parquet(*attempts) if attempts else spark.createDataFrame([], schema)


def hash_todo(todo: DataFrame, stored: DataFrame | None, settings: IndexSettings, folder: str, store_uri: str | None = None) -> DataFrame:
    """Hash the to-do images: one row each with index columns, ETag, and hashes or an error.

    ``todo`` is a stored table. With a table of stored bytes, a bitmap of the to-do keys picks the images where the
    table is scanned, and a few others with them, which an exact join on the hash text leaves out.
    With a live store the keys are dealt out and each task reads its own images.

    One job writes all hashes to ``folder``, in slices that stay when the job is stopped. Images in slices of an
    earlier attempt are not hashed again.
    """
    spark = todo.sparkSession
    left = todo.select("key")
    if list_folders(spark, folder):
        left = left.join(stored_slices(spark, folder, settings), "key", "left_anti")
    if store_uri is not None:
        content = fetch_from_store(spread(left, rows_per_partition=settings.slice_size), store_uri)
    else:
        objects = stored_objects(stored, settings.bucket)
        content = widely_read(possible_rows(objects, "key", left), objects, "key").withColumn("fetch_error", F.lit(None).cast("string"))
    columns = index_hash_columns(variants_for(settings.mode))
    hashed = hash_images(content, variants_for(settings.mode), settings.algorithm, settings.size)
    # With version 2 of the committer a task's files are final as soon as it ends.
    writer = hashed.select("key", *columns, F.coalesce("fetch_error", "error").alias("error")).write.option("maxRecordsPerFile", settings.slice_size)
    writer.option("mapreduce.fileoutputcommitter.algorithm.version", "2").parquet(f"{folder}/{uuid.uuid4().hex}")

    found = stored_slices(spark, folder, settings).dropDuplicates(["key"]).withColumn("found", F.lit(True))
    # Both sides grow with the to-do list. Their compressed files look small enough to be gathered on the driver.
    return todo.join(found.hint("merge"), "key", "left").select(
        F.col("key").alias("image_name"),
        "job_number",
        F.coalesce(F.col("job_id"), F.lit("")).alias("job_id"),
        F.coalesce(F.col("job_url"), F.lit("")).alias("job_url"),
        "etag",
        *columns,
        F.when(F.col("found").isNull(), "object not found: no stored bytes for key").otherwise(F.col("error")).alias("error"),
    )


def merge_index(old_index: DataFrame | None, new_rows: DataFrame, columns: list[str], old_is_compact: bool = False) -> DataFrame:
    """One row per image over stored and new rows: new wins, else the largest line_no.

    With ``old_is_compact`` the stored index has one row per image already, so only
    the keys of the new rows are compared (an anti-join Spark can broadcast for a small
    run) and the stored index is not shuffled.
    """
    def stored(df, *extra):
        cols = [F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c) for c in columns]
        return df.select(*cols, *extra)

    if old_index is not None and old_is_compact:
        new = new_rows.select(*columns)
        return stored(old_index).join(new.select("image_name"), "image_name", "left_anti").unionByName(new)
    new = new_rows.select(*columns, F.lit(1).alias("_p"), F.lit(None).cast("long").alias("_o"))
    if old_index is not None:
        order = F.col("line_no") if "line_no" in old_index.columns else F.lit(None).cast("long")
        new = stored(old_index, F.lit(0).alias("_p"), order.alias("_o")).unionByName(new)
    latest = keep_latest(new, "image_name", F.struct(F.col("_p"), F.col("_o")))
    return latest.select(*columns)


def hash_changed(spark: SparkSession, inputs: IndexInputs, settings: IndexSettings, run_dir: str, seen: DataFrame, only: str | None = None) -> tuple[dict, DataFrame | None]:
    """Hash what is new or changed against ``seen``: the counts of the run, and its batch if there was anything to do.

    ``only`` is a condition on the columns of the image manifest, for a run over some of the images.
    """
    manifest = image_manifest(inputs.listing, inputs.sidecars, settings.bucket, settings.root, max_jobs=settings.max_jobs)
    manifest = (manifest.where(only) if only else manifest).persist()
    attempt = f"{run_dir}/attempt-{uuid.uuid4().hex[:8]}"
    try:
        todo = changed_objects(manifest, seen)
        counts = {"discovered": manifest.count(), "todo": todo.count(), "succeeded": 0, "failed": 0, "written": 0}
        if not counts["todo"]:
            log.info("index run: nothing to do (%d images discovered)", counts["discovered"])
            return counts, None
        todo.write.parquet(f"{attempt}/todo")
    finally:
        manifest.unpersist()
    todo = spark.read.schema(todo.schema).parquet(f"{attempt}/todo")
    hash_todo(todo, inputs.object_bytes, settings, f"{run_dir}/slices", inputs.store_uri).write.parquet(f"{attempt}/batch")
    batch = spark.read.parquet(f"{attempt}/batch")
    counts["failed"] = route_failures(batch).count()
    counts["succeeded"] = counts["written"] = counts["todo"] - counts["failed"]
    log.info("index run: discovered %(discovered)d, to do %(todo)d, succeeded %(succeeded)d, failed %(failed)d", counts)
    return counts, batch


def build_index(
    spark: SparkSession,
    inputs: IndexInputs,
    settings: IndexSettings,
    run_dir: str,
    failure_log: str | None = None,
    full_rebuild: bool = False,
) -> RunResult:
    """One incremental run (or a full rebuild that ignores stored state and index).

    ``run_dir`` belongs to this run. After a stop, the same call goes on with what the stopped one left there.
    """
    seen = inputs.seen_state.limit(0) if full_rebuild else inputs.seen_state
    counts, batch = hash_changed(spark, inputs, settings, run_dir, seen)
    if batch is None:
        return RunResult(False, None, None, None, counts)
    if failure_log is not None and counts["failed"]:
        if inputs.fetch_failures is not None and not path_exists(spark, failure_log):
            append_table(inputs.fetch_failures, failure_log)
        append_table(route_failures(batch), failure_log)

    out = f"{run_dir}/result-{uuid.uuid4().hex[:8]}"
    old = None if full_rebuild else inputs.hash_index
    final = merge_index(old, batch.where(F.col("error").isNull()), output_columns(settings.mode), settings.index_is_compact)
    final.write.parquet(f"{out}/index")
    processed = batch.where(F.col("error").isNull() & (F.col("etag") != "")).select(F.col("image_name").alias("key"), "etag")
    (processed if full_rebuild else upsert_seen(inputs.seen_state, processed)).write.parquet(f"{out}/seen_state")
    if old is not None:
        counts["duplicates_removed"] = old.count() + counts["written"] - spark.read.parquet(f"{out}/index").count()
    return RunResult(True, f"{out}/index", f"{out}/seen_state", batch, counts)


def run_on_state(spark: SparkSession, state: StateLog, inputs: IndexInputs, settings: IndexSettings, run_dir: str, only: str | None = None) -> dict:
    """One incremental run on a state folder that other runs share; returns its counts.

    Index, seen state and failures are those that the latest runs left in the folder. What this run finds out becomes
    current there in one step, beside whatever other runs have added meanwhile.
    """
    counts, batch = hash_changed(spark, inputs, settings, run_dir, state.read().seen_state(), only)
    if batch is not None:
        state.add_batch(batch)
        state.tidy()
    return counts


def read_failure_log(spark: SparkSession, path: str) -> DataFrame:
    return read_csv_log(spark, path, FETCH_FAILURES) if path.lower().endswith(".csv") else spark.read.schema(FETCH_FAILURES).parquet(path)
