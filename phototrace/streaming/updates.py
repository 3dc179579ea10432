"""Keep the index and the links current from streams of listing rows or index keys.

Listing exports (or index appends) land as Parquet files in a folder; a file stream
reads them and ``foreachBatch`` processes each micro-batch against the state log in the
stream's folder, so no state grows inside an executor:

* what a micro-batch finds out becomes current in the log in one step, and the next one
  starts from there: an image that returns to an earlier ETag is hashed again;
* the log knows the last micro-batch that it holds, so one that is replayed after a restart is
  skipped, and what a stopped attempt left behind is passed over;
* the log puts many batches together in tables, so a micro-batch reads the present state and a
  bounded number of changes, however long the stream has run;
* the stream checkpoint lives in the same folder, so a restarted query resumes
  after the last micro-batch.

``trigger(availableNow=True)`` processes everything present and stops, which suits
scheduled runs; a continuously running query uses a processing-time trigger instead.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phototrace import catalog
from phototrace.operators import links as link_ops
from phototrace.operators.incremental import changed_objects
from phototrace.operators.index import keep_latest
from phototrace.operators.manifest import image_manifest
from phototrace.plans.indexing import IndexSettings, hash_todo, output_columns
from phototrace.plans.links import LinkSettings
from phototrace.schemas import HASH_INDEX, LISTING
from phototrace.session import new_run_dir
from phototrace.sources import tables
from phototrace.sources.state_log import State, StateLog

EMITTED = "key string, etag string, job_number string, batch_id long"


def stream_state(spark: SparkSession, run_dir: str, **start: DataFrame | str) -> StateLog:
    """The state log of a stream; a new one begins with the tables given, as rows or as paths."""
    log = StateLog(spark, f"{run_dir}/state")
    if log.read().version < 0:
        log.replace_tables(log.read(), **start)
    return log


def run_file_stream(source: DataFrame, log: StateLog, run_dir: str, handle: Callable[[DataFrame, int, State], None]) -> None:
    """Call ``handle`` with each new micro-batch, its number and the present state, until caught up."""

    def each(rows: DataFrame, number: int) -> None:
        state = log.read()
        if number > state.micro_batch:
            handle(rows, number, state)
            log.tidy()

    writer = source.writeStream.foreachBatch(each).option("checkpointLocation", f"{run_dir}/checkpoint")
    writer.trigger(availableNow=True).start().awaitTermination()


def _changed(rows: DataFrame, sidecars: DataFrame, state: State, bucket: str, root: str, path: str) -> DataFrame:
    """The new or changed images of a micro-batch, stored below ``path``; of several versions of one the last modified."""
    manifest = keep_latest(image_manifest(rows, sidecars, bucket, root), "key", F.struct("last_modified", "etag"))
    todo = changed_objects(manifest, state.seen_state())
    path = f"{path}/{uuid.uuid4().hex}"
    todo.write.parquet(path)
    return rows.sparkSession.read.schema(todo.schema).parquet(path)


def changed_object_updates(
    spark: SparkSession, listing_rows: DataFrame, sidecars: DataFrame, seen: DataFrame | str, run_dir: str, bucket: str, root: str
) -> None:
    """Emit every new or changed image of the streamed listing once; see :func:`emitted`."""
    log = stream_state(spark, run_dir, seen_state=seen)

    def handle(rows: DataFrame, number: int, state: State) -> None:
        todo = _changed(rows, sidecars, state, bucket, root, f"{run_dir}/todo")
        # The number of its micro-batch is part of the path, so a replay replaces what an attempt left there.
        todo.select("key", "etag", "job_number", F.lit(number).cast("long").alias("batch_id")).write.mode("overwrite").parquet(f"{run_dir}/emitted/batch={number}")
        log.add_batch(todo.withColumnRenamed("key", "image_name"), number)

    run_file_stream(listing_rows, log, run_dir, handle)


def emitted(spark: SparkSession, run_dir: str) -> DataFrame:
    """What :func:`changed_object_updates` has emitted: ``key, etag, job_number, batch_id``."""
    folders = tables.list_folders(spark, f"{run_dir}/emitted")
    return spark.read.schema(EMITTED).parquet(*folders) if folders else spark.createDataFrame([], EMITTED)


def index_updates(
    spark: SparkSession,
    listing_rows: DataFrame,
    sidecars: DataFrame,
    object_bytes: DataFrame,
    run_dir: str,
    settings: IndexSettings,
    **start: DataFrame | str,
) -> StateLog:
    """Hash every new or changed image of the streamed listing, and return the log with index, failures and seen state.

    ``start`` are the tables that a new stream begins with: ``hash_index``, ``seen_state`` and ``fetch_failures``.
    """
    log = stream_state(spark, run_dir, **start)

    def handle(rows: DataFrame, number: int, state: State) -> None:
        todo = _changed(rows, sidecars, state, settings.bucket, settings.root, f"{run_dir}/todo")
        if not todo.isEmpty():
            log.add_batch(hash_todo(todo, object_bytes, settings, f"{run_dir}/slices/{number}"), number)

    run_file_stream(listing_rows, log, run_dir, handle)
    return log


def link_updates(spark: SparkSession, keys_stream: DataFrame, as_of: datetime, settings: LinkSettings, run_dir: str, **start: DataFrame | str) -> StateLog:
    """Sign links for index keys as they arrive, each once, and return the log with link state and link index.

    ``start`` are the tables that a new stream begins with: ``link_state`` and ``link_index``.
    """
    log = stream_state(spark, run_dir, **start)

    def handle(rows: DataFrame, number: int, state: State) -> None:
        due = link_ops.links_due(link_ops.distinct_keys(rows), state.link_state(), as_of, settings.expiry_days)
        signed = link_ops.sign_links(due, as_of, settings.expiry_days, settings.endpoint_url(), settings.region, settings.access_key, settings.secret_key)
        log.add_links(signed, number)

    run_file_stream(keys_stream, log, run_dir, handle)
    return log


# ---------------------------------------------------------------- runnable jobs


def _paths(tables_dir: str, *names: str) -> dict[str, str]:
    return {name: tables.table_path(tables_dir, name) for name in names}


def stream_changed_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changed images of the listing, read as a stream, each emitted once."""
    run = new_run_dir(spark, "stream-changed")
    listing = tables.stream_table(spark, tables_dir, "listing", LISTING)
    seen = tables.table_path(tables_dir, "seen_state")
    changed_object_updates(spark, listing, tables.read_table(spark, tables_dir, "sidecars"), seen, run, catalog.BUCKET, catalog.ROOT)
    return emitted(spark, run).select("key", "etag", "job_number")


def stream_index_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The index kept current from a listing stream; returns the resulting index."""
    listing = tables.stream_table(spark, tables_dir, "listing", LISTING)
    sidecars, objects = (tables.read_table(spark, tables_dir, name) for name in ("sidecars", "object_bytes"))
    settings = IndexSettings(bucket=catalog.BUCKET, root=catalog.ROOT)
    start = _paths(tables_dir, "hash_index", "seen_state", "fetch_failures")
    log = index_updates(spark, listing, sidecars, objects, new_run_dir(spark, "stream-index"), settings, **start)
    return log.read().hash_index().select(*output_columns(settings.mode))


def stream_link_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links issued for index keys as they stream in, merged into the link index."""
    keys = tables.stream_table(spark, tables_dir, "hash_index", HASH_INDEX)
    start = _paths(tables_dir, "link_state", "link_index")
    return link_updates(spark, keys, catalog.AS_OF, catalog.link_settings(), new_run_dir(spark, "stream-links"), **start).read().link_index()
