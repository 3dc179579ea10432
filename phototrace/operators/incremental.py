"""Change detection and state upkeep between runs.

State maps an object key to the ETag that was last hashed. An image needs work when
its key is unseen or its ETag differs; size and modification time play no part.
State is a table as long as the store, so the comparison is a merge join. Spark takes the state for as small as
its compressed files, and would otherwise gather it on the driver to broadcast it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phototrace.operators.key_filter import possible_rows


def changed_objects(manifest: DataFrame, seen: DataFrame) -> DataFrame:
    """Manifest images that are new or whose ETag differs from the stored state.

    Keys compare byte for byte. An image with an empty ETag is always kept: state never
    records one, so it is hashed on every run. State rows of keys that are no longer
    listed play no part.
    """
    state = seen.select(F.col("key").alias("_k"), F.col("etag").alias("_e"))
    cond = (manifest["key"] == state["_k"]) & (manifest["etag"] == state["_e"]) & (manifest["etag"] != "")
    return manifest.join(state.hint("merge"), cond, "left_anti")


def stored_objects(stored: DataFrame, bucket: str | None = None) -> DataFrame:
    """``key, content`` of the objects of one bucket."""
    objects = stored.where(F.col("bucket") == bucket) if bucket is not None and "bucket" in stored.columns else stored
    return objects.select("key", "content")


def fetch_from_table(todo: DataFrame, stored: DataFrame, bucket: str | None = None) -> DataFrame:
    """Attach the stored bytes of each to-do image (``content``) and an error text.

    ``stored`` is a table of object bytes ``(bucket, key, content)``. A key without
    stored bytes gets NULL content and ``fetch_error``; an empty object gets empty
    content.

    A bitmap of the to-do keys leaves the other images out where the table is scanned.
    The rest meet their rows in an inner join, which moves no bytes if the to-do list is small
    enough to be sent to them.
    """
    objects = stored_objects(stored, bucket)
    found = todo.join(possible_rows(objects, "key", todo), "key").withColumn("fetch_error", F.lit(None).cast("string"))
    missing = todo.join(objects.select("key"), "key", "left_anti")
    gone = F.lit("object not found: no stored bytes for key")
    return found.unionByName(missing.withColumn("content", F.lit(None).cast("binary")).withColumn("fetch_error", gone))


def processed_objects(hashed: DataFrame) -> DataFrame:
    """The state delta of a run: key and ETag of images that hashed and have an ETag."""
    return hashed.where(F.col("error").isNull() & (F.col("etag") != "")).select(
        F.col("image_name").alias("key"), "etag"
    )


def upsert_seen(seen: DataFrame, processed: DataFrame) -> DataFrame:
    """Insert or replace the ETag of every processed key; never delete a key."""
    latest = processed.select("key", "etag").dropDuplicates(["key"])
    return seen.select("key", "etag").join(latest.select("key"), "key", "left_anti").unionByName(latest)


def route_failures(hashed: DataFrame) -> DataFrame:
    """Failure rows of a hashing batch: ``image_name, job_number, error``."""
    return hashed.where(F.col("error").isNotNull()).select("image_name", "job_number", "error")


def failure_report(failures: DataFrame) -> DataFrame:
    """Attempts (repeats counted) and distinct error texts per image and job."""
    return failures.groupBy("image_name", "job_number").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.array_sort(F.collect_set("error")).alias("errors"),
    )
