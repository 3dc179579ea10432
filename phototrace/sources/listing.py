"""Object listings: jobs under a root prefix, objects under each job, folder scans.

A listing is a DataFrame ``(bucket, key, etag, size, last_modified)`` such as an
inventory export of the store. Jobs are the first-level folders below the root.
Listing pages may be retried, so rows repeat; rows equal in (bucket, key) are copies
and every output here has one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phototrace.functions.text import base_name, ensure_trailing_slash, strip_quotes

DEFAULT_IMAGE_EXTENSIONS = (".png", ".jpg", ".jpeg", ".bmp", ".gif")


def _under_root(listing: DataFrame, bucket: str, root: str) -> DataFrame:
    """Rows of ``bucket`` whose key lies in a job folder below ``root`` (any depth)."""
    root = ensure_trailing_slash(root)
    rest = F.substring(F.col("key"), len(root) + 1, 1 << 30)
    return (
        listing.where((F.col("bucket") == bucket) & F.col("key").startswith(root))
        .withColumn("_rest", rest)
        .where(F.instr(F.col("_rest"), "/") > 0)
        .withColumn("job_number", F.substring_index(F.col("_rest"), "/", 1))
        .withColumn("job_prefix", F.concat(F.lit(root), F.col("job_number"), F.lit("/")))
        .drop("_rest")
    )


def list_jobs(listing: DataFrame, bucket: str, root: str) -> DataFrame:
    """One row per job folder directly under ``root``: ``job_prefix, job_number``.

    Any key with a further ``/`` after the root names a job, placeholders included;
    keys lying directly in the root belong to no job. Comparison is byte-exact.
    """
    return _under_root(listing.select("bucket", "key"), bucket, root).select(
        "job_prefix", "job_number"
    ).distinct()


def list_objects(listing: DataFrame, bucket: str, root: str) -> DataFrame:
    """Every object under a job folder, before any content filter, one row per key.

    ETag quotes are stripped (NULL becomes ``""``) and a NULL size becomes 0.
    """
    rows = _under_root(listing, bucket, root).select(
        "job_number",
        "key",
        F.coalesce(strip_quotes(F.col("etag")), F.lit("")).alias("etag"),
        F.coalesce(F.col("size"), F.lit(0).cast("long")).alias("size"),
        "last_modified",
        "bucket",
    )
    # Rows repeated by retried listing pages are exact copies, so a distinct over the
    # projected row (a hash aggregate on plain columns) leaves one row per key.
    return rows.distinct()


def scan_image_dir(
    listing: DataFrame, bucket: str, folder: str, extensions=DEFAULT_IMAGE_EXTENSIONS
) -> DataFrame:
    """Images lying directly in ``folder`` (no sub-folders): ``filename, filepath``.

    Hidden names such as ``._x.jpg`` are kept; only the extension decides.
    """
    folder = ensure_trailing_slash(folder)
    rest = F.substring(F.col("key"), len(folder) + 1, 1 << 30)
    lower = F.lower(F.col("key"))
    is_image = F.lit(False)
    for ext in extensions:
        is_image = is_image | lower.endswith(ext.lower())
    return (
        listing.where((F.col("bucket") == bucket) & F.col("key").startswith(folder))
        .where((F.instr(rest, "/") == 0) & (F.length(rest) > 0) & is_image)
        .select(base_name(F.col("key")).alias("filename"), F.col("key").alias("filepath"))
        .distinct()
    )


def stat_objects(keys: DataFrame, listing: DataFrame, bucket: str, key_col: str = "image_name") -> DataFrame:
    """Bulk existence check of ``keys`` against the listing of ``bucket``.

    One row per input row: the key, ``exists`` and, when listed, the cleaned ETag,
    size and modification time. A left join replaces one metadata request per key.
    """
    listed = (
        listing.where(F.col("bucket") == bucket)
        .select(
            F.col("key").alias("_key"),
            F.coalesce(strip_quotes(F.col("etag")), F.lit("")).alias("etag"),
            F.coalesce(F.col("size"), F.lit(0).cast("long")).alias("size"),
            "last_modified",
        )
        .distinct()
    )
    joined = keys.join(listed, keys[key_col] == listed["_key"], "left")
    return joined.select(
        keys[key_col].alias(key_col),
        listed["_key"].isNotNull().alias("exists"),
        "etag",
        "size",
        "last_modified",
    )
