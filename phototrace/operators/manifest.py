"""From a raw listing and sidecar files to the image manifest.

The manifest has one row per image key of a job, with the object's metadata and the
job's URL and id taken from the job's sidecar files. The job dimension is one row
per job; Spark decides at run time (adaptive execution) whether it is small enough to
broadcast into the join with the images.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phototrace.functions.text import base_name, ensure_trailing_slash, py_strip, split_lines
from phototrace.sources.listing import DEFAULT_IMAGE_EXTENSIONS, list_jobs, list_objects
from phototrace.sources.sidecars import read_sidecars

JOB_DATA = "job_data.txt"
URL_TXT = "url.txt"
# Largest job limit whose rows (one short prefix each) are broadcast to the image join.
BROADCAST_JOB_LIMIT = 1_000_000


def drop_non_content(objects: DataFrame) -> DataFrame:
    """Drop sidecars, folder placeholders and macOS metadata (case-sensitive tests).

    A key goes when it ends with ``url.txt`` or ``job_data.txt`` (so ``old_url_x.txt``
    stays), ends with ``/``, contains ``/__MACOSX/``, or its base name starts with
    ``._``.
    """
    key = F.col("key")
    junk = (
        key.endswith("url.txt")
        | key.endswith("job_data.txt")
        | key.endswith("/")
        | key.contains("/__MACOSX/")
        | base_name(key).startswith("._")
    )
    return objects.where(~junk)


def filter_images(objects: DataFrame, extensions=DEFAULT_IMAGE_EXTENSIONS) -> DataFrame:
    """Keep keys whose lower-cased text ends with one of ``extensions``."""
    lower = F.lower(F.col("key"))
    keep = F.lit(False)
    for ext in extensions:
        keep = keep | lower.endswith(ext.lower())
    return objects.where(keep)


def with_job_number(df: DataFrame, root: str, key_col: str = "key") -> DataFrame:
    """Attach the job number: the first folder below ``root``, however deep the key."""
    root = ensure_trailing_slash(root)
    rest = F.substring(F.col(key_col), len(root) + 1, 1 << 30)
    return df.withColumn(
        "job_number",
        F.when(
            F.col(key_col).startswith(root) & (F.instr(rest, "/") > 0),
            F.substring_index(rest, "/", 1),
        ),
    )


def _direct_sidecars(sidecars: DataFrame, bucket: str, root: str) -> DataFrame:
    """Decoded sidecars lying directly in a job folder, with their job prefix and name."""
    root = ensure_trailing_slash(root)
    decoded = read_sidecars(sidecars.where(F.col("bucket") == bucket))
    name = base_name(F.col("key"))
    prefix = F.expr("substring(key, 1, length(key) - length(substring_index(key, '/', -1)))")
    rest = F.substring(prefix, len(root) + 1, 1 << 30)
    return (
        decoded.withColumn("name", name)
        .withColumn("job_prefix", prefix)
        .where(F.col("key").startswith(root))
        .where(F.col("name").isin(JOB_DATA, URL_TXT))
        .where((F.length(rest) > 0) & (F.instr(rest, "/") == F.length(rest)))
        .withColumn("job_number", F.substring_index(rest, "/", 1))
    )


def parse_job_data(sidecars: DataFrame, bucket: str, root: str) -> DataFrame:
    """Parse each job's ``job_data.txt``: stripped line 1 is the URL, line 2 the id.

    Only files directly in a job folder, valid UTF-8 and non-empty, count. Lines split
    as Python's ``splitlines`` does; ``job_id`` is NULL when there is one line.
    """
    rows = _direct_sidecars(sidecars, bucket, root).where(
        (F.col("name") == JOB_DATA) & F.col("valid") & (F.length("text") > 0)
    )
    lines = split_lines(F.col("text"), 3)
    return rows.select(
        "job_number",
        py_strip(lines.getItem(0)).alias("job_url"),
        F.when(F.size(lines) > 1, py_strip(F.element_at(lines, 2))).alias("job_id"),
    )


def _sidecar_summary(sidecars: DataFrame, bucket: str, root: str) -> DataFrame:
    """One row per job prefix holding its direct job_data.txt and url.txt."""
    rows = _direct_sidecars(sidecars, bucket, root)
    is_jd = F.col("name") == JOB_DATA
    is_url = F.col("name") == URL_TXT
    return rows.groupBy("job_prefix").agg(
        F.max(is_jd.cast("int")).alias("has_jd"),
        F.max(F.when(is_jd, F.col("text"))).alias("jd_text"),
        F.max(F.when(is_jd, (~F.col("valid")).cast("int"))).alias("jd_bad"),
        F.max(is_url.cast("int")).alias("has_url"),
        F.max(F.when(is_url, F.col("text"))).alias("url_text"),
        F.max(F.when(is_url, (~F.col("valid")).cast("int"))).alias("url_bad"),
    )


def job_metadata_detail(jobs: DataFrame, sidecars: DataFrame, bucket: str, root: str) -> DataFrame:
    """Job URL and id with where they came from (``source``).

    A non-empty ``job_data.txt`` wins, even if it is only white space, and is parsed
    line by line. Otherwise ``url.txt`` is the URL, whole and unstripped, with no id.
    A consulted sidecar that is not UTF-8 leaves both fields NULL (``undecodable``).
    """
    s = _sidecar_summary(sidecars, bucket, root)
    j = jobs.join(s, "job_prefix", "left")
    jd_used = (F.col("has_jd") == 1) & (F.coalesce(F.col("jd_bad"), F.lit(0)) == 0) & (
        F.length(F.col("jd_text")) > 0
    )
    jd_broken = (F.col("has_jd") == 1) & (F.col("jd_bad") == 1)
    url_broken = (F.col("has_url") == 1) & (F.col("url_bad") == 1)
    lines = split_lines(F.col("jd_text"), 3)
    source = (
        F.when(jd_broken, "undecodable")
        .when(jd_used, "job_data")
        .when(url_broken, "undecodable")
        .when(F.col("has_url") == 1, "url_txt")
        .otherwise("none")
    )
    return j.select(
        "job_prefix",
        "job_number",
        source.alias("source"),
        F.when(source == "job_data", py_strip(lines.getItem(0)))
        .when(source == "url_txt", F.col("url_text"))
        .alias("job_url"),
        F.when(
            (source == "job_data") & (F.size(lines) > 1), py_strip(F.element_at(lines, 2))
        ).alias("job_id"),
    )


def job_metadata(jobs: DataFrame, sidecars: DataFrame, bucket: str, root: str) -> DataFrame:
    """``job_number, job_url, job_id`` for every job, jobs without images included."""
    return job_metadata_detail(jobs, sidecars, bucket, root).select("job_number", "job_url", "job_id")


def job_metadata_failures(jobs: DataFrame, sidecars: DataFrame, bucket: str, root: str) -> DataFrame:
    """Failure rows for jobs whose sidecar could not be decoded as UTF-8."""
    detail = job_metadata_detail(jobs, sidecars, bucket, root)
    return detail.where(F.col("source") == "undecodable").select(
        F.col("job_prefix").alias("image_name"),
        "job_number",
        F.lit("job metadata sidecar is not valid UTF-8").alias("error"),
    )


def image_objects(listing: DataFrame, bucket: str, root: str, extensions=DEFAULT_IMAGE_EXTENSIONS) -> DataFrame:
    """Image objects of every job: listing, then non-content and extension filters."""
    return filter_images(drop_non_content(list_objects(listing, bucket, root)), extensions)


def image_manifest(
    listing: DataFrame,
    sidecars: DataFrame,
    bucket: str,
    root: str,
    extensions=DEFAULT_IMAGE_EXTENSIONS,
    max_jobs: int | None = None,
) -> DataFrame:
    """Every image of every job with its object metadata and its job's URL and id."""
    jobs = limit_jobs(list_jobs(listing, bucket, root), max_jobs)
    meta = job_metadata(jobs, sidecars, bucket, root)
    images = image_objects(listing, bucket, root, extensions)
    if max_jobs:
        images = images.join(jobs.select("job_number"), "job_number", "left_semi")
    return images.join(meta, "job_number", "left").select(
        "bucket", "key", "etag", "size", "last_modified", "job_number", "job_url", "job_id"
    )


def limit_jobs(jobs: DataFrame, n: int | None) -> DataFrame:
    """The first ``n`` jobs in listing order (UTF-8 byte order of ``job_prefix``).

    ``None`` or 0 means no limit and a negative ``n`` gives no jobs. The result has at
    most ``n`` rows, so it is broadcast when ``n`` is at most ``BROADCAST_JOB_LIMIT``;
    larger limits are left to the planner.
    """
    if not n:
        return jobs
    if n < 0:
        return jobs.limit(0)
    first = jobs.orderBy("job_prefix").limit(n)
    return F.broadcast(first) if n <= BROADCAST_JOB_LIMIT else first


def job_image_counts(jobs: DataFrame, manifest: DataFrame) -> DataFrame:
    """Images per job (0 for jobs without images) plus a total row with NULL job."""
    counts = manifest.groupBy("job_number").agg(F.count(F.lit(1)).alias("n"))
    per_job = jobs.select("job_number").join(counts, "job_number", "left").select(
        "job_number", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("images")
    )
    return per_job.rollup("job_number").agg(F.sum("images").cast("long").alias("images"))


def job_metadata_audit(jobs: DataFrame, sidecars: DataFrame, bucket: str, root: str) -> DataFrame:
    """Where each job's metadata came from, what is missing, and stray sidecars.

    ``stray_sidecars`` counts sidecar keys deeper in the job's sub-folders, which the
    metadata rules ignore (stale copies such as ``<job>/Before/job_data.txt``).
    """
    root_s = ensure_trailing_slash(root)
    detail = job_metadata_detail(jobs, sidecars, bucket, root)
    rest = F.substring(F.col("key"), len(root_s) + 1, 1 << 30)
    stray = (
        sidecars.where((F.col("bucket") == bucket) & F.col("key").startswith(root_s))
        .where(base_name(F.col("key")).isin(JOB_DATA, URL_TXT))
        .withColumn("_rest", rest)
        .where(F.size(F.split(F.col("_rest"), "/")) > 2)
        .select(F.substring_index(F.col("_rest"), "/", 1).alias("job_number"))
        .groupBy("job_number")
        .agg(F.count(F.lit(1)).alias("stray"))
    )
    return detail.join(stray, "job_number", "left").select(
        "job_number",
        "source",
        (F.col("job_url").isNull() | (F.col("job_url") == "")).alias("no_url"),
        (F.col("job_id").isNull() | (F.col("job_id") == "")).alias("no_id"),
        F.coalesce(F.col("stray"), F.lit(0)).cast("long").alias("stray_sidecars"),
    )


def same_bytes_objects(manifest: DataFrame) -> DataFrame:
    """Images stored more than once with identical bytes, found by content ETag alone.

    Only single-part ETags (32 hex digits) identify content; multipart and empty ones
    are ignored. ETags held by one key (most of them at scale) are dropped by a count
    aggregate, whose partial counts are all that cross its shuffle; keys are collected
    only for the shared ETags, whose rows a semi-join keeps. The ``keys`` array is, by
    definition, as large as its group.
    """
    single = manifest.where(F.col("etag").rlike("^[0-9a-fA-F]{32}$")).withColumn("etag", F.lower("etag"))
    shared = single.groupBy("etag").agg(F.count(F.lit(1)).alias("objects")).where(F.col("objects") >= 2)
    return (
        single.join(shared.select("etag"), "etag", "left_semi")
        .groupBy("etag")
        .agg(
            F.count(F.lit(1)).alias("objects"),
            F.sum("size").cast("long").alias("total_size"),
            F.array_sort(F.collect_list("key")).alias("keys"),
        )
    )
