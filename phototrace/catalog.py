"""Runnable jobs over a folder of stored tables.

Each function takes a session and the folder holding the stored tables
(``listing``, ``sidecars``, ``object_bytes``, ``seen_state``, ``hash_index``,
``link_state``, ``link_index``, ``legacy_hashes``, ``fetch_failures``, each a
``<name>.parquet``) and returns a DataFrame. Jobs that write (index builds, link
refreshes, exports) write into a fresh folder under the session's shared work folder
(``spark.checkpoint.dir``) and return what they wrote, read back.

Deployment settings are the module constants below; every function also accepts
them as keyword arguments.
"""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phototrace.functions.hashes import parse_hash
from phototrace.operators import duplicates, images, incremental, index, links, manifest, matching
from phototrace.operators.key_filter import possible_rows
from phototrace.plans import indexing, runs
from phototrace.plans import links as link_plans
from phototrace.schemas import HASH_INDEX_TEXT
from phototrace.session import new_run_dir
from phototrace.sources import listing as listing_src
from phototrace.sources import state as state_io
from phototrace.sources import tables
from phototrace.sources.sidecars import read_sidecars as decode_sidecars

log = logging.getLogger(__name__)

BUCKET = "fieldphoto-archive-a2"
ROOT = "site-photos/"
REGION = "ap-southeast-2"
EXPIRY_DAYS = 7
THRESHOLD = 5
# The instant links are judged and issued at; fixed so that runs are reproducible.
AS_OF = datetime(2025, 1, 10, tzinfo=timezone.utc)
# Dummy credentials: the signed URLs point at an invented host and grant nothing.
ACCESS_KEY = "FAKEKEYEXAMPLE"
SECRET_KEY = "fake-secret-for-tests"
PROBE_PREFIX = "/mnt/field-photos/incoming/"
STORED_PREFIX = "/mnt/field-photos/reference/"
SCAN_FOLDER = "site-photos/000000/"


def _t(spark: SparkSession, d: str, name: str) -> DataFrame:
    return tables.read_table(spark, d, name)


def link_settings(bucket: str = BUCKET) -> link_plans.LinkSettings:
    """Signing settings of the catalog's link jobs (dummy credentials, see above)."""
    return link_plans.LinkSettings(bucket=bucket, region=REGION, access_key=ACCESS_KEY, secret_key=SECRET_KEY, expiry_days=EXPIRY_DAYS)


def _manifest(spark, d, bucket=BUCKET, root=ROOT, max_jobs=None) -> DataFrame:
    return manifest.image_manifest(_t(spark, d, "listing"), _t(spark, d, "sidecars"), bucket, root, max_jobs=max_jobs)


def _jobs(spark, d, bucket=BUCKET, root=ROOT) -> DataFrame:
    return listing_src.list_jobs(_t(spark, d, "listing"), bucket, root)


def _compacted(spark, d) -> DataFrame:
    return index.compact_index(_t(spark, d, "hash_index"))


def _inputs(spark, d) -> indexing.IndexInputs:
    return indexing.IndexInputs(
        listing=_t(spark, d, "listing"),
        sidecars=_t(spark, d, "sidecars"),
        object_bytes=_t(spark, d, "object_bytes"),
        seen_state=_t(spark, d, "seen_state"),
        hash_index=_t(spark, d, "hash_index"),
        fetch_failures=_t(spark, d, "fetch_failures"),
    )


def _stored_images(spark, d) -> DataFrame:
    """Stored image bytes as ``image_name, content``, worked on where they are read unless the table is small."""
    stored = _t(spark, d, "object_bytes").select(F.col("key").alias("image_name"), "content")
    return images.widely_read(stored, stored, "image_name")


def _stored_once(spark, df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a new run folder and read back, so that what follows may read it twice."""
    path = f"{new_run_dir(spark, label)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


# ---------------------------------------------------------------- listing and manifest


def list_jobs(spark, d, bucket=BUCKET, root=ROOT):
    """Job folders directly under the root: ``job_prefix, job_number``."""
    return _jobs(spark, d, bucket, root)


def list_objects(spark, d, bucket=BUCKET, root=ROOT):
    """Every object under a job folder with cleaned ETag, size and time."""
    return listing_src.list_objects(_t(spark, d, "listing"), bucket, root).select("job_number", "key", "etag", "size", "last_modified")


def drop_non_content(spark, d, bucket=BUCKET, root=ROOT):
    """Listing entries that are content (no sidecars, placeholders, macOS files)."""
    objs = listing_src.list_objects(_t(spark, d, "listing"), bucket, root)
    return manifest.drop_non_content(objs).select("key", "job_number")


def filter_images(spark, d, bucket=BUCKET, root=ROOT):
    """Content entries whose extension marks an image."""
    return manifest.image_objects(_t(spark, d, "listing"), bucket, root).select("key", "job_number")


def with_job_number(spark, d, bucket=BUCKET, root=ROOT):
    """Each image with the job it belongs to, however deep it lies: ``image_name, job_number``."""
    imgs = manifest.image_objects(_t(spark, d, "listing"), bucket, root).select("key")
    return manifest.with_job_number(imgs, root).select(F.col("key").alias("image_name"), "job_number")


def read_sidecars(spark, d):
    """Sidecar objects decoded as UTF-8: ``key, text, valid``."""
    return decode_sidecars(_t(spark, d, "sidecars")).select("key", "text", "valid")


def parse_job_data(spark, d, bucket=BUCKET, root=ROOT):
    """Job URL and id parsed from each job's ``job_data.txt``."""
    return manifest.parse_job_data(_t(spark, d, "sidecars"), bucket, root)


def job_metadata(spark, d, bucket=BUCKET, root=ROOT):
    """Each job's URL and id from its sidecars.

    Jobs whose sidecar is not UTF-8 get a failure row appended to a failure log in the
    run folder.
    """
    jobs, sidecars = _jobs(spark, d, bucket, root), _t(spark, d, "sidecars")
    failures = manifest.job_metadata_failures(jobs, sidecars, bucket, root)
    tables.append_table(failures, f"{new_run_dir(spark, 'job-metadata')}/fetch_failures.csv")
    return manifest.job_metadata(jobs, sidecars, bucket, root)


def job_metadata_audit(spark, d, bucket=BUCKET, root=ROOT):
    """Where each job's metadata came from and what is missing."""
    return manifest.job_metadata_audit(_jobs(spark, d, bucket, root), _t(spark, d, "sidecars"), bucket, root)


def image_manifest(spark, d, bucket=BUCKET, root=ROOT):
    """Every image of every job with object metadata and job URL and id."""
    return _manifest(spark, d, bucket, root)


def limit_jobs(spark, d, n=10, bucket=BUCKET, root=ROOT):
    """Manifest rows of the first ``n`` jobs in listing order."""
    return _manifest(spark, d, bucket, root, max_jobs=n) if n else _manifest(spark, d, bucket, root)


def job_image_counts(spark, d, bucket=BUCKET, root=ROOT):
    """Images per job (zero included) and a total row."""
    return manifest.job_image_counts(_jobs(spark, d, bucket, root), _manifest(spark, d, bucket, root))


def same_bytes_objects(spark, d, bucket=BUCKET, root=ROOT):
    """Images stored more than once with identical bytes, by content ETag."""
    return manifest.same_bytes_objects(_manifest(spark, d, bucket, root))


def scan_image_dir(spark, d, bucket=BUCKET, folder=SCAN_FOLDER):
    """Images lying directly in one folder."""
    return listing_src.scan_image_dir(_t(spark, d, "listing"), bucket, folder)


def stat_objects(spark, d, bucket=BUCKET):
    """For every indexed key, whether the object is still listed and its metadata."""
    keys = index.index_keys(_t(spark, d, "hash_index")).distinct()
    return listing_src.stat_objects(keys, _t(spark, d, "listing"), bucket)


# ---------------------------------------------------------------- change detection and fetch


def changed_objects(spark, d, bucket=BUCKET, root=ROOT):
    """Manifest images new or changed since the stored state."""
    return incremental.changed_objects(_manifest(spark, d, bucket, root), _t(spark, d, "seen_state")).select("key", "etag", "job_number")


def _todo(spark, d, bucket=BUCKET, root=ROOT):
    todo = incremental.changed_objects(_manifest(spark, d, bucket, root), _t(spark, d, "seen_state"))
    return _stored_once(spark, todo, "todo")


def fetch_content(spark, d, bucket=BUCKET, root=ROOT):
    """Stored bytes of every image that needs hashing; missing bytes are marked."""
    return incremental.fetch_from_table(_todo(spark, d, bucket, root), _t(spark, d, "object_bytes"), bucket).select(
        F.col("key").alias("image_name"), "job_number", "content", F.col("fetch_error").alias("error")
    )


def _decoded(spark, d, bucket=BUCKET, root=ROOT):
    """The to-do images with ``error``: null where the stored bytes decode. Bytes are decoded where they are read."""
    todo = _todo(spark, d, bucket, root)
    objects = incremental.stored_objects(_t(spark, d, "object_bytes"), bucket)
    read = images.widely_read(possible_rows(objects, "key", todo), objects, "key")
    checked = images.decode_errors(read).dropDuplicates(["key"]).withColumn("found", F.lit(True))
    missing = F.when(F.col("found").isNull(), "object not found: no stored bytes for key")
    return todo.join(checked, "key", "left").withColumn("error", F.coalesce(missing, F.col("error"))).drop("found")


def processed_objects(spark, d, bucket=BUCKET, root=ROOT):
    """Key and ETag of to-do images that decode and have an ETag."""
    return _decoded(spark, d, bucket, root).where(F.col("error").isNull() & (F.col("etag") != "")).select("key", "etag")


def route_failures(spark, d, bucket=BUCKET, root=ROOT):
    """Failure rows of the to-do images whose bytes are missing or do not decode.

    The rows are also appended to a failure log in the run folder.
    """
    failures = _decoded(spark, d, bucket, root).where(F.col("error").isNotNull()).select(
        F.col("key").alias("image_name"), "job_number", "error"
    )
    run = new_run_dir(spark, "route_failures")
    failures.write.parquet(f"{run}/batch")
    batch = spark.read.parquet(f"{run}/batch")
    tables.append_table(_t(spark, d, "fetch_failures"), f"{run}/failures.csv")
    tables.append_table(batch, f"{run}/failures.csv")
    return batch


def upsert_seen(spark, d, bucket=BUCKET, root=ROOT):
    """The seen state after recording every image processed in this run."""
    processed = _stored_once(spark, processed_objects(spark, d, bucket, root), "processed")
    return incremental.upsert_seen(_t(spark, d, "seen_state"), processed)


def failure_report(spark, d):
    """Attempts and distinct error texts per failing image."""
    return incremental.failure_report(_t(spark, d, "fetch_failures"))


# ---------------------------------------------------------------- stored index


def read_index(spark, d):
    """The stored index read with a fixed all-text schema (line_no as a number)."""
    return tables.read_index(spark, tables.table_path(d, "hash_index"))


def index_keys(spark, d):
    """Image keys of the stored index, repeats kept."""
    return index.index_keys(_t(spark, d, "hash_index"))


def compact_hash_index(spark, d):
    """Latest row of each image, written sorted by name to a new location."""
    stored = _t(spark, d, "hash_index")
    out = f"{new_run_dir(spark, 'compact')}/hash_index.parquet"
    removed = index.write_compacted(stored, out)
    log.info("compaction removed %d duplicate rows", removed)
    return spark.read.parquet(out)


def sorted_export(spark, d):
    """The compacted index as written in name order, read back in that order."""
    out = f"{new_run_dir(spark, 'export')}/hash_index.parquet"
    index.sorted_export(_t(spark, d, "hash_index")).write.parquet(out)
    return spark.read.parquet(out).orderBy("image_name")


def convert_index_to_csv(spark, d):
    """The stored index converted to CSV with a header and read back as text."""
    out = f"{new_run_dir(spark, 'convert')}/hash_index.csv"
    written = tables.convert_format(spark, tables.table_path(d, "hash_index"), out)
    log.info("converted %d rows to %s", written, out)
    return tables.read_csv(spark, out, HASH_INDEX_TEXT)


def write_table(spark, d):
    """The link index written as CSV (chosen by suffix) and read back unchanged."""
    stored = _t(spark, d, "link_index")
    out = tables.write_table(stored, f"{new_run_dir(spark, 'write')}/link_index.csv")
    return tables.read_csv(spark, out, stored.schema)


def append_table(spark, d):
    """The failure log after appending the run's fetch errors to it."""
    log_path = f"{new_run_dir(spark, 'append')}/fetch_failures.csv"
    existing = _t(spark, d, "fetch_failures")
    tables.append_table(existing, log_path)
    batch = existing.where(F.col("error").startswith("fetch error"))
    tables.append_table(batch, log_path)
    return tables.read_csv_log(spark, log_path, existing.schema)


def to_index_rows(spark, d):
    """Wide index rows from one map of hashes per image, as a hashing job reports them."""
    latest = _compacted(spark, d)
    names = [c.removesuffix("_hash") for c in index.hash_columns(latest)]
    entries = F.array(*[F.struct(F.lit(n).alias("name"), F.col(f"{n}_hash").alias("text")) for n in names])
    hashes = F.map_from_entries(F.filter(entries, lambda e: e["text"].isNotNull()))
    return index.flatten_hashes(latest.select("image_name", "job_number", "job_id", "job_url", hashes.alias("hashes")), names)


def unpivot_hashes(spark, d):
    """One row per stored index row and valid hash column."""
    return index.unpivot_hashes(_t(spark, d, "hash_index"), ["image_name", "line_no"])


def validate_index(spark, d):
    """Stored rows with problems: ``line_no, image_name, problems``.

    The whole rows go to a quarantine table in the run folder, all others to a clean one.
    """
    stored = _t(spark, d, "hash_index")
    run = new_run_dir(spark, "validate")
    checked = index.with_problems(stored)
    sound = F.size("problems") == 0
    checked.where(~sound).write.parquet(f"{run}/quarantine")
    checked.where(sound).drop("problems").write.parquet(f"{run}/clean")
    return spark.read.parquet(f"{run}/quarantine").select("line_no", "image_name", "problems")


def mixed_recipe_rows(spark, d):
    """Rows per job and hashing recipe in the compacted index."""
    return index.mixed_recipe_rows(_compacted(spark, d))


def stale_index_rows(spark, d, bucket=BUCKET, root=ROOT):
    """Images whose object changed or disappeared since it was hashed: ``image_name, line_no, status``."""
    objs = manifest.image_objects(_t(spark, d, "listing"), bucket, root)
    return index.stale_index_rows(_compacted(spark, d), objs, _t(spark, d, "seen_state"))


def exact_duplicate_groups(spark, d):
    return index.exact_duplicate_groups(_compacted(spark, d))


def hot_hash_values(spark, d):
    return index.hot_hash_values(_compacted(spark, d))


def approx_distinct_images_per_job(spark, d):
    return index.approx_distinct_images_per_job(_compacted(spark, d))


def index_near_duplicates(spark, d, threshold=THRESHOLD):
    return duplicates.index_near_duplicates(_compacted(spark, d), threshold)


def cross_job_duplicates(spark, d, threshold=THRESHOLD):
    return duplicates.cross_job_duplicates(_compacted(spark, d), threshold)


def job_duplicate_report(spark, d, threshold=THRESHOLD):
    return duplicates.job_duplicate_report(_compacted(spark, d), threshold)


def duplicate_clusters(spark, d, threshold=THRESHOLD):
    return duplicates.duplicate_clusters(_compacted(spark, d), threshold)


def approx_near_duplicate_pairs(spark, d, threshold=THRESHOLD):
    return duplicates.near_duplicate_pairs(_compacted(spark, d), threshold)


def score_matches(spark, d, reference="8000000000000000"):
    """Every valid original hash scored against a reference hash (the placeholder)."""
    rows = index.unpivot_hashes(_t(spark, d, "hash_index"), ["image_name", "line_no"], ["original_hash"])
    scored = rows.withColumn("other_hash", parse_hash(F.lit(reference)))
    return matching.score_matches(scored).select("image_name", "line_no", "distance", "similarity", "match_level")


# ---------------------------------------------------------------- matching the legacy tables


def _legacy_sides(spark, d):
    legacy = _t(spark, d, "legacy_hashes")
    probe = legacy.where(F.col("filepath").startswith(PROBE_PREFIX))
    stored = legacy.where(F.col("filepath").startswith(STORED_PREFIX))
    return probe, stored


def hamming_join(spark, d, threshold=THRESHOLD):
    probe, stored = _legacy_sides(spark, d)
    return matching.hamming_join(probe, stored, threshold).select(
        "test_filepath", "test_filename", "db_filepath", "db_filename", "test_hash_key", "db_hash_key",
        "match_level", "distance", "similarity",
    )


def exact_hash_join(spark, d):
    probe, stored = _legacy_sides(spark, d)
    return matching.exact_hash_join(probe, stored).select(
        "test_filepath", "test_filename", "db_filepath", "db_filename", "test_hash_key", "db_hash_key",
        "match_level", "distance", "similarity",
    )


def best_match_per_probe(spark, d, threshold=THRESHOLD):
    return matching.best_match_per_probe(*_legacy_sides(spark, d), threshold)


def match_image_folder(spark, d, threshold=THRESHOLD):
    """Photo files of the job folders on disk, matched against the stored legacy table.

    Every file named like an image is expanded into eleven variants and average-hashed where
    it is read, so only hashes leave the task. Files that are no images have no match.
    """
    named = F.lower(F.substring_index("filepath", ".", -1)).isin([e.lstrip(".") for e in listing_src.DEFAULT_IMAGE_EXTENSIONS])
    files = _t(spark, d, "folder_images").where(named)
    hashed = images.hash_images(files, images.LEGACY, "ahash").where(F.col("error").isNull())
    probe = hashed.select("filepath", F.substring_index("filepath", "/", -1).alias("filename"), *[images.hash_column(v) for v in images.LEGACY])
    _, stored = _legacy_sides(spark, d)
    return matching.hamming_join(_stored_once(spark, probe, "folder-hashes"), stored, threshold)


def match_new_images_to_index(spark, d, bucket=BUCKET, root=ROOT, threshold=THRESHOLD):
    """Hash this run's new or changed images and match them against the stored index."""
    settings = indexing.IndexSettings(bucket=bucket, root=root)
    hashed = indexing.hash_todo(_todo(spark, d, bucket, root), _t(spark, d, "object_bytes"), settings, f"{new_run_dir(spark, 'new-images')}/slices")
    probe = hashed.where("error is null").select("image_name", "job_number", *[images.hash_column(v) for v in images.BASIC])
    stored = _compacted(spark, d).select("image_name", "job_number", *[c for c in _t(spark, d, "hash_index").columns if c.endswith("_hash")])
    ids = ("image_name", "job_number")
    return matching.hamming_join(_stored_once(spark, probe, "new-hashes"), stored, threshold, ids, ids)


# ---------------------------------------------------------------- image variants and hashes


def _gray_rasters(spark, d):
    return images.decode_rasters(_stored_images(spark, d), size=None, gray_only=True).where(F.col("error").isNull()).drop("error")


def _normalized(spark, d):
    return images.decode_rasters(_stored_images(spark, d), size=(256, 256), gray_only=False)


def normalize_images(spark, d):
    """Decodable stored images at 256 x 256 gray; undecodable ones go to a failure log."""
    run = new_run_dir(spark, "normalize")
    _normalized(spark, d).write.parquet(f"{run}/rasters")
    out = spark.read.parquet(f"{run}/rasters")
    failures = out.where(F.col("error").isNotNull()).select("image_name", F.lit(None).cast("string").alias("job_number"), "error")
    tables.append_table(failures, f"{run}/failures.csv")
    return out.where(F.col("error").isNull()).select("image_name", "width", "height", "pixels")


def flip_variants(spark, d):
    return images.expand_variants(_gray_rasters(spark, d), ["original", "h_flip", "v_flip"])


def brightness_variants(spark, d):
    return images.expand_variants(_gray_rasters(spark, d), ["b_0.9", "b_1.1"])


def contrast_variants(spark, d):
    return images.expand_variants(_gray_rasters(spark, d), ["c_0.9", "c_1.1"])


def rotate_variants(spark, d):
    rasters = _normalized(spark, d).where(F.col("error").isNull()).drop("error")
    return images.expand_variants(rasters, ["rot_-5", "rot_5"])


def zoom_variants(spark, d):
    rasters = _normalized(spark, d).where(F.col("error").isNull()).drop("error")
    return images.expand_variants(rasters, ["zoom_10"])


def recompress_variants(spark, d):
    rasters = _normalized(spark, d).where(F.col("error").isNull()).drop("error")
    return images.expand_variants(rasters, ["jpeg_compression"])


def export_variants(spark, d):
    return images.export_variants(flip_variants(spark, d)).select("image_name", "variant", "png", "pixels_back")


def phash_images(spark, d):
    """DCT hashes of each gray stored image and its flips, at the image's own size."""
    hashed = images.hash_images(
        _stored_images(spark, d), images.BASIC, "phash", size=None, sampler="nearest", gray_only=True
    )
    return hashed.where(F.col("error").isNull()).select("image_name", "original_hash", "h_flip_hash", "v_flip_hash")


def ahash_images(spark, d):
    """Average hashes of each gray stored image and its flips, at its own size."""
    hashed = images.hash_images(
        _stored_images(spark, d), images.BASIC, "ahash", size=None, sampler="nearest", gray_only=True
    )
    return hashed.where(F.col("error").isNull()).select(
        F.substring_index("image_name", "/", -1).alias("filename"), F.col("image_name").alias("filepath"),
        "original_hash", "h_flip_hash", "v_flip_hash",
    )


# ---------------------------------------------------------------- index runs


def _build(spark, d, mode, full_rebuild=False, bucket=BUCKET, root=ROOT):
    run = new_run_dir(spark, f"build-{mode}")
    settings = indexing.IndexSettings(bucket=bucket, root=root, mode=mode)
    inputs = _inputs(spark, d)
    result = indexing.build_index(spark, inputs, settings, run, f"{run}/fetch_failures.csv", full_rebuild=full_rebuild)
    return result, runs.current_index(spark, inputs, settings, result)


def build_hash_index(spark, d, bucket=BUCKET, root=ROOT):
    """Incremental basic-mode run; returns the de-duplicated index it leaves."""
    return _build(spark, d, "basic", bucket=bucket, root=root)[1]


def build_hash_index_advanced(spark, d, bucket=BUCKET, root=ROOT):
    """Incremental advanced-mode run (ten hashes per new image)."""
    return _build(spark, d, "advanced", bucket=bucket, root=root)[1]


def rebuild_hash_index(spark, d, bucket=BUCKET, root=ROOT):
    """Full rebuild ignoring stored state and index."""
    return _build(spark, d, "basic", full_rebuild=True, bucket=bucket, root=root)[1]


def resume_hash_index(spark, d, bucket=BUCKET, root=ROOT, slice_size=500):
    """Incremental run that stores its hashes in slices of at most ``slice_size`` images, to go on from after a stop."""
    run = new_run_dir(spark, "resume")
    settings = indexing.IndexSettings(bucket=bucket, root=root, mode="basic", slice_size=slice_size)
    inputs = _inputs(spark, d)
    result = indexing.build_index(spark, inputs, settings, run, f"{run}/fetch_failures.csv")
    return runs.current_index(spark, inputs, settings, result)


# ---------------------------------------------------------------- links


def _keys(spark, d):
    return links.distinct_keys(_t(spark, d, "hash_index"))


def links_due(spark, d, as_of=AS_OF):
    return links.links_due(_keys(spark, d), _t(spark, d, "link_state"), as_of, EXPIRY_DAYS)


def link_status_report(spark, d, as_of=AS_OF):
    return links.link_status_report(_keys(spark, d), _t(spark, d, "link_state"), as_of, EXPIRY_DAYS)


def sign_links(spark, d, as_of=AS_OF, bucket=BUCKET):
    due = links.links_due(_keys(spark, d), _t(spark, d, "link_state"), as_of, EXPIRY_DAYS)
    s = link_settings(bucket)
    return links.sign_links(due, as_of, EXPIRY_DAYS, s.endpoint_url(), s.region, s.access_key, s.secret_key)


def keep_latest(spark, d):
    return links.keep_latest_links(_t(spark, d, "link_index"))


def merge_links(spark, d):
    new = links.state_as_links(_t(spark, d, "link_state"))
    return links.merge_links(_t(spark, d, "link_index"), new)


def upsert_link_state(spark, d, as_of=AS_OF, bucket=BUCKET):
    """Link state after recording the links issued for every due key."""
    issued = _stored_once(spark, sign_links(spark, d, as_of, bucket), "issued")
    return links.upsert_link_state(_t(spark, d, "link_state"), issued)


def carry_over_links(spark, d):
    """A missing CSV link index created from its Parquet sibling."""
    target = f"{new_run_dir(spark, 'carry')}/link_index.csv"
    return link_plans.carry_over_links(spark, target, tables.table_path(d, "link_index"))


def refresh_links(spark, d, as_of=AS_OF, bucket=BUCKET):
    """Renew due links for the stored index; returns the merged link index."""
    run = new_run_dir(spark, "links")
    result = link_plans.refresh_links(
        spark, _t(spark, d, "hash_index"), _t(spark, d, "link_state"), _t(spark, d, "link_index"), as_of, link_settings(bucket), run
    )
    return result.index(spark)


def _main_run(spark, d, as_of=AS_OF, bucket=BUCKET, root=ROOT):
    run = new_run_dir(spark, "main")
    return runs.run_index_and_links(
        spark, _inputs(spark, d), indexing.IndexSettings(bucket=bucket, root=root), _t(spark, d, "link_state"),
        _t(spark, d, "link_index"), as_of, link_settings(bucket), run, f"{run}/fetch_failures.csv",
    )


def run_index_and_links(spark, d, as_of=AS_OF, bucket=BUCKET, root=ROOT):
    """Index build, then link refresh over the new index; returns the link index."""
    return _main_run(spark, d, as_of, bucket, root).links.index(spark)


def run_summary(spark, d, as_of=AS_OF, bucket=BUCKET, root=ROOT):
    """One row of counts for a main run."""
    run = _main_run(spark, d, as_of, bucket, root)
    return runs.run_summary(spark, run, _t(spark, d, "hash_index").count(), _t(spark, d, "link_state"), as_of, EXPIRY_DAYS)


# ---------------------------------------------------------------- state documents


def seen_state_io(spark, d):
    """Seen state saved as a table and loaded back."""
    path = f"{new_run_dir(spark, 'seen')}/seen_state"
    state_io.save_state(_t(spark, d, "seen_state"), path)
    return state_io.load_seen_state(spark, path)


def link_state_io(spark, d):
    """Link state saved as a table and loaded back."""
    path = f"{new_run_dir(spark, 'linkstate')}/link_state"
    state_io.save_state(_t(spark, d, "link_state"), path)
    return state_io.load_link_state(spark, path)

