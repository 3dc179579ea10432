"""Upkeep of the hash index: flattening, de-duplication, unpivoting and checks.

The index is an append-only table: every run appends rows, so one image can have
several rows. "Keep latest" picks one row per image with an aggregation
(``max_by``) rather than a window, so a heavily repeated image is reduced map-side
before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phototrace.functions.hashes import hash_hex, is_hash_text, parse_hash
from phototrace.schemas import ADVANCED_HASH_COLUMNS, BASIC_HASH_COLUMNS


def hash_columns(df: DataFrame) -> list[str]:
    """Columns holding hashes: every column whose name ends in ``_hash``."""
    return [c for c in df.columns if c.endswith("_hash")]


def keep_latest(df: DataFrame, key: str, order: Column | str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` value.

    Rows whose key is NULL are dropped. The pick is an aggregation with map-side
    partial results, so a key repeated millions of times costs one row per partition
    in the shuffle.
    """
    cols = df.columns
    order_col = F.col(order) if isinstance(order, str) else order
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), order_col).alias("_row"))
        .select(*[F.col(f"_row.{c}").alias(c) for c in cols])
    )


def compact_index(index: DataFrame) -> DataFrame:
    """The latest row (largest ``line_no``) of every image, all text as stored."""
    return keep_latest(index, "image_name", "line_no")


def sorted_export(index: DataFrame) -> DataFrame:
    """The compacted index ordered by ``image_name`` (code point order)."""
    return compact_index(index).orderBy("image_name")


def write_compacted(index: DataFrame, path: str) -> int:
    """Write the compacted index sorted by name to ``path`` (a new location, never the
    input) and return how many duplicate rows were removed."""
    from pyspark.sql import Observation

    seen = Observation("index_rows")
    counted = index.observe(seen, F.count(F.lit(1)).alias("rows"), F.count("image_name").alias("named"))
    sorted_export(counted).write.mode("errorifexists").parquet(path)
    kept = index.sparkSession.read.parquet(path).count()
    return int(seen.get["named"]) - kept


def index_keys(index: DataFrame) -> DataFrame:
    """Image keys of an index as text; NULLs dropped, repeats and empty strings kept."""
    return index.where(F.col("image_name").isNotNull()).select(
        F.col("image_name").cast("string").alias("image_name")
    )


def unpivot_hashes(df: DataFrame, id_cols: list[str], hash_cols: list[str] | None = None) -> DataFrame:
    """One row per row and ``_hash`` column holding a valid hash.

    Output: ``id_cols``, ``hash_key`` (the column name), ``hash`` (signed long). Values
    that are not 16 hex digits are skipped silently.
    """
    hash_cols = hash_cols or hash_columns(df)
    pairs = F.array(
        *[F.struct(F.lit(c).alias("hash_key"), F.col(f"`{c}`").alias("text")) for c in hash_cols]
    )
    return (
        df.select(*id_cols, F.explode(pairs).alias("_h"))
        .where(is_hash_text(F.col("_h.text")))
        .select(*id_cols, F.col("_h.hash_key").alias("hash_key"), parse_hash(F.col("_h.text")).alias("hash"))
    )


def recipe_of(df: DataFrame) -> Column:
    """``basic`` when exactly the three basic hashes are present, ``advanced`` when all
    ten are, else ``other``."""
    extra = [c for c in ADVANCED_HASH_COLUMNS if c not in BASIC_HASH_COLUMNS]
    basic_present = F.lit(True)
    for c in BASIC_HASH_COLUMNS:
        basic_present = basic_present & F.col(c).isNotNull()
    extra_none = F.lit(True)
    extra_all = F.lit(True)
    for c in extra:
        extra_none = extra_none & F.col(c).isNull()
        extra_all = extra_all & F.col(c).isNotNull()
    return (
        F.when(basic_present & extra_all, "advanced")
        .when(basic_present & extra_none, "basic")
        .otherwise("other")
    )


def mixed_recipe_rows(compacted: DataFrame) -> DataFrame:
    """Index rows per job and hashing recipe, exposing basic and advanced rows mixed."""
    return compacted.groupBy("job_number", recipe_of(compacted).alias("recipe")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def with_problems(index: DataFrame) -> DataFrame:
    """Add ``problems`` to every stored row: sorted codes, none for a sound row.

    ``empty_name``; ``bad_hex:<column>`` for a hash that is not exactly 16 hex digits, an
    empty one included; ``missing_hash:<column>`` for a basic hash that is NULL; ``url_break``
    for a job URL with a line break.
    """
    checks = [(F.coalesce("image_name", F.lit("")) == "", "empty_name"), (F.col("job_url").rlike("[\r\n]"), "url_break")]
    checks += [(F.col(c).isNotNull() & ~is_hash_text(F.col(c)), f"bad_hex:{c}") for c in hash_columns(index)]
    checks += [(F.col(c).isNull(), f"missing_hash:{c}") for c in BASIC_HASH_COLUMNS]
    found = F.array(*[F.when(wrong, F.lit(code)) for wrong, code in checks])
    return index.withColumn("problems", F.array_sort(F.filter(found, lambda code: code.isNotNull())))


def flatten_hashes(records: DataFrame, hash_names: list[str]) -> DataFrame:
    """Wide index rows from ``image_name, job_number, job_id, job_url, hashes``.

    ``hashes`` maps hash names to text. There is one column ``<name>_hash`` per name, in the order
    given, NULL where an image lacks that hash. NULL job fields become empty strings.
    """
    fields = [F.coalesce(c, F.lit("")).alias(c) for c in ("job_number", "job_id", "job_url")]
    return records.select("image_name", *fields, *[F.try_element_at("hashes", F.lit(n)).alias(f"{n}_hash") for n in hash_names])


def stale_index_rows(compacted: DataFrame, objects: DataFrame, seen: DataFrame) -> DataFrame:
    """Index rows whose object changed since it was hashed, or is no longer listed.

    ``objects`` is the current image listing (``key, etag``), ``seen`` the state of
    hashed ETags (``key, etag``). Output: ``image_name, line_no, status``. An image is ``deleted``
    when it is not listed, and ``changed`` when its listed ETag is not the one in ``seen``; an
    image that ``seen`` lacks counts as changed.
    """
    listed = objects.select(F.col("key").alias("image_name"), F.col("etag").alias("listed_etag"), F.lit(True).alias("listed"))
    hashed = seen.select(F.col("key").alias("image_name"), F.col("etag").alias("hashed_etag"))
    rows = compacted.select("image_name", "line_no").join(listed, "image_name", "left").join(hashed, "image_name", "left")
    same = F.coalesce(F.col("listed_etag") == F.col("hashed_etag"), F.lit(False))
    status = F.when(F.col("listed").isNull(), "deleted").when(~same, "changed")
    return rows.select("image_name", "line_no", status.alias("status")).where("status is not null")


def original_hashes(compacted: DataFrame) -> DataFrame:
    """``image_name, job_number, hash`` for every valid ``original_hash``."""
    return compacted.where(is_hash_text(F.col("original_hash"))).select(
        "image_name", "job_number", parse_hash(F.col("original_hash")).alias("hash")
    )


def exact_duplicate_groups(compacted: DataFrame) -> DataFrame:
    """Images sharing exactly the same original hash, one row per shared value.

    Values held by a single image (most of them at scale) are dropped by a count
    aggregate, whose partial counts are all that cross its shuffle; names are
    collected only for the shared values, whose rows a semi-join keeps.
    """
    hashes = original_hashes(compacted)
    shared = hashes.groupBy("hash").agg(F.count(F.lit(1)).alias("images")).where(F.col("images") >= 2)
    return (
        hashes.join(shared.select("hash"), "hash", "left_semi")
        .groupBy("hash")
        .agg(
            F.count(F.lit(1)).alias("images"),
            F.array_sort(F.collect_list("image_name")).alias("image_names"),
        )
        .select(hash_hex(F.col("hash")).alias("hash"), "images", "image_names")
    )


def hot_hash_values(compacted: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` original-hash values held by the most images (ties: smaller hex)."""
    counts = (
        original_hashes(compacted)
        .groupBy("hash")
        .agg(F.count(F.lit(1)).alias("images"))
        .select(hash_hex(F.col("hash")).alias("hash"), "images")
    )
    top_rows = counts.orderBy(F.desc("images"), F.asc("hash")).limit(top)
    from pyspark.sql import Window

    w = Window.orderBy(F.desc("images"), F.asc("hash"))
    return top_rows.select(F.row_number().over(w).cast("int").alias("rank"), "hash", "images")


def approx_distinct_images_per_job(compacted: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Sketch estimate (HyperLogLog++) of distinct original-hash values per job."""
    return (
        original_hashes(compacted)
        .groupBy("job_number")
        .agg(F.approx_count_distinct("hash", rsd).cast("long").alias("distinct_hashes"))
    )
