"""Explicit schemas of every stored table, so nothing is ever type-inferred on read."""

from pyspark.sql.types import (
    BinaryType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _text(*names):
    return [StructField(n, StringType()) for n in names]


# Hash columns of an index row in the order the index stores them (sorted by name).
BASIC_HASH_COLUMNS = ["h_flip_hash", "original_hash", "v_flip_hash"]
ADVANCED_HASH_COLUMNS = [
    "b_0_9_hash",
    "b_1_1_hash",
    "c_0_9_hash",
    "c_1_1_hash",
    "h_flip_hash",
    "original_hash",
    "rot_m5_hash",
    "rot_5_hash",
    "v_flip_hash",
    "zoom_10_hash",
]
INDEX_META_COLUMNS = ["image_name", "job_number", "job_id", "job_url"]

LISTING = StructType(
    _text("bucket", "key", "etag")
    + [StructField("size", LongType()), StructField("last_modified", TimestampType())]
)
SIDECARS = StructType(_text("bucket", "key") + [StructField("content", BinaryType())])
OBJECT_BYTES = StructType(
    _text("bucket", "key", "etag") + [StructField("content", BinaryType())]
)
SEEN_STATE = StructType(_text("key", "etag"))
HASH_INDEX = StructType(
    _text(*INDEX_META_COLUMNS, *ADVANCED_HASH_COLUMNS) + [StructField("line_no", LongType())]
)
HASH_INDEX_TEXT = StructType(_text(*INDEX_META_COLUMNS, *ADVANCED_HASH_COLUMNS, "line_no"))
LINK_STATE = StructType(_text("key", "url", "generated_at", "expires_at"))
LINK_INDEX = StructType(_text("image_name", "presigned_url", "generated_at", "expires_at"))
LEGACY_HASHES = StructType(
    _text(
        "filename",
        "filepath",
        "original_hash",
        "h_flip_hash",
        "v_flip_hash",
        "rotated_m5_degrees_hash",
        "rotated_5_degrees_hash",
        "zoomed_5_percent_hash",
        "jpeg_compression_hash",
        "brightness_0_9x_hash",
        "brightness_1_1x_hash",
        "contrast_0_9x_hash",
        "contrast_1_1x_hash",
    )
)
FETCH_FAILURES = StructType(_text("image_name", "job_number", "error"))

FOLDER_IMAGES = StructType([StructField("filepath", StringType()), StructField("content", BinaryType())])

TABLES = {
    "folder_images": FOLDER_IMAGES,
    "listing": LISTING,
    "sidecars": SIDECARS,
    "object_bytes": OBJECT_BYTES,
    "seen_state": SEEN_STATE,
    "hash_index": HASH_INDEX,
    "link_state": LINK_STATE,
    "link_index": LINK_INDEX,
    "legacy_hashes": LEGACY_HASHES,
    "fetch_failures": FETCH_FAILURES,
}
