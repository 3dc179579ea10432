"""Image operators: decode, normalise, expand variants and hash, inside executor tasks.

Each operator is a ``mapInArrow`` over Arrow record batches, so rows reach Python in
columnar batches (bounded by ``spark.sql.execution.arrow.maxRecordsPerBatch``) and
return the same way. Decoding and every variant of one image are computed in the same
task, so pixels never cross a shuffle; only hash text leaves the task.

Images are worked on where they are read, unless that would leave cores idle: then they are dealt
out anew (see ``widely_read``).
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, StringType, StructField, StructType

from phototrace.functions import perceptual, pixels, rasters as coded
from phototrace.session import default_parallelism, ship_package

# Rotated variants and their angles.
ROTATIONS = {"rot_-5": -5, "rot_5": 5, "rotated_-5_degrees": -5, "rotated_5_degrees": 5}

# Variant name -> transform of a gray raster. Every variant derives from the same
# normalised image; none is chained on another.
VARIANTS = {
    "original": lambda g: g,
    "h_flip": pixels.flip_lr,
    "v_flip": pixels.flip_tb,
    "rot_-5": lambda g: pixels.rotate(g, -5),
    "rot_5": lambda g: pixels.rotate(g, 5),
    "zoom_10": lambda g: pixels.zoom(g, 0.9),
    "b_0.9": lambda g: pixels.brightness(g, 0.9),
    "b_1.1": lambda g: pixels.brightness(g, 1.1),
    "c_0.9": lambda g: pixels.contrast(g, 0.9),
    "c_1.1": lambda g: pixels.contrast(g, 1.1),
    # Variants of the older folder-scan tool (average hashes).
    "rotated_-5_degrees": lambda g: pixels.rotate(g, -5),
    "rotated_5_degrees": lambda g: pixels.rotate(g, 5),
    "zoomed_5_percent": lambda g: pixels.zoom(g, 0.95),
    "jpeg_compression": lambda g: pixels.jpeg_roundtrip(g, 85),
    "brightness_0.9x": lambda g: pixels.brightness(g, 0.9),
    "brightness_1.1x": lambda g: pixels.brightness(g, 1.1),
    "contrast_0.9x": lambda g: pixels.contrast(g, 0.9),
    "contrast_1.1x": lambda g: pixels.contrast(g, 1.1),
}

BASIC = ["original", "h_flip", "v_flip"]
ADVANCED = BASIC + ["rot_-5", "rot_5", "zoom_10", "b_0.9", "b_1.1", "c_0.9", "c_1.1"]
LEGACY = [
    "original",
    "h_flip",
    "v_flip",
    "rotated_-5_degrees",
    "rotated_5_degrees",
    "zoomed_5_percent",
    "jpeg_compression",
    "brightness_0.9x",
    "brightness_1.1x",
    "contrast_0.9x",
    "contrast_1.1x",
]
MODES = {"basic": BASIC, "advanced": ADVANCED, "legacy": LEGACY}


def variants_for(mode: str) -> list[str]:
    if mode not in MODES:
        raise ValueError(f"unknown mode {mode!r}; expected one of {sorted(MODES)}")
    return MODES[mode]


def hash_column(variant: str) -> str:
    """Column name of a variant's hash: ``b_0.9`` -> ``b_0_9_hash``, ``rot_-5`` -> ``rot_m5_hash``."""
    return variant.replace(".", "_").replace("-", "m") + "_hash"


def index_hash_columns(variants: list[str]) -> list[str]:
    """Hash columns in index order: sorted by variant name (so ``rot_-5`` precedes
    ``rot_5``), then renamed."""
    return [hash_column(v) for v in sorted(variants)]


def spread(df: DataFrame, rows: int | None = None, rows_per_partition: int = 1000) -> DataFrame:
    """Spread rows over enough partitions for CPU-bound per-image work.

    Rows are hash-partitioned on their unique key (``key`` or ``image_name``), which is
    even for distinct keys and deterministic under task retries without the per-partition
    sort a round-robin repartition needs (costly for rows that carry image bytes).
    """
    spark = df.sparkSession
    if rows is None:
        rows = df.count()
    n = max(2 * default_parallelism(spark), math.ceil(rows / rows_per_partition))
    for key in ("key", "image_name"):
        if key in df.columns:
            return df.repartition(n, key)
    return df.repartition(n)


# A task of so few images ends soon, however many the others have.
SMALL_TASK = 200


def widely_read(rows: DataFrame, scanned: DataFrame, key: str) -> DataFrame:
    """``rows`` of the table ``scanned``, dealt out by ``key`` if the tasks that read the table would leave cores idle.

    That is so if there are fewer tasks than cores, or if a few tasks hold most rows: a file's row group is read by one
    task, however many splits the file has, and the wanted rows may lie in a few files. Rows of a large table in row
    groups of common size stay where they are.
    """
    cores = default_parallelism(rows.sparkSession)
    tasks = 2 * cores
    if scanned.rdd.getNumPartitions() >= cores:
        largest, total = rows.groupBy(F.spark_partition_id()).count().agg(F.max("count"), F.sum("count")).first()
        if not total or largest <= max(SMALL_TASK, total / (4 * cores)):
            return rows
        tasks = max(tasks, math.ceil(total / 1000))
    return rows.repartition(tasks, key)


def _passthrough(df: DataFrame, drop: set[str]) -> list[StructField]:
    return [f for f in df.schema.fields if f.name not in drop]


def _with_rasters(df: DataFrame, content_col: str, size: tuple[int, int] | None) -> DataFrame:
    return df.withColumn(content_col, coded.decoded(df.sparkSession, F.col(content_col), size))


# Pixels or encoded images that a task gathers before it hands them on.
BATCH_BYTES = 8 << 20


# Images that are hashed together.
STACK = 64


def _small_batches(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """``rows`` in record batches of about ``BATCH_BYTES`` of binary values at most.

    A batch that Spark hands over may hold thousands of small images, whose rasters together are many times larger.
    """
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(v) for v in row.values() if isinstance(v, bytes))
        if size >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(held, schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema=schema)


def _rows(batches: Iterable[pa.RecordBatch], *columns: str) -> Iterator[tuple]:
    """The values of ``columns`` row by row, each turned into a Python object only when its turn comes."""
    for batch in batches:
        for values in zip(*[batch.column(c) for c in columns]):
            yield tuple(v.as_py() for v in values)


def _reason(exc: Exception) -> str:
    return str(exc) if isinstance(exc, coded.DecodeError) else f"corrupt image data: {type(exc).__name__}"


def hash_images(
    df: DataFrame,
    variants: list[str] = BASIC,
    algorithm: str = "phash",
    size: tuple[int, int] | None = (256, 256),
    sampler: str = "lanczos",
    gray_only: bool = False,
    content_col: str = "content",
    hash_size: int = 8,
) -> DataFrame:
    """Hash every variant of every image; one output row per input row.

    Output: the input columns except ``content_col``, one hex hash column per variant
    and ``error`` (NULL on success; on failure the hash columns are NULL). With
    ``size`` the image is resized (bicubic) and then made gray, as for real photos;
    with ``size=None`` it is hashed at its own size and flips are applied to the
    reduced grid. ``gray_only`` drops images whose red, green and blue differ.
    ``hash_size`` sets the hash to ``hash_size`` squared bits; hashes wider than 64
    bits are hex text too, but the Hamming joins take 64-bit hashes only.
    """
    if hash_size < 2 or hash_size % 2:
        raise ValueError("hash_size must be an even number of at least 2")
    for v in variants:
        if v not in VARIANTS:
            raise ValueError(f"unknown variant {v!r}")
    hasher = perceptual.HASHERS[algorithm]
    grid = 4 * hash_size if algorithm == "phash" else hash_size
    bits = hash_size * hash_size

    def of_reduced(q):
        if algorithm == "phash":
            return perceptual.phash_of_reduced(q, hash_size)
        return perceptual.ahash_of_reduced(q)

    cols = [hash_column(v) for v in variants]
    keep = _passthrough(df, {content_col})
    schema = StructType(keep + [StructField(c, StringType()) for c in cols] + [StructField("error", StringType())])
    keep_names = [f.name for f in keep]
    out_names = keep_names + cols + ["error"]

    def hashed(contents: Iterable[bytes]) -> Iterator[tuple[int, list[int] | None, str | None]]:
        """Place, hashes and error of each image, without those that ``gray_only`` drops."""
        found, grays = {}, {}
        for i, content in enumerate(contents):
            try:
                img = coded.raster(content)
                if gray_only and img.ndim == 3:
                    continue
                if size is not None:
                    grays[i] = pixels.normalize(img, size[0], size[1])
                else:
                    q = perceptual.reduce(pixels.to_gray(img), grid, sampler)
                    found[i] = [of_reduced(VARIANTS[v](q)) for v in variants], None
            except Exception as exc:  # whatever is wrong with one image, the others go on
                found[i] = None, _reason(exc)
        turned = {v: pixels.rotate_stack(np.stack(list(grays.values())), ROTATIONS[v]) for v in variants if v in ROTATIONS and grays}
        for at, (i, gray) in enumerate(grays.items()):
            try:
                found[i] = [hasher(turned[v][at] if v in turned else VARIANTS[v](gray), sampler, hash_size) for v in variants], None
            except Exception as exc:
                found[i] = None, _reason(exc)
        return ((i, *found[i]) for i in sorted(found))

    def run(batches):
        for whole in batches:
            for start in range(0, whole.num_rows, STACK):
                batch = whole.slice(start, STACK)
                taken, hashes, errors = [], [], []
                for i, values, error in hashed(content for (content,) in _rows([batch], content_col)):
                    taken.append(i)
                    hashes.append([perceptual.to_hex(h, bits) for h in values] if values else [None] * len(cols))
                    errors.append(error)
                kept = batch.select(keep_names).take(pa.array(taken, pa.int64()))
                arrays = [pa.array([row[c] for row in hashes], pa.string()) for c in range(len(cols))]
                yield pa.RecordBatch.from_arrays([*kept.columns, *arrays, pa.array(errors, pa.string())], names=out_names)

    ship_package(df.sparkSession)
    return _with_rasters(df, content_col, size).mapInArrow(run, schema)


def decode_rasters(
    df: DataFrame,
    size: tuple[int, int] | None = None,
    gray_only: bool = True,
    name_col: str = "image_name",
    content_col: str = "content",
) -> DataFrame:
    """Decode stored bytes into 8-bit gray rasters: ``image_name, width, height, pixels, error``.

    With ``size`` the image is resized (bicubic) before gray conversion. With
    ``gray_only`` images whose channels differ give no row. Undecodable contents give
    a row with NULL pixels and the error text.
    """
    schema = StructType(
        [
            StructField("image_name", StringType()),
            StructField("width", IntegerType()),
            StructField("height", IntegerType()),
            StructField("pixels", BinaryType()),
            StructField("error", StringType()),
        ]
    )
    arrow_schema = _arrow_schema(schema)

    def rasters(batches):
        for name, content in _rows(batches, name_col, content_col):
            row = {"image_name": name}
            try:
                img = coded.raster(content)
                if gray_only and img.ndim == 3:
                    continue
                gray = pixels.normalize(img, *size) if size else pixels.to_gray(img)
                h, w = gray.shape
                row |= {"width": w, "height": h, "pixels": gray.tobytes()}
            except Exception as exc:  # whatever is wrong with one image, the others go on
                row["error"] = _reason(exc)
            yield row

    def run(batches):
        return _small_batches(rasters(batches), arrow_schema)

    ship_package(df.sparkSession)
    return _with_rasters(df, content_col, size).mapInArrow(run, schema)


def _raster(pixels_bytes: bytes, width: int, height: int) -> np.ndarray:
    return np.frombuffer(pixels_bytes, dtype=np.uint8).reshape(height, width)


def expand_variants(rasters: DataFrame, variants: list[str]) -> DataFrame:
    """One row per raster and variant: ``image_name, variant, width, height, pixels``."""
    for v in variants:
        if v not in VARIANTS:
            raise ValueError(f"unknown variant {v!r}")
    schema = StructType(
        [
            StructField("image_name", StringType()),
            StructField("variant", StringType()),
            StructField("width", IntegerType()),
            StructField("height", IntegerType()),
            StructField("pixels", BinaryType()),
        ]
    )
    arrow_schema = _arrow_schema(schema)

    def expanded(batches):
        for name, w, h, px in _rows(batches, "image_name", "width", "height", "pixels"):
            if px is None:
                continue
            g = _raster(px, w, h)
            for v in variants:
                out = VARIANTS[v](g)
                yield {"image_name": name, "variant": v, "width": out.shape[1], "height": out.shape[0], "pixels": out.tobytes()}

    def run(batches):
        return _small_batches(expanded(batches), arrow_schema)

    ship_package(rasters.sparkSession)
    return rasters.select("image_name", "width", "height", "pixels").mapInArrow(run, schema)


def export_variants(variant_rows: DataFrame) -> DataFrame:
    """Store each raster as a gray PNG and read it back: ``image_name, variant, png, pixels_back, width, height``."""
    schema = StructType([StructField("image_name", StringType()), StructField("variant", StringType()), StructField("png", BinaryType())])

    arrow_schema = _arrow_schema(schema)

    def encoded(batches):
        for name, variant, w, h, px in _rows(batches, "image_name", "variant", "width", "height", "pixels"):
            yield {"image_name": name, "variant": variant, "png": coded.encode_png_gray(_raster(px, w, h))}

    def run(batches):
        return _small_batches(encoded(batches), arrow_schema)

    ship_package(variant_rows.sparkSession)
    stored = variant_rows.select("image_name", "variant", "width", "height", "pixels").mapInArrow(run, schema)
    back = stored.withColumn("back", coded.decoded(variant_rows.sparkSession, F.col("png")))

    def side(at: int):
        return F.conv(F.hex(F.substring("back", at, 4)), 16, 10).cast("int")

    return back.select("image_name", "variant", "png", F.expr("substring(back, 10)").alias("pixels_back"), side(2).alias("width"), side(6).alias("height"))


def _arrow_schema(schema: StructType) -> pa.Schema:
    kinds = {StringType: pa.string(), IntegerType: pa.int32(), BinaryType: pa.binary()}
    fields = []
    for f in schema.fields:
        t = kinds.get(type(f.dataType))
        if t is None:
            from pyspark.sql.pandas.types import to_arrow_type

            t = to_arrow_type(f.dataType)
        fields.append(pa.field(f.name, t))
    return pa.schema(fields)


def decode_errors(df: DataFrame, content_col: str = "content") -> DataFrame:
    """The input columns except ``content_col`` plus ``error``: NULL when the bytes
    decode as an image, else why not. Pixels never leave the JVM."""
    found = coded.decoded(df.sparkSession, F.col(content_col), (1, 1))
    reason = F.when(F.hex(F.substring(found, 1, 1)) == "00", F.decode(F.substring(found, 2, 1000), "UTF-8"))
    return df.withColumn("error", reason).drop(content_col)
