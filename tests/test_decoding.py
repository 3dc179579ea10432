"""Images of every format decode in the JVM; damaged ones give a reason and harm no other."""

from __future__ import annotations

import struct

import numpy as np
import pytest
from pyspark.sql import functions as F

from phototrace import catalog
from phototrace.functions import pixels
from phototrace.functions.rasters import decoded, encode_png_gray, raster
from phototrace.operators.images import decode_rasters, hash_images

SCHEMA = "image_name string, content binary"


def encoded(spark, raster: np.ndarray, kind: str) -> bytes:
    """The gray raster in a format that the JVM writes."""
    jvm = spark.sparkContext._jvm
    image = jvm.javax.imageio.ImageIO.read(jvm.java.io.ByteArrayInputStream(encode_png_gray(raster)))
    out = jvm.java.io.ByteArrayOutputStream()
    assert jvm.javax.imageio.ImageIO.write(image, kind, out)
    return bytes(out.toByteArray())


def encode_bmp(picture: np.ndarray) -> bytes:
    """An (h, w, 3) raster as a 24-bit BMP."""
    height, width = picture.shape[:2]
    lines = np.zeros((height, -(-width * 3 // 4) * 4), np.uint8)
    lines[:, : width * 3] = picture[::-1, :, ::-1].reshape(height, -1)
    return struct.pack("<2sIIIIiiHHIIiiII", b"BM", 54 + lines.size, 0, 54, 40, width, height, 1, 24, 0, lines.size, 0, 0, 0, 0) + lines.tobytes()


@pytest.fixture(scope="module")
def blocks():
    return np.kron(np.random.default_rng(4).integers(0, 256, (8, 8), dtype=np.uint8), np.ones((8, 8), np.uint8))


def test_every_format_gives_the_same_picture(spark, blocks):
    rows = [(kind, encoded(spark, blocks, kind)) for kind in ("png", "jpg", "bmp", "gif")]
    for r in decode_rasters(spark.createDataFrame(rows, SCHEMA)).collect():
        found = np.frombuffer(r.pixels, np.uint8).reshape(r.height, r.width).astype(int)
        assert found.shape == blocks.shape
        assert np.abs(found - blocks).mean() < {"png": 0.01, "bmp": 0.01}.get(r.image_name, 6), r.image_name
    hashes = {r.original_hash for r in hash_images(spark.createDataFrame(rows, SCHEMA)).where("image_name != 'gif'").collect()}
    assert len(hashes) == 1


def test_damaged_images_become_failures(spark, blocks):
    # Images cut off in their headers or pixels, made for this test.
    rows = [("empty", b""), ("gone", None), ("page", b"<error/>")]
    for kind in ("png", "jpg", "bmp", "gif"):
        whole = encoded(spark, blocks, kind)
        cuts = [12, 25, 60, *(len(whole) * share // 100 for share in (30, 50, 75, 90, 97))]
        rows += [(f"{kind} {size}", whole[:size]) for size in cuts] + [(f"{kind} whole", whole)]
    found = {r.image_name: r for r in hash_images(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == len(rows)
    assert {name for name, r in found.items() if r.error is None} == {f"{kind} whole" for kind in ("png", "jpg", "bmp", "gif")}
    assert all((r.original_hash is None) == (r.error is not None) for r in found.values())


def test_large_photos_are_resized_where_they_are_decoded(spark):
    random = np.random.default_rng(6)
    photo = np.kron(random.integers(0, 256, (60, 45, 3), dtype=np.uint8), np.ones((9, 11, 1), np.uint8))
    gray = np.repeat(photo[:, :, :1], 3, axis=2)
    rows = [("colour", 256, 256, photo), ("gray", 256, 256, gray), ("tall", 20, 700, photo), ("small", 600, 600, photo)]
    for name, width, height, picture in rows:
        content = spark.createDataFrame([(encode_bmp(picture),)], "content binary")
        found = raster(bytes(content.select(decoded(spark, F.col("content"), (width, height))).first()[0]))
        expected = picture if name == "small" else pixels.resize(picture, width, height)
        assert np.array_equal(found, expected[:, :, 0] if name == "gray" else expected), name


def test_photo_files_on_disk_match_their_stored_copies(spark, sf0001):
    found = catalog.match_image_folder(spark, sf0001).collect()
    assert len({r.test_filepath for r in found}) >= 5
    assert {r.db_filepath.split("/")[3] for r in found} == {"reference"}
    assert min(r.distance for r in found) == 0 and max(r.distance for r in found) <= catalog.THRESHOLD
