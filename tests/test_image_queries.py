"""Image queries over stored bytes against a direct computation of each rule."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from phototrace import catalog
from phototrace.operators import images
from tests import plain_codecs as codecs


def stored_gray(folder: str) -> dict[str, np.ndarray]:
    out = {}
    for row in pq.read_table(f"{folder}/object_bytes.parquet").to_pylist():
        try:
            img = codecs.decode(row["content"])
        except codecs.DecodeError:
            continue
        if img.ndim == 3:
            if not (np.array_equal(img[:, :, 0], img[:, :, 1]) and np.array_equal(img[:, :, 1], img[:, :, 2])):
                continue
            img = img[:, :, 0]
        out[row["key"]] = img
    return out


def sample(p: np.ndarray, n: int) -> np.ndarray:
    h, w = p.shape
    return np.array([[p[(y * h) // n][(x * w) // n] for x in range(n)] for y in range(n)], dtype=np.float64)


def bits_to_hex(bits) -> str:
    v = 0
    for b in bits:
        v = (v << 1) | int(b)
    return f"{v:016x}"


def phash_rule(q: np.ndarray) -> str:
    c = np.zeros((8, 8))
    for u in range(8):
        for v in range(8):
            total = 0.0
            for y in range(32):
                cy = math.cos(math.pi * u * (2 * y + 1) / 64)
                total += cy * float(np.dot(q[y], np.cos(math.pi * v * (2 * np.arange(32) + 1) / 64)))
            c[u, v] = round(total, 6)
    s = np.sort(c.reshape(-1))
    med = (s[31] + s[32]) / 2
    return bits_to_hex((c > med).reshape(-1))


def ahash_rule(q: np.ndarray) -> str:
    return bits_to_hex((q > q.mean()).reshape(-1))


@pytest.fixture(scope="module")
def gray(sf0001):
    return stored_gray(sf0001)


def test_phash_images(spark, sf0001, gray):
    got = {r.image_name: (r.original_hash, r.h_flip_hash, r.v_flip_hash) for r in catalog.phash_images(spark, sf0001).collect()}
    assert set(got) == set(gray)
    for name, p in gray.items():
        q = sample(p, 32)
        assert got[name] == (phash_rule(q), phash_rule(q[:, ::-1]), phash_rule(q[::-1])), name


def test_ahash_images(spark, sf0001, gray):
    got = {r.filepath: r for r in catalog.ahash_images(spark, sf0001).collect()}
    assert set(got) == set(gray)
    for name, p in gray.items():
        q = sample(p, 8)
        r = got[name]
        assert r.filename == name.rsplit("/", 1)[-1]
        assert (r.original_hash, r.h_flip_hash, r.v_flip_hash) == (ahash_rule(q), ahash_rule(q[:, ::-1]), ahash_rule(q[::-1]))


def _variants(df):
    return {(r.image_name, r.variant): r for r in df.collect()}


def test_flip_brightness_contrast(spark, sf0001, gray):
    flips = _variants(catalog.flip_variants(spark, sf0001))
    bright = _variants(catalog.brightness_variants(spark, sf0001))
    contrast = _variants(catalog.contrast_variants(spark, sf0001))
    assert len(flips) == 3 * len(gray) and len(bright) == 2 * len(gray) and len(contrast) == 2 * len(gray)
    for name, p in gray.items():
        h, w = p.shape
        def px(r):
            assert (r.width, r.height) == (w, h)
            return np.frombuffer(r.pixels, np.uint8).reshape(h, w)
        assert np.array_equal(px(flips[(name, "original")]), p)
        assert np.array_equal(px(flips[(name, "h_flip")]), p[:, ::-1])
        assert np.array_equal(px(flips[(name, "v_flip")]), p[::-1])
        for f, key in ((0.9, "b_0.9"), (1.1, "b_1.1")):
            want = np.array([[min(255, math.floor(int(v) * f)) for v in row] for row in p], np.uint8)
            assert np.array_equal(px(bright[(name, key)]), want)
        m = math.floor(float(p.mean()) + 0.5)
        for f, key in ((0.9, "c_0.9"), (1.1, "c_1.1")):
            want = np.array([[min(255, max(0, math.trunc(m + f * (int(v) - m)))) for v in row] for row in p], np.uint8)
            assert np.array_equal(px(contrast[(name, key)]), want)


def test_export_round_trip(spark, sf0001):
    rows = catalog.export_variants(spark, sf0001).collect()
    flips = _variants(catalog.flip_variants(spark, sf0001))
    assert len(rows) == len(flips)
    for r in rows:
        assert r.png.startswith(codecs.PNG_SIGNATURE)
        assert r.pixels_back == flips[(r.image_name, r.variant)].pixels


def test_normalize_and_failures(spark, sf0001):
    rows = catalog.normalize_images(spark, sf0001).collect()
    decodable = 0
    for row in pq.read_table(f"{sf0001}/object_bytes.parquet").to_pylist():
        try:
            codecs.decode(row["content"])
            decodable += 1
        except codecs.DecodeError:
            pass
    assert len(rows) == decodable
    assert all(r.width == 256 and r.height == 256 and len(r.pixels) == 65536 for r in rows)


def test_rasters_leave_a_task_in_small_batches():
    schema = pa.schema([("image_name", pa.string()), ("pixels", pa.binary())])
    rows = ({"image_name": str(i), "pixels": bytes(1 << 20)} for i in range(20))
    batches = list(images._small_batches(rows, schema))
    assert sum(b.num_rows for b in batches) == 20
    assert max(b.nbytes for b in batches) <= images.BATCH_BYTES + (1 << 20)
