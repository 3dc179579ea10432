"""Pixel kernels, codecs and hashes on small rasters built here."""

from __future__ import annotations

import hashlib
import struct
import zlib

import numpy as np
import pytest

from phototrace.functions import perceptual, pixels
from phototrace.operators.images import VARIANTS
from tests import plain_codecs as codecs


def md5_cells(family: int, mirror: bool = False) -> np.ndarray:
    cells = np.zeros((8, 8), np.uint8)
    for cy in range(8):
        for cx in range(8):
            x = 7 - cx if mirror else cx
            cells[cy, cx] = hashlib.md5(f"{family}:{x}:{cy}".encode()).digest()[0]
    return cells


def test_phash_and_ahash_known_values():
    cells = md5_cells(0)
    img = np.kron(cells, np.ones((4, 4), np.uint8))
    assert perceptual.to_hex(perceptual.phash(img, "nearest")) == "ed502754acaa32de"
    assert perceptual.to_hex(perceptual.phash(pixels.flip_lr(img), "nearest")) == "b8057200f9fb66ab"
    assert perceptual.to_hex(perceptual.phash(pixels.flip_tb(img), "nearest")) == "efaf27aaac513201"
    assert perceptual.to_hex(perceptual.ahash(cells, "nearest")) == "874284d1de68bb23"
    mirrored = np.kron(md5_cells(0, mirror=True), np.ones((4, 4), np.uint8))
    assert perceptual.to_hex(perceptual.phash(mirrored, "nearest")) == "b8057200f9fb66ab"


def test_uniform_images():
    flat = np.full((40, 56), 90, np.uint8)
    assert perceptual.to_hex(perceptual.phash(flat, "nearest")) == "8000000000000000"
    assert perceptual.to_hex(perceptual.ahash(flat, "nearest")) == "0000000000000000"
    norm = pixels.normalize(np.full((33, 47, 3), 90, np.uint8))
    assert norm.shape == (256, 256) and np.all(norm == 90)
    assert np.all(pixels.contrast(flat, 1.1) == flat)
    assert np.all(pixels.zoom(pixels.normalize(flat)) == 90)
    assert np.all(pixels.jpeg_roundtrip(pixels.normalize(flat)) == 90)


def _png(raw_rows: bytes, w: int, h: int, depth: int, ctype: int, interlace: int = 0, plte: bytes | None = None) -> bytes:
    def chunk(kind, body):
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF)

    out = codecs.PNG_SIGNATURE + chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, depth, ctype, 0, 0, interlace))
    if plte is not None:
        out += chunk(b"PLTE", plte)
    return out + chunk(b"IDAT", zlib.compress(raw_rows)) + chunk(b"IEND", b"")


def _filter_rows(img: np.ndarray, kind: int, bpp: int) -> bytes:
    """Encode rows with one PNG filter type (reference implementation of the spec)."""
    rows = img.reshape(img.shape[0], -1).astype(np.int64)
    out = bytearray()
    prior = np.zeros(rows.shape[1], np.int64)
    for row in rows:
        left = np.concatenate([np.zeros(bpp, np.int64), row[:-bpp]])
        upleft = np.concatenate([np.zeros(bpp, np.int64), prior[:-bpp]])
        if kind == 0:
            f = row
        elif kind == 1:
            f = row - left
        elif kind == 2:
            f = row - prior
        elif kind == 3:
            f = row - (left + prior) // 2
        else:
            p = left + prior - upleft
            pa, pb, pc = abs(p - left), abs(p - prior), abs(p - upleft)
            pred = np.where((pa <= pb) & (pa <= pc), left, np.where(pb <= pc, prior, upleft))
            f = row - pred
        out.append(kind)
        out += bytes((f % 256).astype(np.uint8))
        prior = row
    return bytes(out)


@pytest.mark.parametrize("kind", [0, 1, 2, 3, 4])
def test_png_filters_gray_and_rgb(kind):
    rng = np.random.default_rng(kind)
    gray = rng.integers(0, 256, (9, 13), dtype=np.uint8)
    assert np.array_equal(codecs.decode(_png(_filter_rows(gray, kind, 1), 13, 9, 8, 0)), gray)
    rgb = rng.integers(0, 256, (7, 5, 3), dtype=np.uint8)
    assert np.array_equal(codecs.decode(_png(_filter_rows(rgb, kind, 3), 5, 7, 8, 2)), rgb)


def test_png_palette_low_depth_and_sixteen_bit():
    pal = bytes([0, 0, 0, 255, 255, 255, 10, 20, 30, 40, 50, 60])
    idx = np.array([[0, 1, 2, 3], [3, 2, 1, 0]], np.uint8)
    packed = bytes([0, (0 << 6) | (1 << 4) | (2 << 2) | 3, 0, (3 << 6) | (2 << 4) | (1 << 2) | 0])
    out = codecs.decode(_png(packed, 4, 2, 2, 3, plte=pal))
    assert out.shape == (2, 4, 3) and tuple(out[0, 2]) == (10, 20, 30)
    wide = np.array([[0x1234, 0xFF00]], dtype=">u2")
    out16 = codecs.decode(_png(b"\x00" + wide.tobytes(), 2, 1, 16, 0))
    assert out16.tolist() == [[0x12, 0xFF]]


def test_png_interlaced_matches_plain():
    rng = np.random.default_rng(7)
    img = rng.integers(0, 256, (11, 10), dtype=np.uint8)
    passes = [(0, 0, 8, 8), (4, 0, 8, 8), (0, 4, 4, 8), (2, 0, 4, 4), (0, 2, 2, 4), (1, 0, 2, 2), (0, 1, 1, 2)]
    raw = b""
    for x0, y0, dx, dy in passes:
        sub = img[y0::dy, x0::dx]
        if sub.size:
            raw += _filter_rows(sub, 0, 1)
    assert np.array_equal(codecs.decode(_png(raw, 10, 11, 8, 0, interlace=1)), img)


def test_png_encoder_round_trip_and_damage():
    rng = np.random.default_rng(3)
    img = rng.integers(0, 256, (17, 23), dtype=np.uint8)
    png = codecs.encode_png_gray(img)
    assert np.array_equal(codecs.decode(png), img)
    with pytest.raises(codecs.DecodeError):
        codecs.decode(png[: len(png) // 2])
    with pytest.raises(codecs.DecodeError):
        codecs.decode(b"")
    with pytest.raises(codecs.DecodeError):
        codecs.decode(b"<error><code>NoSuchKey</code></error>")
    with pytest.raises(codecs.DecodeError, match="JPEG"):
        codecs.decode(b"\xff\xd8\xff\xe0" + b"\x00" * 20)


def _bmp24(img: np.ndarray, top_down: bool = False) -> bytes:
    h, w, _ = img.shape
    row = ((24 * w + 31) // 32) * 4
    body = bytearray()
    order = range(h) if top_down else range(h - 1, -1, -1)
    for y in order:
        line = img[y][:, ::-1].tobytes()
        body += line + b"\x00" * (row - len(line))
    header = struct.pack("<2sIHHI", b"BM", 54 + len(body), 0, 0, 54)
    dib = struct.pack("<IiiHHIIiiII", 40, w, -h if top_down else h, 1, 24, 0, len(body), 2835, 2835, 0, 0)
    return header + dib + bytes(body)


@pytest.mark.parametrize("top_down", [False, True])
def test_bmp_decodes_like_png(top_down):
    rng = np.random.default_rng(11)
    gray = rng.integers(0, 256, (6, 7), dtype=np.uint8)
    rgb = np.repeat(gray[:, :, None], 3, axis=2)
    bmp = codecs.decode(_bmp24(rgb, top_down))
    png = codecs.decode(codecs.encode_png_gray(gray))
    assert np.array_equal(pixels.to_gray(bmp), png)
    assert np.array_equal(pixels.normalize(bmp), pixels.normalize(png))
    with pytest.raises(codecs.DecodeError):
        codecs.decode(_bmp24(rgb, top_down)[:-10])


def _gif(indices: np.ndarray, palette: bytes) -> bytes:
    """A GIF whose LZW stream resets before every pixel, so codes stay 9 bits wide."""
    h, w = indices.shape
    min_code = 8
    clear = 1 << min_code
    codes = []
    for v in indices.reshape(-1):
        codes += [clear, int(v)]
    codes.append(clear + 1)
    bits = 0
    nbits = 0
    data = bytearray()
    for c in codes:
        bits |= c << nbits
        nbits += 9
        while nbits >= 8:
            data.append(bits & 0xFF)
            bits >>= 8
            nbits -= 8
    if nbits:
        data.append(bits & 0xFF)
    blocks = b"".join(bytes([len(data[i : i + 255])]) + bytes(data[i : i + 255]) for i in range(0, len(data), 255))
    head = b"GIF89a" + struct.pack("<HHBBB", w, h, 0xF7, 0, 0) + palette.ljust(768, b"\x00")
    frame = b"\x2c" + struct.pack("<HHHHB", 0, 0, w, h, 0) + bytes([min_code]) + blocks + b"\x00"
    return head + frame + b"\x3b"


def test_gif_first_frame():
    rng = np.random.default_rng(5)
    idx = rng.integers(0, 256, (5, 6), dtype=np.uint8)
    palette = bytes(v for i in range(256) for v in (i, i, i))
    out = codecs.decode(_gif(idx, palette))
    assert np.array_equal(pixels.to_gray(out), idx)


def test_variant_laws():
    rng = np.random.default_rng(1)
    g = rng.integers(0, 256, (20, 30), dtype=np.uint8)
    assert np.array_equal(pixels.flip_lr(pixels.flip_lr(g)), g)
    assert np.array_equal(pixels.flip_tb(pixels.flip_tb(g)), g)
    dark = pixels.brightness(g, 0.9)
    assert np.all(dark <= g) and np.all(pixels.brightness(np.zeros_like(g), 1.1) == 0)
    assert np.array_equal(pixels.brightness(g, 1.1), np.minimum(255, np.floor(g * 1.1)).astype(np.uint8))
    m = int(np.floor(g.mean() + 0.5))
    want = np.clip(np.trunc(m + 0.9 * (g.astype(float) - m)), 0, 255).astype(np.uint8)
    assert np.array_equal(pixels.contrast(g, 0.9), want)
    rot = pixels.rotate(pixels.normalize(g), 5)
    assert rot.shape == (256, 256) and rot[0, 0] == 128
    assert np.array_equal(pixels.rotate(g, 0), g)


def test_jpeg_roundtrip_is_close_and_lossy():
    rng = np.random.default_rng(2)
    g = pixels.normalize(np.kron(rng.integers(0, 256, (8, 8), dtype=np.uint8), np.ones((8, 8), np.uint8)))
    out = pixels.jpeg_roundtrip(g, 85)
    assert out.shape == g.shape
    err = np.abs(out.astype(int) - g.astype(int))
    assert err.mean() < 6 and err.max() > 0
    assert perceptual.ahash(out) == perceptual.ahash(g) or bin(perceptual.ahash(out) ^ perceptual.ahash(g)).count("1") <= 4


def test_same_raster_in_three_formats_hashes_alike():
    rng = np.random.default_rng(21)
    gray = np.kron(rng.integers(0, 256, (6, 9), dtype=np.uint8), np.ones((5, 5), np.uint8))
    palette = bytes(v for i in range(256) for v in (i, i, i))
    decoded = [
        codecs.decode(codecs.encode_png_gray(gray)),
        codecs.decode(_bmp24(np.repeat(gray[:, :, None], 3, axis=2))),
        codecs.decode(_gif(gray, palette)),
    ]
    hashes = {perceptual.phash(pixels.normalize(d)) for d in decoded}
    assert len(hashes) == 1


def test_wider_hashes():
    rng = np.random.default_rng(4)
    g = pixels.normalize(np.kron(rng.integers(0, 256, (8, 8), dtype=np.uint8), np.ones((6, 6), np.uint8)))
    wide = perceptual.phash(g, hash_size=16)
    assert len(perceptual.to_hex(wide, 256)) == 64
    assert len(perceptual.to_hex(perceptual.ahash(g, hash_size=12), 144)) == 36
    assert perceptual.phash(g) == perceptual.phash(g, hash_size=8)


def centre_of_light(gray: np.ndarray) -> tuple[float, float]:
    """Row and column of what is brighter than mid gray, counted from the middle of the raster."""
    light = np.maximum(gray.astype(float) - 128, 0)
    rows, columns = np.indices(gray.shape)
    return tuple((light * at).sum() / light.sum() - (side - 1) / 2 for at, side in zip((rows, columns), gray.shape))


def test_rotation_turns_counter_clockwise_and_zoom_moves_outwards():
    spot = np.full((64, 64), 128, np.uint8)
    spot[30:34, 50:54] = 255  # right of the middle, 20 pixels away
    row, column = centre_of_light(spot)
    assert (row, column) == (0, 20)
    for name, sign in (("rot_5", -1), ("rot_-5", 1)):
        row, column = centre_of_light(VARIANTS[name](spot))
        assert abs(row - sign * 20 * np.sin(np.radians(5))) < 0.2 and abs(column - 20 * np.cos(np.radians(5))) < 0.2
    for name, kept in (("zoom_10", 57), ("zoomed_5_percent", 60)):  # of 64 pixels, from the offset (64 - kept) // 2
        row, column = centre_of_light(VARIANTS[name](spot))
        first = (64 - kept) // 2
        for found, place in ((row, 31.5), (column, 51.5)):
            assert abs(found - ((place - first + 0.5) * 64 / kept - 0.5 - 31.5)) < 0.2


def test_resampling_leaves_out_most_of_the_matrix():
    img = np.random.default_rng(7).integers(0, 256, (230, 230), dtype=np.uint8)
    matrix = pixels.resample_matrix(230, 256, "lanczos")
    across = np.clip(np.floor(img @ matrix.T + 0.5), 0, 255)
    assert np.array_equal(pixels.resize(img, 256, 256, "lanczos"), np.clip(np.floor(matrix @ across + 0.5), 0, 255))
    assert sum(weights.size for _, _, weights in pixels._resample_blocks(230, 256, "lanczos")) < matrix.size / 8


def test_rotation_in_blocks_weighs_the_nearest_sixteen_pixels():
    img = np.random.default_rng(8).integers(0, 256, (150, 170), dtype=np.uint8)
    turned = pixels.rotate(img, 5)
    for y, x in ((75, 85), (20, 30), (149, 84), (140, 150)):
        dx, dy, angle = x + 0.5 - 85, y + 0.5 - 75, np.radians(5)
        u, v = np.cos(angle) * dx - np.sin(angle) * dy + 84.5, np.sin(angle) * dx + np.cos(angle) * dy + 74.5
        if not (-0.5 <= u < 169.5 and -0.5 <= v < 149.5):
            assert turned[y, x] == 128
            continue
        near = [(int(np.floor(v)) + j, int(np.floor(u)) + i) for j in range(-1, 3) for i in range(-1, 3)]
        total = sum(pixels._bicubic(np.float64(v - r)) * pixels._bicubic(np.float64(u - c)) * img[np.clip(r, 0, 149), np.clip(c, 0, 169)] for r, c in near)
        assert abs(int(turned[y, x]) - np.clip(total, 0, 255)) <= 0.51


def test_images_rotated_in_a_stack_look_as_if_rotated_alone():
    rng = np.random.default_rng(9)
    for shape in ((70, 5, 9), (3, 150, 170), (1, 256, 256)):
        stack = rng.integers(0, 256, shape, dtype=np.uint8)
        stack[0] = 77
        for degrees in (-5, 5):
            assert np.array_equal(pixels.rotate_stack(stack, degrees), np.stack([pixels.rotate(img, degrees) for img in stack]))


def test_large_images_are_rotated_without_weights_for_a_stack(monkeypatch):
    stack = np.random.default_rng(10).integers(0, 256, (2, 40, 30), dtype=np.uint8)
    expected = pixels.rotate_stack(stack, 5)
    monkeypatch.setattr(pixels, "MOST_STACKED_PIXELS", 1199)
    monkeypatch.setattr(pixels, "_stack_plan", None)
    assert np.array_equal(pixels.rotate_stack(stack, 5), expected)
