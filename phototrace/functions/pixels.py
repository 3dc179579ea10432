"""Raster kernels: gray conversion, resampling and the variant transforms.

All functions take and return ``uint8`` NumPy arrays. Resampling is separable and
written as matrix products (rows, then columns), rounding to 8 bits after each
pass, with the filter widened when shrinking so that downsizing averages instead of
aliasing.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np


def to_gray(img: np.ndarray) -> np.ndarray:
    """ITU-R 601 luma ``0.299 R + 0.587 G + 0.114 B``, rounded (fixed point)."""
    if img.ndim == 2:
        return img
    rgb = img.astype(np.uint32)
    luma = (rgb[:, :, 0] * 19595 + rgb[:, :, 1] * 38470 + rgb[:, :, 2] * 7471 + 0x8000) >> 16
    return luma.astype(np.uint8)


def _bicubic(x: np.ndarray) -> np.ndarray:
    a = -0.5
    x = np.abs(x)
    return np.where(
        x < 1.0,
        ((a + 2.0) * x - (a + 3.0)) * x * x + 1.0,
        np.where(x < 2.0, (((x - 5.0) * x + 8.0) * x - 4.0) * a, 0.0),
    )


def _sinc(x: np.ndarray) -> np.ndarray:
    return np.sinc(x)


def _lanczos(x: np.ndarray) -> np.ndarray:
    return np.where(np.abs(x) < 3.0, _sinc(x) * _sinc(x / 3.0), 0.0)


def _box(x: np.ndarray) -> np.ndarray:
    return np.where((x >= -0.5) & (x < 0.5), 1.0, 0.0)


_FILTERS = {"bicubic": (_bicubic, 2.0), "lanczos": (_lanczos, 3.0), "box": (_box, 0.5)}


@lru_cache(maxsize=256)
def resample_matrix(in_size: int, out_size: int, kind: str) -> np.ndarray:
    """Dense (out_size x in_size) weight matrix of a resampling filter."""
    fn, support = _FILTERS[kind]
    scale = in_size / out_size
    fscale = max(scale, 1.0)
    width = support * fscale
    centers = (np.arange(out_size) + 0.5) * scale
    src = np.arange(in_size) + 0.5
    w = fn((src[None, :] - centers[:, None]) / fscale)
    lo = np.floor(centers - width + 0.5)[:, None]
    hi = np.floor(centers + width + 0.5)[:, None]
    idx = np.arange(in_size)[None, :]
    w = np.where((idx >= lo) & (idx < hi), w, 0.0)
    total = w.sum(axis=1, keepdims=True)
    total[total == 0] = 1.0
    return w / total


# Output samples that are computed together. They need few of the input samples, so most of the matrix is left out.
RESAMPLE_BLOCK = 16


@lru_cache(maxsize=256)
def _resample_blocks(in_size: int, out_size: int, kind: str) -> list[tuple[slice, slice, np.ndarray]]:
    """The resampling matrix in blocks of rows: output samples, the input samples that they depend on, and the weights."""
    matrix = resample_matrix(in_size, out_size, kind)
    blocks = []
    for start in range(0, out_size, RESAMPLE_BLOCK):
        rows = slice(start, min(start + RESAMPLE_BLOCK, out_size))
        used = np.flatnonzero(matrix[rows].any(axis=0))
        columns = slice(int(used[0]), int(used[-1]) + 1)
        blocks.append((rows, columns, np.ascontiguousarray(matrix[rows, columns])))
    return blocks


def _round8(a: np.ndarray) -> np.ndarray:
    a = a + 0.5
    return np.clip(a, 0, 255, out=a).astype(np.uint8)


def resize(img: np.ndarray, width: int, height: int, kind: str = "bicubic") -> np.ndarray:
    """Resize to (width, height) ignoring aspect ratio; same size is a copy."""
    h, w = img.shape[:2]
    planes = img[None] if img.ndim == 2 else img.transpose(2, 0, 1)
    out = planes
    if w != width:
        lines, across = out.astype(np.float64), np.empty((len(out), h, width))
        for to, of, weights in _resample_blocks(w, width, kind):
            across[:, :, to] = lines[:, :, of] @ weights.T
        out = _round8(across)
    if h != height:
        lines, down = out.astype(np.float64), np.empty((len(out), height, width))
        for to, of, weights in _resample_blocks(h, height, kind):
            down[:, to] = weights @ lines[:, of]
        out = _round8(down)
    out = out[0] if img.ndim == 2 else out.transpose(1, 2, 0)
    return np.array(out, dtype=np.uint8, copy=True)


def normalize(img: np.ndarray, width: int = 256, height: int = 256) -> np.ndarray:
    """Resize first (bicubic), then convert to 8-bit gray."""
    return to_gray(resize(img, width, height, "bicubic"))


def flip_lr(img: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(img[:, ::-1])


def flip_tb(img: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(img[::-1])


# Pixels that are rotated together, few enough for their sums and weights to stay in the processor's cache.
ROTATION_BLOCK = 16384


@lru_cache(maxsize=32)
def _rotation_plan(h: int, w: int, degrees: float):
    """Blocks of output pixels, each with their source positions and the bicubic weights of their 16 taps; and the pixels to fill.

    A position is that of a pixel's first tap in the image with two more pixels on every side.
    """
    theta = math.radians(degrees)
    cos_t, sin_t = math.cos(theta), math.sin(theta)
    yy, xx = np.mgrid[0:h, 0:w].astype(np.float64)
    dx = xx + 0.5 - w / 2.0
    dy = yy + 0.5 - h / 2.0
    sx = cos_t * dx - sin_t * dy + w / 2.0
    sy = sin_t * dx + cos_t * dy + h / 2.0
    outside = ~((sx >= 0) & (sx < w) & (sy >= 0) & (sy < h))
    u, v = sx - 0.5, sy - 0.5
    x0, y0 = np.floor(u).astype(np.int64), np.floor(v).astype(np.int64)
    tx, ty = u - x0, v - y0
    first = ((np.clip(y0, -1, h - 1) + 1) * (w + 4) + np.clip(x0, -1, w - 1) + 1).ravel()
    weight = np.stack([(_bicubic(ty - j) * _bicubic(tx - i)).ravel() for j in range(-1, 3) for i in range(-1, 3)]).astype(np.float32)
    blocks = [slice(start, start + ROTATION_BLOCK) for start in range(0, h * w, ROTATION_BLOCK)]
    return [(block, first[block].copy(), np.ascontiguousarray(weight[:, block])) for block in blocks], outside


def rotate(img: np.ndarray, degrees: float, fill: int = 128) -> np.ndarray:
    """Rotate counter-clockwise about the centre on the same canvas, bicubic.

    Output pixels whose source lies outside the image take ``fill``.
    """
    h, w = img.shape
    blocks, outside = _rotation_plan(h, w, float(degrees))
    flat = np.pad(img, 2, mode="edge").astype(np.float32).ravel()
    taps = [flat[j * (w + 4) + i :] for j in range(4) for i in range(4)]
    acc = np.zeros(h * w, np.float32)
    for block, first, weight in blocks:
        total, part = acc[block], np.empty(len(first), np.float32)
        for tap, share in zip(taps, weight):
            tap.take(first, out=part, mode="clip")
            part *= share
            total += part
    out = _round8(acc).reshape(h, w)
    out[outside] = fill
    return out


# Rows and columns of output pixels that are summed up in one product when a stack of images is rotated.
STACK_ROWS, STACK_COLUMNS = 4, 8
# Larger images are rotated one by one: the weights for a stack would take too much memory.
MOST_STACKED_PIXELS = 1 << 17
# More than a sum of 16 weighted pixels can change when they are added up in another order.
SUM_TOLERANCE = 1e-3


@lru_cache(maxsize=2)
def _stack_plan(h: int, w: int, degrees: float):
    """Source positions and weights of the rotation plan in one piece, and the same for products, by rows of output pixels.

    A product makes some columns of these rows. It has the part of the padded image that they depend on, and a matrix of weights.
    """
    blocks, _ = _rotation_plan(h, w, degrees)
    first, weight = np.concatenate([b[1] for b in blocks]), np.concatenate([b[2] for b in blocks], axis=1)
    top, left = (a.reshape(h, w) for a in np.divmod(first, w + 4))
    bands = []
    for y in range(0, h, STACK_ROWS):
        rows, products = slice(y, min(y + STACK_ROWS, h)), []
        for x in range(0, w, STACK_COLUMNS):
            columns = slice(x, min(x + STACK_COLUMNS, w))
            ys, xs = top[rows, columns].ravel(), left[rows, columns].ravel()
            down, across = slice(ys.min(), ys.max() + 4), slice(xs.min(), xs.max() + 4)
            matrix = np.zeros((ys.size, down.stop - down.start, across.stop - across.start), np.float32)
            for k, share in enumerate(weight.reshape(16, h, w)[:, rows, columns].reshape(16, -1)):
                matrix[np.arange(ys.size), ys - down.start + k // 4, xs - across.start + k % 4] = share
            products.append((columns, down, across, matrix.reshape(ys.size, -1)))
        bands.append((rows, products))
    return first, weight, bands


def rotate_stack(imgs: np.ndarray, degrees: float, fill: int = 128) -> np.ndarray:
    """Every image of a stack (n, h, w) as :func:`rotate` turns it, in about half the time.

    Matrix products add up weighted pixels in an order of their own. Where that could change how a sum is rounded, it is
    made again in the order of :func:`rotate`, so an image looks the same in any stack.
    """
    n, h, w = imgs.shape
    if h * w > MOST_STACKED_PIXELS:
        return np.stack([rotate(img, degrees, fill) for img in imgs])
    first, weight, bands = _stack_plan(h, w, float(degrees))
    padded = np.pad(imgs.transpose(1, 2, 0), ((2, 2), (2, 2), (0, 0)), mode="edge").astype(np.float32)
    samples, out = padded.ravel(), np.empty((h, w, n), np.uint8)
    for rows, products in bands:
        sums = np.empty((rows.stop - rows.start, w, n), np.float32)
        for columns, down, across, weights in products:
            sums[:, columns] = (weights @ padded[down, across].reshape(-1, n)).reshape(len(sums), -1, n)
        sums += 0.5
        level = np.floor(sums)
        sums -= level
        sums -= 0.5
        unsure = np.flatnonzero(np.abs(sums, out=sums) > 0.5 - SUM_TOLERANCE)
        out[rows] = np.clip(level, 0, 255, out=level)
        pixel, image = np.divmod(unsure, n)
        pixel += rows.start * w
        total, start, shares = np.zeros(len(unsure), np.float32), first[pixel] * n + image, weight[:, pixel]
        for k, share in enumerate(shares):
            total += samples[start + (k // 4 * (w + 4) + k % 4) * n] * share
        out[rows].reshape(-1)[unsure] = _round8(total)
    out[_rotation_plan(h, w, float(degrees))[1]] = fill
    return np.ascontiguousarray(out.transpose(2, 0, 1))


def zoom(img: np.ndarray, keep: float = 0.9) -> np.ndarray:
    """Centre crop to ``int(w * keep)`` by ``int(h * keep)`` and resize back (Lanczos)."""
    h, w = img.shape
    cw, ch = max(1, int(w * keep)), max(1, int(h * keep))
    left, top = (w - cw) // 2, (h - ch) // 2
    crop = img[top : top + ch, left : left + cw]
    return resize(crop, w, h, "lanczos")


# Every value that a pixel can have. Changes of single pixels are worked out on these and looked up.
LEVELS = np.arange(256, dtype=np.float64)


def _looked_up(img: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Each pixel p becomes ``levels[p]``, cut to 0 to 255."""
    table = np.clip(levels, 0, 255).astype(np.uint8).tobytes()
    return np.frombuffer(img.tobytes().translate(table), np.uint8).reshape(img.shape)


def brightness(img: np.ndarray, factor: float) -> np.ndarray:
    """Each pixel p becomes ``min(255, floor(p * factor))``."""
    return _looked_up(img, np.floor(LEVELS * factor))


def contrast(img: np.ndarray, factor: float) -> np.ndarray:
    """``m + factor * (p - m)`` about the mean m rounded half up; truncated, clipped."""
    m = math.floor(float(img.mean(dtype=np.float64)) + 0.5)
    return _looked_up(img, np.trunc(m + factor * (LEVELS - m)))


# Baseline JPEG luminance quantisation table (ITU T.81 Annex K, Table K.1), row-major.
JPEG_LUMA_QUANT = np.array(
    [
        16, 11, 10, 16, 24, 40, 51, 61,
        12, 12, 14, 19, 26, 58, 60, 55,
        14, 13, 16, 24, 40, 57, 69, 56,
        14, 17, 22, 29, 51, 87, 80, 62,
        18, 22, 37, 56, 68, 109, 103, 77,
        24, 35, 55, 64, 81, 104, 113, 92,
        49, 64, 78, 87, 103, 121, 120, 101,
        72, 92, 95, 98, 112, 100, 103, 99,
    ],
    dtype=np.float64,
).reshape(8, 8)


def _quant_table(quality: int) -> np.ndarray:
    quality = min(100, max(1, quality))
    scale = 5000 / quality if quality < 50 else 200 - 2 * quality
    return np.clip(np.floor((JPEG_LUMA_QUANT * scale + 50) / 100), 1, 255)


@lru_cache(maxsize=1)
def _dct8() -> np.ndarray:
    k = np.arange(8)
    m = np.cos((2 * k[None, :] + 1) * k[:, None] * np.pi / 16) * 0.5
    m[0, :] *= 1 / math.sqrt(2)
    return m


def jpeg_roundtrip(img: np.ndarray, quality: int = 85) -> np.ndarray:
    """The lossy part of a baseline gray JPEG encode and decode at ``quality``.

    Blocks of 8 x 8 are level shifted, transformed with the orthonormal DCT, quantised
    with the scaled standard luminance table, dequantised and transformed back. The
    entropy coding JPEG adds is lossless and so omitted.
    """
    h, w = img.shape
    ph, pw = -h % 8, -w % 8
    padded = np.pad(img.astype(np.float64), ((0, ph), (0, pw)), mode="edge") - 128.0
    blocks = padded.reshape(padded.shape[0] // 8, 8, padded.shape[1] // 8, 8).transpose(0, 2, 1, 3)
    d = _dct8()
    q = _quant_table(quality)
    coef = d @ blocks @ d.T
    coef = np.round(coef / q) * q
    back = d.T @ coef @ d
    out = back.transpose(0, 2, 1, 3).reshape(padded.shape) + 128.0
    return _round8(out)[:h, :w]
