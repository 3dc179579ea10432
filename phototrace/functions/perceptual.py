"""64-bit perceptual hashes of gray rasters.

* pHash: reduce to 32 x 32, take the unnormalised 2-D DCT-II, keep the top-left 8 x 8
  coefficients (DC included, rounded to 6 decimals so ties are stable) and set a bit
  where a coefficient is strictly above their median.
* aHash: reduce to 8 x 8 and set a bit where a pixel is strictly above the mean.

Bits are row-major with the first bit most significant. ``sampler`` picks how the
raster is reduced: ``lanczos`` (antialiased, for real photos) or ``nearest``
(``q[y][x] = p[floor(y*h/n)][floor(x*w/n)]``).
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

from phototrace.functions import pixels


@lru_cache(maxsize=4)
def _dct_rows(n: int = 32, keep: int = 8) -> np.ndarray:
    u = np.arange(keep)[:, None]
    y = np.arange(n)[None, :]
    return np.cos(np.pi * u * (2 * y + 1) / (2 * n))


def reduce(gray: np.ndarray, n: int, sampler: str) -> np.ndarray:
    h, w = gray.shape
    if sampler == "nearest":
        ys = (np.arange(n) * h) // n
        xs = (np.arange(n) * w) // n
        return gray[np.ix_(ys, xs)]
    return pixels.resize(gray, n, n, "lanczos")


def _pack(bits: np.ndarray) -> int:
    return int.from_bytes(np.packbits(bits).tobytes(), "big") >> (-bits.size % 8)


def phash_of_reduced(q: np.ndarray, hash_size: int = 8) -> int:
    m = _dct_rows(q.shape[0], hash_size)
    coef = np.round(m @ q.astype(np.float64) @ m.T, 6)
    ordered = np.sort(coef, axis=None)
    return _pack(coef > (ordered[(coef.size - 1) // 2] + ordered[coef.size // 2]) / 2)


def ahash_of_reduced(q: np.ndarray) -> int:
    total = int(q.astype(np.int64).sum())
    return _pack(q.astype(np.int64) * q.size > total)


def phash(gray: np.ndarray, sampler: str = "lanczos", hash_size: int = 8) -> int:
    """DCT hash of ``hash_size`` squared bits (64 by default)."""
    return phash_of_reduced(reduce(gray, 4 * hash_size, sampler), hash_size)


def ahash(gray: np.ndarray, sampler: str = "lanczos", hash_size: int = 8) -> int:
    """Average hash of ``hash_size`` squared bits (64 by default)."""
    return ahash_of_reduced(reduce(gray, hash_size, sampler))


def to_hex(value: int, bits: int = 64) -> str:
    """Hex text of a hash, zero-padded to ``bits / 4`` digits."""
    return format(value & ((1 << bits) - 1), f"0{(bits + 3) // 4}x")


HASHERS = {"phash": phash, "ahash": ahash}
