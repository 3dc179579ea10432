"""64-bit hash values as Spark columns: parsing, formatting, distance and scoring.

Hashes live inside Spark as signed ``long`` values, and outside as 16 lowercase hex
digits, most significant bit first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_BITS = 64
HEX_PATTERN = "^[0-9a-fA-F]{16}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_hash_text(c) -> Column:
    """True when the text is exactly 16 hex digits (either case)."""
    return _col(c).rlike(HEX_PATTERN)


def parse_hash(c) -> Column:
    """16 hex digits to a signed long; anything else (``zz``, short, float text) is NULL.

    ``conv`` alone would turn junk into 0 and make false exact matches, so the text is
    validated first; base ``-10`` keeps values with the top bit set.
    """
    c = _col(c)
    return F.when(is_hash_text(c), F.conv(F.lower(c), 16, -10).cast("long"))


def hash_hex(c) -> Column:
    """Signed long to 16 lowercase hex digits (two's complement for negatives)."""
    return F.lower(F.lpad(F.hex(_col(c)), 16, "0"))


def hamming(a, b) -> Column:
    """Number of differing bits of two 64-bit hashes."""
    return F.bit_count(_col(a).bitwiseXOR(_col(b))).cast("int")


def similarity(distance, bits: int = HASH_BITS) -> Column:
    """``1 - distance / bits`` as a double."""
    return F.lit(1.0) - _col(distance).cast("double") / F.lit(float(bits))


def match_level(distance) -> Column:
    """``Exact`` at distance 0, otherwise ``Fuzzy, Distance=<d>``."""
    d = _col(distance)
    return F.when(d == 0, F.lit("Exact")).otherwise(
        F.concat(F.lit("Fuzzy, Distance="), d.cast("string"))
    )
