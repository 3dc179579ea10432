"""Sidecar text objects (``job_data.txt``, ``url.txt``) decoded as UTF-8."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def read_sidecars(sidecars: DataFrame) -> DataFrame:
    """Decode each sidecar: ``key, text, valid``.

    The text is the content exactly, with no normalisation (a byte order mark stays as
    U+FEFF, CR and LF stay). Content that is not valid UTF-8 gives NULL text and
    ``valid`` false instead of failing the whole listing.
    """
    raw = F.col("content").cast("string")
    valid = F.is_valid_utf8(raw)
    return sidecars.select(
        "key",
        F.when(valid, raw).alias("text"),
        valid.alias("valid"),
        *([c for c in ("bucket",) if c in sidecars.columns]),
    )
