"""ISO 8601 times as text: strict parsing and the fixed output format."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date, a time, an optional fraction and a mandatory zone (Z or an offset).
ISO_WITH_ZONE = (
    "^\\d{4}-\\d{2}-\\d{2}[T ]\\d{2}:\\d{2}(:\\d{2}(\\.\\d{1,9})?)?"
    "(Z|z|[+-]\\d{2}:?\\d{2})$"
)


def parse_iso_utc(c: Column) -> Column:
    """Parse ISO 8601 text with a zone into a timestamp; NULL when it does not parse.

    Values without a zone, empty text and junk such as ``None`` are NULL: their age
    cannot be known.
    """
    norm = F.regexp_replace(F.regexp_replace(c, "[zZ]$", "+00:00"), " ", "T")
    # +HHMM offsets get a colon so one pattern covers both spellings.
    norm = F.regexp_replace(norm, "([+-]\\d{2})(\\d{2})$", "$1:$2")
    parsed = F.try_to_timestamp(norm, F.lit("yyyy-MM-dd'T'HH:mm[:ss][.SSSSSSSSS][.SSSSSS][.SSS]XXX"))
    return F.when(c.rlike(ISO_WITH_ZONE), parsed)


