"""Text expressions that reproduce Python's ``str.strip`` and ``str.splitlines``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.isspace() accepts: ASCII white space and separators
# \t \n \v \f \r, the information separators \x1c-\x1f, space, NEL (\x85), NBSP,
# and the Unicode space separators. U+FEFF (byte order mark) and U+200B are not in it.
_SPACE_CLASS = (
    "[\\t\\n\\x0b\\x0c\\r\\x1c-\\x20\\x85\\xa0\\u1680\\u2000-\\u200a"
    "\\u2028\\u2029\\u202f\\u205f\\u3000]"
)
# Line boundaries of str.splitlines(): CRLF first, then any single boundary character.
_LINE_BREAK = "(?:\\r\\n|[\\n\\r\\x0b\\x0c\\x1c\\x1d\\x1e\\x85\\u2028\\u2029])"


def py_strip(c: Column) -> Column:
    """Remove leading and trailing white space as ``str.strip()`` does."""
    return F.regexp_replace(c, f"^{_SPACE_CLASS}+|{_SPACE_CLASS}+\\z", "")


def split_lines(c: Column, limit: int = -1) -> Column:
    """Split into lines like ``str.splitlines()``: a final line break adds no empty line.

    An empty text gives one empty line here (``splitlines`` gives none); callers that
    need the difference test for the empty text first.
    """
    without_last = F.regexp_replace(c, f"{_LINE_BREAK}\\z", "")
    return F.split(without_last, _LINE_BREAK, limit)


def strip_quotes(c: Column) -> Column:
    """Remove every leading and trailing double quote (ETag clean-up)."""
    return F.regexp_replace(c, '^"+|"+\\z', "")


def base_name(c: Column) -> Column:
    """The part of a key after its last ``/``."""
    return F.substring_index(c, "/", -1)


def ensure_trailing_slash(prefix: str) -> str:
    """A blank root means the bucket root; otherwise the root ends with ``/``."""
    if prefix is None or prefix == "":
        return ""
    return prefix if prefix.endswith("/") else prefix + "/"
