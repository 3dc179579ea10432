"""Leave rows out of a large table where it is scanned, by a small bitmap of the keys wanted from it.

A join of two large tables moves both. When one of them carries images or texts and few of its
rows are wanted, most of that is for nothing. The bitmap has a bit for each hashed key; its size follows the
number of keys up to a fixed limit, so it can always be sent to every task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 32
MOST_BITS = 1 << 28
ROW_BITS = 8 * 4096  # the size of one bitmap of Spark's bitmap functions


def possible_rows(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """The rows of ``rows`` whose ``key`` may be in the column ``key`` of ``wanted``.

    No row with a wanted key is left out. Of the others about one in ``BITS_PER_KEY`` stays, and more once there are
    over ``MOST_BITS / BITS_PER_KEY`` keys, so an exact join has to follow. Null keys match nothing. ``wanted`` is read twice.
    """
    keys = wanted.where(F.col(key).isNotNull()).select(F.col(key).cast(rows.schema[key].dataType).alias(key))
    parts = -(-min(MOST_BITS, max(1, keys.count()) * BITS_PER_KEY) // ROW_BITS)

    def place(name: str) -> Column:
        return F.pmod(F.xxhash64(name), F.lit(parts * ROW_BITS))

    bitmaps = keys.select(place(key).alias("place")).groupBy(F.floor(F.col("place") / ROW_BITS).alias("_part")).agg(F.bitmap_construct_agg(F.col("place") % ROW_BITS).alias("_bits"))
    bit = place(key) % ROW_BITS
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    marked = F.getbit(byte, (bit % 8).cast("int")) == 1
    found = rows.withColumn("_part", F.when(F.col(key).isNotNull(), F.floor(place(key) / ROW_BITS))).join(F.broadcast(bitmaps), "_part")
    return found.where(marked).select(*[F.col(f"`{c}`") for c in rows.columns])
