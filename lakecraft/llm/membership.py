"""Bitmaps that tell whether a table of any size may hold a key.

A bitmap has a fixed greatest size, so it can be broadcast where the table itself
could not.  Different keys may share a bit: a few rows then pass for nothing, but
none that belongs is missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# At most 4 MB, whatever the input.
SLOTS = 1 << 25


def _slot(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(SLOTS))


def bitmap_of(keys: DataFrame, key: Column) -> DataFrame:
    """The bitmap of all values of ``key`` in ``keys``, in blocks."""
    slots = keys.select(_slot(key).alias("slot"))
    return (slots.groupBy(F.bitmap_bucket_number("slot").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bitmap")))


def with_membership(rows: DataFrame, key: Column, bitmap: DataFrame, name: str) -> DataFrame:
    """Add the column ``name``: true where the bitmap may hold ``key``, else false or null."""
    slot = _slot(key)
    position = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring(F.col("bitmap"), (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    bit = byte.bitwiseAND(F.element_at(F.array(*[F.lit(1 << i) for i in range(8)]), (position % 8).cast("int") + 1))
    return (rows.join(F.broadcast(bitmap), F.bitmap_bucket_number(slot) == F.col("bucket"), "left")
            .withColumn(name, bit != 0).drop("bucket", "bitmap"))
