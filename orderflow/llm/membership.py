"""Tell rows that cannot have a partner in a join before their texts are shuffled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POSITIONS = 1 << 26


def _position(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(POSITIONS)) + 1


def with_possible_partner(df: DataFrame, key: str, others: DataFrame, other_key: str, flag: str) -> DataFrame:
    """``df`` with a boolean ``flag``: false only if no row of ``others`` has the same key.

    The keys of ``others`` are hashed into a bitmap of at most ``POSITIONS`` bits
    (8 MB), which is broadcast whatever their number. Some rows without a partner
    are flagged as well, so a join has to follow.
    """
    place = others.select(_position(other_key).alias("place"))
    bitmaps = place.groupBy(F.bitmap_bucket_number("place").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")
    )
    rows = df.select(F.struct("*").alias("row"), _position(key).alias("place"))  # so that no column of df can clash
    bit = F.bitmap_bit_position("place").cast("int")
    byte = F.conv(F.hex(F.substring("bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = F.coalesce(F.getbit(byte, bit % 8) == 1, F.lit(False))
    joined = rows.join(F.broadcast(bitmaps), F.bitmap_bucket_number("place") == F.col("bucket"), "left")
    return joined.select("row.*", found.alias(flag))
