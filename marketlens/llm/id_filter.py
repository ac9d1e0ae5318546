"""A filter of fixed size for the rows whose ids occur in another table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 1 << 26
"""8 MB as a bitmap, the most that is broadcast."""


def mark_likely(rows: DataFrame, ids: DataFrame, name: str = "id", bits: int = FILTER_BITS) -> DataFrame:
    """``rows`` with ``likely``: false only if ``name`` is surely not in ``ids``.

    Every id sets one bit.  Before a join with ``ids``, wide rows without a partner can
    so be kept out of the shuffle.  With more than about ``bits`` ids most rows are
    likely, and the join decides alone."""
    # Longs are hashed as they are, so the types of both sides must agree.
    place = F.pmod(F.xxhash64(F.col(name).cast("long")), F.lit(bits))
    marked = ids.select(place.alias("_place")).groupBy(F.bitmap_bucket_number("_place").alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_place")).alias("_bitmap"))
    position = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("_bitmap", (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    bit = F.getbit(byte, F.pmod(position, F.lit(8)).cast("int"))
    return (
        rows.withColumn("_bucket", F.bitmap_bucket_number(place)).join(F.broadcast(marked), "_bucket", "left")
        .withColumn("likely", F.coalesce(bit == 1, F.lit(False))).drop("_bucket", "_bitmap"))


def likely_rows(rows: DataFrame, ids: DataFrame, name: str = "id", bits: int = FILTER_BITS) -> DataFrame:
    """``rows`` without nearly all whose ``name`` is not in ``ids``; none that is in it is lost."""
    return mark_likely(rows, ids, name, bits).where("likely").drop("likely")


def rows_without(rows: DataFrame, gone: DataFrame, keys: list[str], bits: int = FILTER_BITS) -> DataFrame:
    """``rows`` whose ``keys`` are not in ``gone``; the first key is a number.

    Only rows that may be in it go through the join's shuffle."""
    marked = mark_likely(rows, gone, keys[0], bits)
    return (
        marked.where("not likely").select(rows.columns)
        .unionByName(marked.where("likely").join(gone, keys, "left_anti").select(rows.columns)))
