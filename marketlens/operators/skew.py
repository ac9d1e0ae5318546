"""Joins that stay balanced when one key holds a large share of the rows.

A sort-merge join sends every row of a key to one task, so a key holding a
third of the rows makes one task do a third of the work.  ``skew_join``
splits only the hot keys, each in proportion to its size:

1. Count the large side's rows per key (a partial aggregation), or take
   counts the caller already has.
2. A key is hot when it holds more than ``1 / (HOT_FACTOR * P)`` of the
   rows, P being the shuffle parallelism.  There are at most
   ``HOT_FACTOR * P`` such keys whatever the data size, so the hot-key list
   is broadcast with a proven bound.  Each hot key gets
   ``ceil(rows / threshold)`` splits.
3. Rows of a hot key on the large side go to a split chosen by a hash of a
   row column; the small side's rows of that key are repeated once per
   split.  Other keys keep a single split.  Every split then holds at most
   about ``threshold`` large-side rows of a key.

The small side must have few rows per key (an aggregate or a unique
column): it grows only by the hot keys' split counts, at most
``2 * HOT_FACTOR * P`` extra rows per hot-key row in total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keys above 1 / (HOT_FACTOR * parallelism) of the rows are split.
HOT_FACTOR = 4


def hot_keys(counts: DataFrame, keys: list[str], count_col: str, parallelism: int) -> DataFrame:
    """``keys`` and ``_splits`` for the keys holding more than
    ``1 / (HOT_FACTOR * parallelism)`` of all counted rows."""
    slots = HOT_FACTOR * parallelism
    total = counts.agg(F.sum(count_col)).scalar()
    return counts.where(F.col(count_col) * F.lit(slots) > total).select(
        *keys, F.ceil(F.col(count_col) * F.lit(slots) / total).cast("int").alias("_splits")
    )


def skew_join(large: DataFrame, small: DataFrame, keys: list[str], how: str, spread_by: str,
              key_counts: DataFrame | None = None, count_col: str = "_rows") -> DataFrame:
    """``large.join(small, keys, how)`` with hot keys of ``large`` split.

    ``how`` is "inner" or "left".  ``spread_by`` names a column of
    ``large`` whose hash spreads a hot key's rows.  ``key_counts`` holds
    ``keys`` and ``count_col``, the large side's rows per key, when the
    caller has them; otherwise they are counted here."""
    if how not in ("inner", "left"):
        raise ValueError(f"skew join supports inner and left joins, not {how!r}")
    parallelism = int(large.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if key_counts is None:
        key_counts = large.where(F.col(keys[0]).isNotNull()).groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))
    hot = F.broadcast(hot_keys(key_counts, keys, count_col, parallelism))
    splits = F.coalesce(F.col("_splits"), F.lit(1))
    salted_large = large.join(hot, keys, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), splits.cast("long")).cast("int")
    ).drop("_splits")
    salted_small = small.join(hot, keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), splits - F.lit(1)))
    ).drop("_splits")
    return salted_large.join(salted_small, [*keys, "_salt"], how).drop("_salt")
