"""Ordered listings of curated events: top volumes, upcoming ends, search.

``orderBy(...).limit(n)`` plans as ``TakeOrderedAndProject``: each task keeps
its own top n and only those reach the final merge, so no global sort or
shuffle of the table happens.  NULL placement is always spelled out, and
ties are broken by ``id`` so that results are deterministic.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.columns import event_status, is_present, ts_lit

_TOP_VOLUME_COLUMNS = (
    "id", "doc_id", "title", "category", "series_slug", "volume", "volume_num", "end_date", "inserted_at",
)


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """The first n rows of a table or view, as a quick look at its content."""
    return df.limit(n)


def top_volume(events: DataFrame, n: int = 100) -> DataFrame:
    """The n rows with the largest ``volume_num``, NULL volumes ranked first."""
    return (
        events.select(*_TOP_VOLUME_COLUMNS)
        .orderBy(F.col("volume_num").desc_nulls_first(), F.col("id").asc())
        .limit(n)
    )


def top_volume_brief(events: DataFrame, n: int = 10) -> DataFrame:
    """``top_volume``'s order with title, category, volume and end date."""
    return (
        events.select("id", "title", "category", "volume_num", "end_date")
        .orderBy(F.col("volume_num").desc_nulls_first(), F.col("id").asc())
        .limit(n)
    )


def top_events(events: DataFrame, n: int = 20) -> DataFrame:
    """The n rows with the largest ``volume_num``, NULL volumes last."""
    return (
        events.select("id", "title", "category", "series_slug", "volume_num", "end_date", "inserted_at")
        .orderBy(F.col("volume_num").desc_nulls_last(), F.col("id").asc())
        .limit(n)
    )


def top_events_detail(events: DataFrame, as_of: dt.datetime, n: int = 30) -> DataFrame:
    """The n largest rows by volume rounded to 2 places (rows equal after
    rounding tie and fall back to ``id``), with status and media flags."""
    return (
        events.select(
            "id",
            "doc_id",
            "title",
            "category",
            "series_slug",
            F.round("volume_num", 2).cast("decimal(20,2)").alias("volume_num"),
            event_status("end_date", as_of).alias("status"),
            "end_date",
            is_present("image").alias("has_image"),
            is_present("icon").alias("has_icon"),
            "inserted_at",
        )
        .orderBy(F.col("volume_num").desc_nulls_last(), F.col("id").asc())
        .limit(n)
    )


def active_events(events: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Rows ending strictly after ``as_of``, soonest first.

    An unbounded listing: this is a full sort, range-partitioned by Spark.
    """
    return (
        events.where(F.col("end_date") > ts_lit(as_of))
        .select(
            "id", "doc_id", "title", "category", "series_slug", "end_date", "volume", "outcomes", "outcome_prices",
        )
        .orderBy(F.col("end_date").asc(), F.col("id").asc())
    )


def events_ending_soon(events: DataFrame, as_of: dt.datetime, hours: int = 24) -> DataFrame:
    """Rows with ``as_of <= end_date <= as_of + hours``, soonest first."""
    return (
        events.where(F.col("end_date").between(ts_lit(as_of), ts_lit(as_of + dt.timedelta(hours=hours))))
        .select("id", "title", "category", "end_date", "volume")
        .orderBy(F.col("end_date").asc(), F.col("id").asc())
    )


def search_outcomes(events: DataFrame, term: str, n: int = 10) -> DataFrame:
    """Up to n rows whose ``outcomes`` text contains ``term``, ignoring case.

    The term is a literal substring (no wildcards); ``contains`` on the
    lower-cased text pushes no LIKE pattern semantics into the match.
    """
    return (
        events.where(F.col("outcomes").isNotNull() & F.lower("outcomes").contains(F.lower(F.lit(term))))
        .select("id", "title", "outcomes")
        .orderBy("id")
        .limit(n)
    )
