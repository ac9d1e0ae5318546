"""Aggregate reports over the curated ``market_events`` table.

Each function takes the curated table (any DataFrame with its columns) and
returns a small result.  All are ``groupBy().agg()`` plans: Spark runs them
as partial aggregation before the shuffle, so a hot category costs one
partial row per task, not one row per event.  Top-n results use
``orderBy().limit()``, which plans as a single ``TakeOrderedAndProject``
without a global sort.  Every limit has a tie-breaker, so results are
deterministic.

Categories are compared exactly (binary, i.e. code point order): case,
surrounding spaces and Unicode forms make different categories.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import (
    decimal_rounded,
    event_status,
    is_present,
    mean_double,
    mean_rounded,
    pct_rounded,
    ts_lit,
)


def with_share(result: DataFrame, column: str, name: str = "share_pct") -> DataFrame:
    """Add each row's unrounded percentage of ``column`` over the rows of a
    small, already aggregated result (a pie chart's slices).  The window
    has no partition key, so it must only run on such bounded results."""
    whole = Window.partitionBy()
    return result.withColumn(name, F.col(column) * F.lit(100.0) / F.sum(column).over(whole))


def event_count(events: DataFrame) -> DataFrame:
    """One row: the number of rows, with no filter or deduplication."""
    return events.agg(F.count(F.lit(1)).alias("row_count"))


def top_categories(events: DataFrame, n: int = 10) -> DataFrame:
    """The n categories with most rows (NULL ignored), ties by category."""
    return (
        events.where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("event_count"))
        .orderBy(F.col("event_count").desc(), F.col("category").asc())
        .limit(n)
    )


def category_share(events: DataFrame, n: int = 8) -> DataFrame:
    """Each of the top n categories' percentage of the rows among those n.

    The share is taken over the returned rows only, as a pie of the top n
    shows it.  The window runs over at most n rows.
    """
    return with_share(top_categories(events, n), "event_count").orderBy(
        F.col("event_count").desc(), F.col("category").asc()
    )


def category_stats(events: DataFrame) -> DataFrame:
    """Per non-NULL category: row count, unrounded mean and total of
    ``volume_num``, and the earliest and latest end dates."""
    agg = (
        events.where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("total_events"),
            F.sum("volume_num").alias("_vsum"),
            F.count("volume_num").alias("_vcnt"),
            F.min("end_date").alias("earliest_end_date"),
            F.max("end_date").alias("latest_end_date"),
        )
    )
    return agg.select(
        "category",
        "total_events",
        mean_double("_vsum", "_vcnt").alias("avg_volume"),
        F.col("_vsum").cast("double").alias("total_volume"),
        "earliest_end_date",
        "latest_end_date",
    ).orderBy(F.col("total_events").desc(), F.col("category").asc())


def volume_by_category(events: DataFrame, n: int = 10) -> DataFrame:
    """Top n categories by rounded total volume, counting only rows with both
    a category and a ``volume_num``."""
    agg = (
        events.where(F.col("category").isNotNull() & F.col("volume_num").isNotNull())
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("total_events"), F.sum("volume_num").alias("_vsum"))
    )
    return (
        agg.select(
            "category",
            "total_events",
            mean_rounded("_vsum", "total_events").alias("avg_volume"),
            decimal_rounded("_vsum").alias("total_volume"),
        )
        .orderBy(F.col("total_volume").desc(), F.col("category").asc())
        .limit(n)
    )


def category_overview(events: DataFrame) -> DataFrame:
    """Per category, the NULL group included: row count and unrounded mean
    volume.  Largest first, ties by category with NULL last."""
    agg = events.groupBy("category").agg(
        F.count(F.lit(1)).alias("total"),
        F.sum("volume_num").alias("_vsum"),
        F.count("volume_num").alias("_vcnt"),
    )
    return agg.select(
        "category", "total", mean_double("_vsum", "_vcnt").alias("avg_volume")
    ).orderBy(F.col("total").desc(), F.col("category").asc_nulls_last())


def quality_summary(events: DataFrame) -> DataFrame:
    """One row of data-quality figures: totals, distinct categories, rows with
    image, icon and series, and the percentage with both image and icon."""
    agg = events.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_distinct("category").alias("unique_categories"),
        F.count_if(is_present("image")).alias("with_images"),
        F.count_if(is_present("icon")).alias("with_icons"),
        F.count_if(is_present("series_slug")).alias("with_series"),
        F.count_if(is_present("image") & is_present("icon")).alias("_both"),
    )
    return agg.select(
        "total_records",
        "unique_categories",
        "with_images",
        "with_icons",
        "with_series",
        pct_rounded("_both", "total_records").alias("quality_pct"),
    )


# Dashboard thresholds for the quality percentage.
RED_BELOW = 70.0
GREEN_FROM = 90.0


def quality_band(events: DataFrame) -> DataFrame:
    """Grade the rounded quality percentage: red below 70, yellow from 70,
    green from 90; alert below 90.  NULL grade for an empty table."""
    pct = F.col("quality_pct")
    return quality_summary(events).select(
        "quality_pct",
        F.when(pct < RED_BELOW, "red").when(pct < GREEN_FROM, "yellow").when(pct >= GREEN_FROM, "green").alias("band"),
        (pct < GREEN_FROM).alias("alert"),
    )


def completeness_by_category(events: DataFrame, n: int = 15) -> DataFrame:
    """Per non-NULL category: counts with image, icon and series, percentage
    complete on all three, rounded mean and total volume; top n by count."""
    img, ico, ser = is_present("image"), is_present("icon"), is_present("series_slug")
    agg = (
        events.where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("total_events"),
            F.count_if(img).alias("with_images"),
            F.count_if(ico).alias("with_icons"),
            F.count_if(ser).alias("with_series"),
            F.count_if(img & ico & ser).alias("_complete"),
            F.sum("volume_num").alias("_vsum"),
            F.count("volume_num").alias("_vcnt"),
        )
    )
    return (
        agg.select(
            "category",
            "total_events",
            "with_images",
            "with_icons",
            "with_series",
            pct_rounded("_complete", "total_events").alias("completeness_pct"),
            mean_rounded("_vsum", "_vcnt").alias("avg_volume"),
            decimal_rounded("_vsum").alias("total_volume"),
        )
        .orderBy(F.col("total_events").desc(), F.col("category").asc())
        .limit(n)
    )


def image_coverage(events: DataFrame) -> DataFrame:
    """Per category, NULL included: rows, rows with an image and the rounded
    percentage with an image."""
    agg = events.groupBy("category").agg(
        F.count(F.lit(1)).alias("total"), F.count_if(is_present("image")).alias("with_images")
    )
    return agg.select(
        "category", "total", "with_images", pct_rounded("with_images", "total").alias("image_percentage")
    ).orderBy(F.col("total").desc(), F.col("category").asc_nulls_last())


def distinct_categories(events: DataFrame) -> DataFrame:
    """Sorted distinct non-NULL categories."""
    return (
        events.select("category").where(F.col("category").isNotNull()).distinct().orderBy("category")
    )


def with_status(events: DataFrame, as_of: dt.datetime) -> DataFrame:
    return events.withColumn("status", event_status("end_date", as_of))


def event_status_counts(events: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Row count per status at ``as_of``; a status without rows is absent."""
    return (
        events.select(event_status("end_date", as_of).alias("status"))
        .groupBy("status")
        .agg(F.count(F.lit(1)).alias("event_count"))
        .orderBy("status")
    )


def status_share(events: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Each status's unrounded percentage of all rows.  The window runs over
    the at most three status rows."""
    return with_share(event_status_counts(events, as_of), "event_count").orderBy("status")


def _inserts_per(events: DataFrame, unit: str, start: dt.datetime, name: str) -> DataFrame:
    bucket = F.date_trunc(unit, F.col("inserted_at")).cast("timestamp_ntz")
    return (
        events.where(F.col("inserted_at") >= ts_lit(start))
        .groupBy(bucket.alias(name))
        .agg(F.count(F.lit(1)).alias("inserted_count"))
        .orderBy(name)
    )


def daily_inserts(events: DataFrame, as_of: dt.datetime, days: int = 7) -> DataFrame:
    """Rows per calendar day of ``inserted_at`` since ``as_of - days``.

    No upper bound; empty days are absent."""
    return _inserts_per(events, "day", as_of - dt.timedelta(days=days), "day")


def hourly_inserts(events: DataFrame, as_of: dt.datetime, hours: int = 24) -> DataFrame:
    """Rows per hour of ``inserted_at`` since ``as_of - hours``."""
    return _inserts_per(events, "hour", as_of - dt.timedelta(hours=hours), "hour")


def series_summary(series: DataFrame, value: str, order: str) -> DataFrame:
    """Sum, mean and last value of a result series, as a dashboard's stat
    panel reduces it.  Sum is 0 and the others NULL for an empty series."""
    return series.agg(
        F.coalesce(F.sum(value), F.lit(0)).cast("bigint").alias("total"),
        F.avg(F.col(value).cast("double")).alias("mean"),
        F.max_by(value, order).alias("last"),
    )


def hourly_insert_summary(events: DataFrame, as_of: dt.datetime, hours: int = 24) -> DataFrame:
    """Total, mean per non-empty hour and the latest hour's count of the
    hourly insert series."""
    return series_summary(hourly_inserts(events, as_of, hours), "inserted_count", "hour").select(
        F.col("total").alias("total_inserted"),
        F.col("mean").alias("mean_per_hour"),
        F.col("last").cast("bigint").alias("last_count"),
    )


# Rank accuracy of the quantile sketch: 1 / accuracy of the group's rows.
QUANTILE_ACCURACY = 10_000


def volume_quantiles_by_category(events: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of ``volume_num`` per
    non-NULL category.

    ``percentile_approx`` keeps a mergeable sketch per group, so a hot
    category is summarised in partial aggregates rather than sorted in one
    task.  Each result is a value that occurs in the group, within 1/10,000
    of the group's rows from the exact rank.
    """
    agg = (
        events.where(F.col("category").isNotNull() & F.col("volume_num").isNotNull())
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("volume_num", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("_q"),
        )
    )
    return agg.select(
        "category",
        "n",
        F.col("_q")[0].cast("double").alias("p50"),
        F.col("_q")[1].cast("double").alias("p90"),
        F.col("_q")[2].cast("double").alias("p99"),
    ).orderBy("category")


def category_variants(events: DataFrame) -> DataFrame:
    """Categories that differ only by case or surrounding spaces.

    Per folded form (trimmed, lower-cased) with two or more distinct
    spellings: the number of spellings, the spellings in code point order and
    the rows they hold.  ``collect_set`` gathers distinct spellings, bounded
    by the spellings of one folded form, and is merged across partial
    aggregates."""
    folded = F.lower(F.trim("category"))
    agg = (
        events.where(F.col("category").isNotNull())
        .groupBy(folded.alias("folded"))
        .agg(
            F.count_distinct("category").alias("n_spellings"),
            F.array_sort(F.collect_set("category")).alias("spellings"),
            F.count(F.lit(1)).alias("total_events"),
        )
    )
    return agg.where(F.col("n_spellings") > 1).orderBy(F.col("total_events").desc(), "folded")
