"""Category figures that are kept up to date instead of counted anew.

Every figure here is a sum over rows: how many there are, how many carry an image,
and the total of their volumes.  So the figures after a load are those before it,
plus the figures of the rows it wrote, less those of the rows it replaced or
removed, and a dashboard reads a few rows per category whatever the table holds.

``hour`` is the hour in which a row was first loaded; with it the same figures also
draw the insertion charts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import decimal_rounded, is_present, mean_double, mean_rounded, pct_rounded

KEYS = ("category", "hour")
COUNTED = ("events", "with_image", "with_icon", "with_series", "with_media", "complete", "with_volume")
FIGURES = (*COUNTED, "volume")


def counted_conditions() -> dict[str, Column]:
    """What a curated row must meet to be counted, by figure."""
    image, icon, series = is_present("image"), is_present("icon"), is_present("series_slug")
    return dict(zip(COUNTED, (F.lit(True), image, icon, series, image & icon, image & icon & series, F.col("volume_num").isNotNull())))


def count_figures(rows: DataFrame) -> DataFrame:
    """Figures of curated rows per category (NULL and '' are categories of their own) and hour."""
    hour = F.date_trunc("hour", "inserted_at").cast("timestamp_ntz")
    return rows.groupBy("category", hour.alias("hour")).agg(
        *[F.count_if(condition).alias(name) for name, condition in counted_conditions().items()],
        F.coalesce(F.sum("volume_num"), F.lit(0)).cast("decimal(30,4)").alias("volume"))


def _totals(figures: DataFrame, *keys: str) -> DataFrame:
    return figures.groupBy(*keys).agg(*[F.sum(name).cast(figures.schema[name].dataType).alias(name) for name in FIGURES])


def merge_figures(figures: DataFrame, added: DataFrame, removed: DataFrame | None = None) -> DataFrame:
    """Figures after rows with the figures ``added`` came and those with ``removed`` went.

    A changed row is removed as it was and added as it is.  Groups without rows vanish."""
    if removed is not None:
        added = added.unionByName(removed.select(*KEYS, *[(-F.col(name)).cast(removed.schema[name].dataType).alias(name) for name in FIGURES]))
    return _totals(figures.unionByName(added), *KEYS).where("events != 0")


def category_panel(figures: DataFrame) -> DataFrame:
    """Per category: its rows, how complete they are, and its volume, as the dashboards show them."""
    return _totals(figures, "category").select(
        "category", F.col("events").alias("total_events"), F.col("with_image").alias("with_images"),
        F.col("with_icon").alias("with_icons"), "with_series", "complete",
        pct_rounded("complete", "events").alias("complete_pct"), pct_rounded("with_image", "events").alias("image_pct"),
        mean_double("volume", "with_volume").alias("avg_volume"), mean_rounded("volume", "with_volume").alias("avg_volume_rounded"),
        F.when(F.col("with_volume") > 0, F.col("volume").cast("double")).alias("total_volume"),
        F.when(F.col("with_volume") > 0, decimal_rounded("volume")).alias("total_volume_rounded"))


def insertion_panel(figures: DataFrame, unit: str, since: Column) -> DataFrame:
    """Rows loaded per ``unit`` ("hour" or "day") from ``since`` on, in order of time."""
    bucket = F.date_trunc(unit, "hour").cast("timestamp_ntz")
    return figures.where(F.col("hour") >= since).groupBy(bucket.alias("bucket")).agg(F.sum("events").alias("events")).orderBy("bucket")


def figures_per_load(table: DataFrame, loaded: DataFrame) -> DataFrame:
    """What each of several successive loads made of the categories it touched.

    ``loaded`` holds the accepted rows of all loads, with ``_hour`` naming the load;
    a ``doc_id`` of ``table`` is updated, any other inserted, and no id occurs twice.
    Returns per load and category the rows ``inserted`` and ``updated`` by it, and
    right after it ``total_events``, ``complete_events`` (with image, icon and series)
    and ``total_volume`` (NULL without any volume)."""
    before = table.select("doc_id", F.col("category").alias("_category"), F.col("volume_num").alias("_volume"), F.lit(True).alias("_known"))
    rows = loaded.join(before, "doc_id", "left").withColumn("_known", F.coalesce("_known", F.lit(False)))
    new = ~F.col("_known")
    changes = rows.groupBy(
        F.col("_hour").alias("load_hour"), F.when(new, F.col("category")).otherwise(F.col("_category")).alias("category")
    ).agg(
        F.count_if(new).alias("inserted"), F.count_if(~new).alias("updated"), F.count_if(new & counted_conditions()["complete"]).alias("complete"),
        (F.count("volume_num") - F.count("_volume")).alias("with_volume"),
        (F.coalesce(F.sum("volume_num"), F.lit(0)) - F.coalesce(F.sum("_volume"), F.lit(0))).cast("decimal(30,4)").alias("volume"))
    start = _totals(count_figures(table), "category").select(
        F.lit(None).cast("timestamp_ntz").alias("load_hour"), "category", F.col("events").alias("inserted"),
        F.lit(0).cast("long").alias("updated"), "complete", "with_volume", "volume")
    # At most one row per category and load reaches the window, and one for the table's start.
    so_far = Window.partitionBy("category").orderBy(F.col("load_hour").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    total = lambda name: F.sum(name).over(so_far)
    return start.unionByName(changes).select(
        "load_hour", "category", "inserted", "updated", total("inserted").alias("total_events"),
        total("complete").alias("complete_events"),
        F.when(total("with_volume") > 0, total("volume").cast("double")).alias("total_volume")).where("load_hour is not null")
