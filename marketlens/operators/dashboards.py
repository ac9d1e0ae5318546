"""Dashboard refreshes: every panel of a dashboard from as few scans as
possible.

Most panels are small aggregates of the curated table by different keys
(category, status, day or hour, or none).  ``groupingSets`` computes all of
them in one aggregation over one scan; each panel then filters its own
grouping set out of that small result.  The aggregate is checkpointed
(a reliable checkpoint in the session's shared folder) before the panels
split it: otherwise the optimizer pushes each panel's filter below the
aggregation and every panel scans the table again.  So the table is read
once for all aggregate panels and once more for the top-n listing.

Panels come back in one long frame: ``panel, position, label, bucket,
metric, value`` (one row per panel entry and metric), the shape a chart
layer consumes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import (
    decimal_rounded,
    event_status,
    is_present,
    mean_rounded,
    pct_rounded,
    ts_lit,
)
from marketlens.operators import rankings
from marketlens.operators.operations import recent_raw_count
from marketlens.session import shared_dir

PANEL_COLUMNS = ("panel", "position", "label", "bucket", "metric", "value")


def panel(df: DataFrame, name: str, order: list[Column], metrics: dict[str, Column],
          label: Column | None = None, bucket: Column | None = None, limit: int | None = None) -> DataFrame:
    """Melt a small result into panel rows, numbering entries by ``order``."""
    if limit is not None:
        df = df.orderBy(*order).limit(limit)
    numbered = df.withColumn("_position", F.row_number().over(Window.orderBy(*order)))
    entries = F.array(*[F.struct(F.lit(m).alias("metric"), c.cast("double").alias("value")) for m, c in metrics.items()])
    return numbered.select(
        F.lit(name).alias("panel"),
        F.col("_position").cast("int").alias("position"),
        (label if label is not None else F.lit(None)).cast("string").alias("label"),
        (bucket if bucket is not None else F.lit(None)).cast("timestamp_ntz").alias("bucket"),
        F.inline(entries),
    )


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _materialise(small: DataFrame) -> DataFrame:
    """Compute a small aggregate once and cut its lineage."""
    shared_dir(small.sparkSession)
    return small.checkpoint(eager=True)


def _sets(aggregated: DataFrame, key: str) -> DataFrame:
    """Rows of the grouping set keyed by ``key`` (``None`` for the total)."""
    return aggregated.where(F.col("_set") == key)


def cleaned_dashboard(events: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Count, top 10 and top 8 categories, top 20 events, volume by
    category and daily inserts of the last 7 days."""
    day = F.when(
        F.col("inserted_at") >= ts_lit(as_of - dt.timedelta(days=7)),
        F.date_trunc("day", "inserted_at").cast("timestamp_ntz"),
    )
    base = events.select("category", "volume_num", day.alias("_day"))
    agg = base.groupingSets([["category"], ["_day"], []], "category", "_day").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("volume_num").alias("nv"),
        F.sum("volume_num").alias("vs"),
        F.grouping_id().alias("_gid"),
    )
    # grouping_id bits: category is the high bit, _day the low bit.
    agg = agg.withColumn(
        "_set", F.when(F.col("_gid") == 1, "category").when(F.col("_gid") == 2, "day").otherwise("total")
    )
    agg = _materialise(agg)
    cats = _sets(agg, "category").where(F.col("category").isNotNull())
    by_count = [F.col("n").desc(), F.col("category").asc()]
    top8 = cats.orderBy(*by_count).limit(8)
    top8 = top8.withColumn("share", F.col("n") * F.lit(100.0) / F.sum("n").over(Window.partitionBy()))
    with_volume = cats.where(F.col("nv") > 0).select(
        "category", F.col("nv").alias("total_events"),
        mean_rounded("vs", "nv").alias("avg_volume"), decimal_rounded("vs").alias("total_volume"),
    )
    top20 = rankings.top_events(events, 20)
    frames = [
        panel(_sets(agg, "total"), "event_count", [F.lit(1)], {"row_count": F.col("n")}),
        panel(cats, "top_categories", by_count, {"event_count": F.col("n")}, label=F.col("category"), limit=10),
        panel(top8, "category_share", by_count, {"event_count": F.col("n"), "share_pct": F.col("share")},
              label=F.col("category")),
        panel(top20, "top_events", [F.col("volume_num").desc_nulls_last(), F.col("id").asc()],
              {"volume_num": F.col("volume_num")}, label=F.col("title"), bucket=F.col("end_date")),
        panel(with_volume, "volume_by_category", [F.col("total_volume").desc(), F.col("category").asc()],
              {"total_events": F.col("total_events"), "avg_volume": F.col("avg_volume"),
               "total_volume": F.col("total_volume")}, label=F.col("category"), limit=10),
        panel(_sets(agg, "day").where(F.col("_day").isNotNull()), "daily_inserts", [F.col("_day").asc()],
              {"inserted_count": F.col("n")}, bucket=F.col("_day")),
    ]
    return _union(frames)


def comparison_dashboard(events: DataFrame, stats: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Raw and curated counts, the two quality rows, top 15 categories,
    status shares, the detailed top 30, hourly inserts of the last 24 hours
    and completeness by category."""
    img, ico, ser = is_present("image"), is_present("icon"), is_present("series_slug")
    hour = F.when(
        F.col("inserted_at") >= ts_lit(as_of - dt.timedelta(hours=24)),
        F.date_trunc("hour", "inserted_at").cast("timestamp_ntz"),
    )
    base = events.select(
        "category", "volume_num", event_status("end_date", as_of).alias("status"), hour.alias("_hour"),
        img.alias("_img"), ico.alias("_ico"), ser.alias("_ser"),
    )
    agg = base.groupingSets([["category"], ["status"], ["_hour"], []], "category", "status", "_hour").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("_img").alias("with_images"),
        F.count_if("_ico").alias("with_icons"),
        F.count_if("_ser").alias("with_series"),
        F.count_if(F.col("_img") & F.col("_ico")).alias("both"),
        F.count_if(F.col("_img") & F.col("_ico") & F.col("_ser")).alias("complete"),
        F.count("volume_num").alias("nv"),
        F.sum("volume_num").alias("vs"),
        F.grouping_id().alias("_gid"),
    )
    # grouping_id bits: category 4, status 2, _hour 1 (a set bit = not grouped).
    agg = agg.withColumn(
        "_set",
        F.when(F.col("_gid") == 3, "category").when(F.col("_gid") == 5, "status")
        .when(F.col("_gid") == 6, "hour").otherwise("total"),
    )
    agg = _materialise(agg)
    total = _sets(agg, "total")
    cats = _sets(agg, "category").where(F.col("category").isNotNull())
    unique = cats.agg(F.count(F.lit(1))).scalar()
    quality = total.select(
        "n", unique.alias("unique_categories"), "with_images", "with_icons", "with_series",
        pct_rounded("both", "n").alias("quality_pct"),
    )
    raw = recent_raw_count(stats, as_of)
    by_count = [F.col("n").desc(), F.col("category").asc()]
    statuses = _sets(agg, "status").withColumn(
        "share", F.col("n") * F.lit(100.0) / F.sum("n").over(Window.partitionBy())
    )
    completeness = cats.select(
        "category", "n", "with_images", "with_icons", "with_series",
        pct_rounded("complete", "n").alias("completeness_pct"),
        mean_rounded("vs", "nv").alias("avg_volume"), decimal_rounded("vs").alias("total_volume"),
    )
    detail = rankings.top_events_detail(events, as_of, 30)
    frames = [
        panel(raw, "raw_count", [F.lit(1)], {"raw_count": F.col("raw_count")}),
        panel(total, "cleaned_count", [F.lit(1)], {"row_count": F.col("n")}),
        panel(quality, "quality_cleaned", [F.lit(1)], {
            "total_records": F.col("n"), "unique_categories": F.col("unique_categories"),
            "with_images": F.col("with_images"), "with_icons": F.col("with_icons"),
            "with_series": F.col("with_series"), "quality_pct": F.col("quality_pct")}),
        panel(cats, "top_categories", by_count, {"event_count": F.col("n")}, label=F.col("category"), limit=15),
        panel(statuses, "status_share", [F.col("status").asc()], {"event_count": F.col("n"), "share_pct": F.col("share")},
              label=F.col("status")),
        panel(detail, "top_events_detail", [F.col("volume_num").desc_nulls_last(), F.col("id").asc()],
              {"volume_num": F.col("volume_num"), "has_image": F.col("has_image").cast("int"),
               "has_icon": F.col("has_icon").cast("int")}, label=F.col("title"), bucket=F.col("end_date")),
        panel(_sets(agg, "hour").where(F.col("_hour").isNotNull()), "hourly_inserts", [F.col("_hour").asc()],
              {"inserted_count": F.col("n")}, bucket=F.col("_hour")),
        panel(completeness, "completeness_by_category", [F.col("n").desc(), F.col("category").asc()], {
            "total_events": F.col("n"), "with_images": F.col("with_images"), "with_icons": F.col("with_icons"),
            "with_series": F.col("with_series"), "completeness_pct": F.col("completeness_pct"),
            "avg_volume": F.col("avg_volume"), "total_volume": F.col("total_volume")},
            label=F.col("category"), limit=15),
    ]
    return _union(frames)
