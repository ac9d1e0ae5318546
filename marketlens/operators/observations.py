"""Per-event analytics over the raw collection's repeated observations.

The feed is polled repeatedly, so one event is observed many times and a
few events dominate (one may hold a tenth of all documents).  Every
operator here is a ``groupBy`` with partial aggregation: each task first
reduces its own rows per key, so a hot event costs one partial row per task
instead of funnelling its documents into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.documents import Field, to_number, with_doc, with_fields


def observations(raw: DataFrame) -> DataFrame:
    """``doc_id, seq, event_id, title, category`` per raw document; the event
    id is the payload's ``id`` as text, NULL when missing, null or ''."""
    fields = with_fields(with_doc(raw), ("id", "title", "category"))
    return fields.select(
        "doc_id",
        "seq",
        F.when(Field("id").t != "", Field("id").t).alias("event_id"),
        Field("title").t.alias("title"),
        Field("category").t.alias("category"),
    )


def latest_observation_per_event(raw: DataFrame) -> DataFrame:
    """One row per event id: how often it was observed and its newest
    document (largest ``seq``) with title and category."""
    latest = F.max(F.struct("seq", "doc_id", "title", "category"))
    agg = (
        observations(raw)
        .where(F.col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(F.count(F.lit(1)).alias("observations"), latest.alias("_l"))
    )
    return agg.select(
        "event_id", "observations",
        F.col("_l.doc_id").alias("doc_id"), F.col("_l.seq").alias("seq"),
        F.col("_l.title").alias("title"), F.col("_l.category").alias("category"),
    )


def approx_distinct_events_by_category(raw: DataFrame) -> DataFrame:
    """Per category (NULL included): documents with an event id and the
    distinct event ids behind them, counted exactly.

    Events are counted per category and id first, so a hot event is one row by
    the time categories are."""
    return (
        observations(raw)
        .where(F.col("event_id").isNotNull())
        .groupBy("category", "event_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("category")
        .agg(F.sum("_n").alias("observations"), F.count(F.lit(1)).alias("approx_events"))
    )


def frequent_events(raw: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Event ids holding at least ``min_share`` of the documents with an id.

    Counts are exact; the total is a scalar subquery over the per-event
    counts, which reuses their shuffle."""
    counts = observations(raw).where(F.col("event_id").isNotNull()).groupBy("event_id").agg(
        F.count(F.lit(1)).alias("est_count")
    )
    total = counts.agg(F.sum("est_count")).scalar()
    return (
        counts.where(F.col("est_count") >= total * F.lit(min_share))
        .select("event_id", "est_count", (F.col("est_count") * F.lit(100.0) / total).alias("share_pct"))
        .orderBy(F.col("est_count").desc(), "event_id")
    )


def event_volume_history(raw: DataFrame) -> DataFrame:
    """Per event id, how its volume moved across repeated observations:
    first and last observation time (``ingested_at``), the volume of the
    first and of the last observation (by ``seq``), and the lowest and
    highest volume seen.  Volume is the document's ``volume`` converted as
    the curated table converts it (NULL when absent or not a number)."""
    fields = with_fields(with_doc(raw), ("id", "volume"))
    volume = to_number(Field("volume"), 20, 2)
    rows = fields.select(
        "seq", "ingested_at",
        F.when(Field("id").t != "", Field("id").t).alias("event_id"),
        volume.alias("volume"),
    ).where(F.col("event_id").isNotNull())
    agg = rows.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("observations"),
        F.min("ingested_at").alias("first_seen"),
        F.max("ingested_at").alias("last_seen"),
        F.min(F.struct("seq", "volume")).alias("_first"),
        F.max(F.struct("seq", "volume")).alias("_last"),
        F.min("volume").alias("min_volume"),
        F.max("volume").alias("max_volume"),
    )
    return agg.select(
        "event_id", "observations", "first_seen", "last_seen",
        F.col("_first.volume").alias("first_volume"), F.col("_last.volume").alias("last_volume"),
        "min_volume", "max_volume",
    )
