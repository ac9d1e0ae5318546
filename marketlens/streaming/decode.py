"""Decoding topic messages into the seven typed event fields, and running
per-category totals over them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.columns import pct_rounded
from marketlens.functions.documents import Field, with_fields
from marketlens.operators.ingest import is_object_text

# The fields the streaming consumer reads from each message.
EVENT_SCHEMA = (
    "id string, title string, category string, active string, closed string, volume double, liquidity double"
)


def decode_events(messages: DataFrame) -> DataFrame:
    """``partition, offset`` and the seven fields per message.

    Strings keep their text (a boolean becomes "true"/"false", a number,
    object or array its JSON text); volume and liquidity accept JSON numbers
    only.  A value that is not a JSON object gives NULL in all seven."""
    texts = messages.select("partition", "offset", F.col("value").cast("string").alias("value"))
    data = F.when(is_object_text("value"), F.from_json("value", EVENT_SCHEMA))
    events = texts.select("partition", "offset", data.alias("_e")).select("partition", "offset", "_e.*")
    # The parser also reads texts such as "NaN" as doubles; JSON numbers are finite.
    return events.withColumns({
        name: F.when(F.abs(name) < F.lit(float("inf")), F.col(name)) for name in ("volume", "liquidity")
    })


def category_totals(events: DataFrame) -> DataFrame:
    """All-time totals per category (NULL included): messages, mean and sum
    of non-NULL volume.  Works on a stream (stateful, one row of state per
    category, no watermark since totals never close) or on a batch."""
    agg = events.groupBy("category").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.avg("volume").alias("avg_volume"),
        F.sum("volume").alias("total_volume"),
    )
    return agg.select("category", "event_count", "avg_volume", "total_volume")


def hourly_quality(messages: DataFrame) -> DataFrame:
    """Messages, events (JSON objects) and events with image and icon per hour of
    message time.  Hours never close, so a late message still counts in its own."""
    texts = messages.select(F.date_trunc("hour", "timestamp").cast("timestamp_ntz").alias("hour"), is_object_text("value").alias("_is_event"), "value")
    fields = with_fields(texts.withColumn("_doc", F.when(F.col("_is_event"), F.try_parse_json("value"))), ("image", "icon"))
    filled = lambda name: F.coalesce(Field(name).t != "", F.lit(False))
    return fields.groupBy("hour").agg(
        F.count(F.lit(1)).alias("messages"), F.count_if("_is_event").alias("events"),
        F.count_if(filled("image") & filled("icon")).alias("complete_events"))


# Percentage of complete events below which an hour raises an alert.
ALERT_BELOW = 90


def quality_alerts(hours: DataFrame) -> DataFrame:
    """The share of complete events per hour, and whether it is too low."""
    return hours.withColumn("quality_pct", pct_rounded("complete_events", "events")).withColumn("alert", F.col("quality_pct") < ALERT_BELOW)


def newest_totals(table: DataFrame) -> DataFrame:
    """Per category, the totals row of the largest ``batch_id``."""
    newest = F.max_by(F.struct("batch_id", "event_count", "avg_volume", "total_volume"), "batch_id")
    return table.groupBy("category").agg(newest.alias("_n")).select(
        "category", "_n.batch_id", "_n.event_count", "_n.avg_volume", "_n.total_volume"
    )
