"""From the polled feed to topic messages to raw documents.

* A feed page is usable when its HTTP status is 200 and its body is a JSON
  array; each element becomes one unkeyed topic message.  Any other page is
  rejected whole and logged.
* A topic message is landed as a raw document when its value is a JSON
  object.  The document id is a hash of (topic, partition, offset), so a
  rerun lands the same ids, and ``seq`` is computed from offset and
  partition, so it orders documents without a global sort.

Everything is per-row (``posexplode`` of a page's array): no shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.columns import ts_lit
from marketlens.functions.documents import parse_whole

# seq = offset * PARTITION_SLOTS + partition; partitions must be fewer.
PARTITION_SLOTS = 1 << 20

DECODE_ERROR = "json_decode_error"
FORMAT_ERROR = "unexpected_format"


def page_array(body: Column) -> Column:
    """The page body's elements as ``array<variant>``; NULL unless the body is
    a JSON array."""
    return parse_whole(body).try_cast("array<variant>")


def usable_page(status: Column, elements: Column) -> Column:
    return (status == 200) & elements.isNotNull()


def feed_messages(pages: DataFrame) -> DataFrame:
    """One row per element of each usable page: ``page_id``, 0-based
    ``position`` and ``value`` (the element's JSON text).  Elements are not
    deduplicated and need not be objects."""
    with_elements = pages.select("page_id", page_array(F.col("body")).alias("_elements"), "http_status")
    return with_elements.where(usable_page(F.col("http_status"), F.col("_elements"))).select(
        "page_id", F.posexplode("_elements").alias("position", "_element")
    ).select("page_id", F.col("position").cast("int"), F.to_json("_element").alias("value"))


def rejected_pages(pages: DataFrame) -> DataFrame:
    """Error-log rows (source ``producer``) for pages that are not usable."""
    elements = page_array(F.col("body"))
    return pages.where(~F.coalesce(usable_page(F.col("http_status"), elements), F.lit(False))).select(
        F.col("fetched_at").alias("timestamp"),
        F.lit("producer").alias("source"),
        F.lit(FORMAT_ERROR).alias("error_type"),
        F.concat(F.lit("page is not a JSON array (HTTP "), F.col("http_status").cast("string"), F.lit(")")).alias(
            "error_message"
        ),
        F.lit(None).cast("string").alias("stack_trace"),
        F.to_json(F.struct("page_id", "request_url", "http_status")).alias("context"),
    )


def document_id(topic: Column, partition: Column, offset: Column) -> Column:
    """A 24-hex-character id that depends only on the message's position."""
    key = F.concat_ws("\u0000", topic, partition.cast("string"), offset.cast("string"))
    return F.substring(F.sha2(key, 256), 1, 24)


def landing_seq(partition: Column, offset: Column) -> Column:
    return offset * F.lit(PARTITION_SLOTS) + partition.cast("long")


# SQL for "the text column {col} is one JSON object and nothing else" (never NULL).
OBJECT_TEXT_SQL = (
    "coalesce(`{col}` RLIKE '^\\\\s*\\\\{{' AND `{col}` RLIKE '\\\\}}\\\\s*$' AND "
    "size(try_cast(try_parse_json(concat('[', `{col}`, ']')) AS array<variant>)) = 1, false)"
)


def is_object_text(column: str = "value") -> Column:
    """True when the text column parses as a JSON object (never NULL)."""
    return F.expr(OBJECT_TEXT_SQL.format(col=column))


def land_documents(messages: DataFrame, as_of: dt.datetime | Column) -> DataFrame:
    """Raw documents from topic messages: one per message holding a JSON
    object, payload unchanged byte for byte."""
    stamp = as_of if isinstance(as_of, Column) else ts_lit(as_of)
    return messages.where(is_object_text("value")).select(
        document_id(F.col("topic"), F.col("partition"), F.col("offset")).alias("doc_id"),
        landing_seq(F.col("partition"), F.col("offset")).alias("seq"),
        "topic",
        "partition",
        "offset",
        stamp.alias("ingested_at"),
        F.col("value").alias("payload"),
    )


def decode_errors(messages: DataFrame, as_of: dt.datetime | Column) -> DataFrame:
    """Error-log rows (source ``consumer``) for messages that do not hold a
    JSON object."""
    stamp = as_of if isinstance(as_of, Column) else ts_lit(as_of)
    return messages.where(~is_object_text("value")).select(
        stamp.alias("timestamp"),
        F.lit("consumer").alias("source"),
        F.lit(DECODE_ERROR).alias("error_type"),
        F.lit("message value is not a JSON object").alias("error_message"),
        F.lit(None).cast("string").alias("stack_trace"),
        F.to_json(F.struct("topic", "partition", "offset")).alias("context"),
    )


def not_landed(messages: DataFrame, landed: DataFrame) -> DataFrame:
    """Messages whose position is not in the landed collection yet."""
    keys = ["topic", "partition", "offset"]
    return messages.join(landed.select(*keys), keys, "left_anti")


DESTINATIONS = {"topic": ("topic",), "collection": ("collection",), "both": ("topic", "collection")}


def fan_out(elements: DataFrame, mode: str) -> DataFrame:
    """One row per (element, destination) for a fan-out mode."""
    if mode not in DESTINATIONS:
        raise ValueError(f"unknown fan-out mode {mode!r}")
    targets = F.array(*[F.lit(d) for d in DESTINATIONS[mode]])
    return elements.select("page_id", "position", F.explode(targets).alias("destination"), "value")
