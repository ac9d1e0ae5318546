"""Ingest jobs: feed pages to topic messages, messages to raw documents."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import ingest
from marketlens.operators.ids import assign_ids
from marketlens.plans.reference_time import resolve
from marketlens.session import prepare, run_dir
from marketlens.sources.collections import append_rows, read_collection, read_or_empty
from marketlens.sources.tables import read_table
from marketlens.sources.topic import write_topic


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, base_dir, name)


def feed_to_topic(spark: SparkSession, base_dir: str, topic=None, errors: str | None = None) -> DataFrame:
    """Send one message per element of every usable feed page to the topic
    (a Kafka options dict or a file-log folder) and log rejected pages.
    Returns the messages sent: ``page_id, position, value``."""
    pages = _table(spark, base_dir, "feed_pages")
    messages = ingest.feed_messages(pages)
    write_topic(messages, topic or run_dir(spark, "topic"))
    append_rows(ingest.rejected_pages(pages), errors or run_dir(spark, "error_logs"), "rejected_pages")
    return messages


def land_raw_documents(spark: SparkSession, base_dir: str, as_of: dt.datetime | None = None,
                       target: str | None = None, errors: str | None = None) -> DataFrame:
    """Append every not-yet-landed message holding a JSON object to the raw
    collection at ``target`` and log the others as decode errors.  Returns
    the documents this run landed."""
    messages = _table(spark, base_dir, "feed_messages").withColumnRenamed("msg_ts", "timestamp")
    as_of = resolve(as_of, messages, "timestamp")
    target, errors = target or run_dir(spark, "raw_documents"), errors or run_dir(spark, "error_logs")
    position = "topic string, partition int, offset bigint"
    pending = ingest.not_landed(messages, read_or_empty(spark, target, position))
    batch = run_dir(spark, "landing")
    append_rows(ingest.land_documents(pending, as_of), batch, "land_raw_documents")
    logged = read_or_empty(spark, errors, "error_type string, context string").where(F.col("error_type") == ingest.DECODE_ERROR)
    unlogged = ingest.not_landed(messages, logged.select(F.from_json("context", position).alias("_at")).select("_at.*"))
    append_rows(ingest.decode_errors(unlogged, as_of), errors, "decode_errors")
    append_rows(read_collection(spark, batch), target, "land_raw_append")
    return read_collection(spark, batch)


# Fan-out modes: send to the topic, the raw collection, or both.
FAN_OUT_MODE = "both"


def fan_out_events(spark: SparkSession, base_dir: str, mode: str = FAN_OUT_MODE, topic=None,
                   collection: str | None = None) -> DataFrame:
    """Read the feed once and send its events to the topic, the raw
    collection (with new ids), or both.  Returns one row per element and
    destination.

    The events are staged once in a run folder, so both destinations and
    the returned rows come from the same single read of the feed."""
    pages = _table(spark, base_dir, "feed_pages")
    staged = run_dir(spark, "feed_batch")
    append_rows(ingest.feed_messages(pages), staged, "feed_batch")
    elements = read_collection(spark, staged)
    destinations = ingest.DESTINATIONS[mode]
    if "topic" in destinations:
        write_topic(elements, topic or run_dir(spark, "topic"))
    if "collection" in destinations:
        stamp = F.current_timestamp().cast("timestamp_ntz")
        token = staged.rsplit("-", 1)[-1]
        collection = collection or run_dir(spark, "raw_documents")
        last = read_or_empty(spark, collection, "seq bigint").agg(F.coalesce(F.max("seq"), F.lit(0))).first()[0]
        numbered = assign_ids(elements, ["page_id", "position"], last + 1, name="seq")
        docs = numbered.select(
            F.substring(F.sha2(F.concat_ws("/", F.lit(token), "page_id", "position"), 256), 1, 24).alias("doc_id"),
            "seq", stamp.alias("ingested_at"), F.col("value").alias("payload"),
        )
        append_rows(docs, collection, "fan_out_collection")
    return ingest.fan_out(elements, mode)
