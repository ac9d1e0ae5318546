"""Streaming jobs.  Each takes the topic (a Kafka options dict or a file-log
folder), output folders and a checkpoint folder, and returns the running
``StreamingQuery``; ``drain`` waits for an ``availableNow`` run.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens.functions.columns import ts_lit
from marketlens.operators import ingest
from marketlens.operators.changes import SEEN_SCHEMA, feed_changes, feed_elements, last_seen
from marketlens.operators.cleaning import drop_keys
from marketlens.session import prepare
from marketlens.sources.feed import stream_pages
from marketlens.sources.topic import stream_topic
from marketlens.streaming.decode import category_totals, decode_events, hourly_quality, quality_alerts
from marketlens.streaming.sinks import batch_folder, write_batch

log = logging.getLogger(__name__)

# Most messages written at a time when landing.
BATCH_SIZE = 100
PREVIEW_ROWS = 20


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()


def stream_decode_events(spark: SparkSession, topic, sink: str | None, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Stateless decode of every message into the seven fields, appended to
    a Parquet folder by Spark's exactly-once file sink.  Without a ``sink``,
    the console shows the first ``PREVIEW_ROWS`` rows of each micro-batch."""
    prepare(spark)
    decoded = decode_events(stream_topic(spark, topic))
    if sink is None:
        writer = decoded.writeStream.format("console").option("truncate", False).option("numRows", PREVIEW_ROWS)
    else:
        writer = decoded.writeStream.format("parquet").option("path", sink)
    return _start(writer.outputMode("append"), checkpoint, available_now)


def stream_category_totals(spark: SparkSession, topic, sink: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Running all-time totals per category; after each micro-batch the
    complete totals replace the Parquet folder ``sink``."""
    prepare(spark)
    return _replace_each_batch(category_totals(decode_events(stream_topic(spark, topic))), sink, checkpoint, available_now)


def _replace_each_batch(totals: DataFrame, sink: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(sink)

    return _start(totals.writeStream.outputMode("complete").foreachBatch(replace), checkpoint, available_now)


def stream_hourly_quality(spark: SparkSession, topic, sink: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Share of events with image and icon per hour of message time, with an
    alert where it is low; each micro-batch replaces the Parquet folder ``sink``."""
    prepare(spark)
    return _replace_each_batch(quality_alerts(hourly_quality(stream_topic(spark, topic))), sink, checkpoint, available_now)


def stream_totals_to_table(spark: SparkSession, topic, table: str, checkpoint: str,
                           available_now: bool = True, on_batch=None) -> StreamingQuery:
    """Append, per micro-batch, the running totals of the categories that
    changed in it, keyed by ``batch_id``; a replayed batch replaces its own
    rows.  ``on_batch(batch_id, rows)`` receives each batch's row count."""
    prepare(spark)
    totals = category_totals(decode_events(stream_topic(spark, topic)))

    def append(batch: DataFrame, batch_id: int) -> None:
        obs = Observation(f"totals_{batch_id}")
        write_batch(batch.observe(obs, F.count(F.lit(1)).alias("rows")), table, batch_id)
        rows = obs.get["rows"]
        log.info("stream_totals_to_table: batch %s wrote %s rows", batch_id, rows)
        if on_batch is not None:
            on_batch(batch_id, rows)

    return _start(totals.writeStream.outputMode("update").foreachBatch(append), checkpoint, available_now)


# Record kinds of the landing stream's batch log, with their columns.
BATCH_LOG_COLUMNS = {
    "batch_inserts": ("timestamp", "collection", "count", "duration_ms"),
    "topic_metrics": ("timestamp", "topic", "partition", "offset", "messages_count", "lag", "consumer_group"),
    "error_logs": ("timestamp", "source", "error_type", "error_message", "stack_trace", "context"),
}

# One micro-batch's log records, over its messages as view {view} and the documents
# it wrote as view {written}: one batch-insert record per file, which shares the
# time of the whole write, one progress record per topic partition and one
# decode-error record per message that does not hold a JSON object.
BATCH_LOG_SQL = """
SELECT 'batch_inserts' AS kind, CAST(:stamp AS TIMESTAMP_NTZ) AS timestamp, 'raw_events' AS collection,
       count(*) AS count, CAST(:elapsed * count(*) / :rows AS BIGINT) AS duration_ms,
       CAST(NULL AS STRING) AS topic, CAST(NULL AS INT) AS partition, CAST(NULL AS BIGINT) AS offset,
       CAST(NULL AS BIGINT) AS messages_count, CAST(NULL AS BIGINT) AS lag, CAST(NULL AS STRING) AS consumer_group,
       CAST(NULL AS STRING) AS source, CAST(NULL AS STRING) AS error_type, CAST(NULL AS STRING) AS error_message,
       CAST(NULL AS STRING) AS stack_trace, CAST(NULL AS STRING) AS context
FROM {written}
GROUP BY file
UNION ALL
SELECT 'topic_metrics', CAST(:stamp AS TIMESTAMP_NTZ), NULL, NULL, NULL, topic, partition, max(offset), count(*),
       NULL, :consumer_group, NULL, NULL, NULL, NULL, NULL
FROM {view}
GROUP BY topic, partition
UNION ALL
SELECT 'error_logs', CAST(:stamp AS TIMESTAMP_NTZ), NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
       'consumer', 'json_decode_error', 'message value is not a JSON object', NULL,
       to_json(named_struct('topic', topic, 'partition', partition, 'offset', offset))
FROM {view}
WHERE NOT {is_object}
"""


def read_batch_log(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """One record kind of a landing stream's batch log, in its own columns."""
    return spark.read.parquet(path).where(F.col("kind") == kind).select(*BATCH_LOG_COLUMNS[kind], "batch_id")


def stream_land_raw(spark: SparkSession, topic, raw: str, checkpoint: str, as_of: dt.datetime,
                    batch_log: str, consumer_group: str = "marketlens-loader",
                    available_now: bool = True, max_per_trigger: int | None = None) -> StreamingQuery:
    """Land the topic as raw documents, written ``BATCH_SIZE`` messages at a time.

    A micro-batch takes whatever has arrived (``max_per_trigger`` caps it for
    Kafka), however long the log's segments are, and its tasks write files of at
    most ``BATCH_SIZE`` documents.  So small writes cost no job each.

    The batch log gets one ``batch_inserts`` record per written file, one
    ``topic_metrics`` record per partition and one ``error_logs`` record per
    undecodable message (partitioned by ``kind``).  Documents and log go under the
    micro-batch's ``batch_id``, so a replayed one replaces rather than repeats
    them, and Spark commits its progress only after both writes succeeded: a stop
    at any message loses and repeats none."""
    prepare(spark)
    messages = stream_topic(spark, topic, max_per_trigger=max_per_trigger)

    view = f"landing_batch_{uuid.uuid4().hex[:12]}"
    log_sql = BATCH_LOG_SQL.format(view=view, written=f"{view}_written", is_object=ingest.OBJECT_TEXT_SQL.format(col="value"))

    def land(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        started = time.monotonic()
        batch = batch.persist()
        try:
            obs = Observation(f"land_{batch_id}")
            docs = ingest.land_documents(batch, as_of).observe(obs, F.count(F.lit(1)).alias("rows"))
            write_batch(docs, raw, batch_id, BATCH_SIZE)
            rows = obs.get["rows"]
            elapsed = int((time.monotonic() - started) * 1000)
            batch.createOrReplaceTempView(view)
            session.read.schema(docs.schema).parquet(batch_folder(raw, batch_id)).select(
                F.input_file_name().alias("file")).createOrReplaceTempView(f"{view}_written")
            log = session.sql(log_sql, args={
                "stamp": as_of.isoformat(sep=" "), "rows": max(rows, 1), "elapsed": elapsed, "consumer_group": consumer_group,
            })
            write_batch(log, batch_log, batch_id)
        finally:
            session.catalog.dropTempView(view)
            session.catalog.dropTempView(f"{view}_written")
            batch.unpersist()

    return _start(messages.writeStream.foreachBatch(land), checkpoint, available_now)


def stream_clean_documents(spark: SparkSession, topic, sink: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Land and clean continuously: each message holding a JSON object
    becomes one cleaned document, appended by the exactly-once file sink."""
    prepare(spark)
    messages = stream_topic(spark, topic)
    cleaned = messages.where(ingest.is_object_text("value")).select(
        "topic", "partition", "offset",
        ingest.document_id(F.col("topic"), F.col("partition"), F.col("offset")).alias("doc_id"),
        drop_keys(F.try_parse_json("value")).alias("payload"),
    )
    return _start(cleaned.writeStream.format("parquet").option("path", sink).outputMode("append"),
                  checkpoint, available_now)


def stream_topic_metrics(spark: SparkSession, topic, table: str, checkpoint: str, as_of: dt.datetime,
                         consumer_group: str = "marketlens-loader", available_now: bool = True) -> StreamingQuery:
    """Append one progress row per partition per micro-batch: messages seen in
    the batch and the highest offset reached."""
    prepare(spark)
    messages = stream_topic(spark, topic)

    def record(batch: DataFrame, batch_id: int) -> None:
        rows = batch.groupBy("topic", "partition").agg(
            F.count(F.lit(1)).alias("messages_count"), F.max("offset").alias("offset")
        ).select(
            ts_lit(as_of).alias("timestamp"), "topic", "partition", "offset", "messages_count",
            F.lit(None).cast("bigint").alias("lag"), F.lit(consumer_group).alias("consumer_group"),
        )
        write_batch(rows, table, batch_id)

    return _start(messages.writeStream.foreachBatch(record), checkpoint, available_now)


def partition_progress(table: DataFrame) -> DataFrame:
    """Per partition, messages seen and highest offset over all batches."""
    return table.groupBy("topic", "partition").agg(
        F.sum("messages_count").cast("bigint").alias("messages_count"), F.max("offset").alias("max_offset")
    )


def stream_feed_changes(spark: SparkSession, pages: str, changes: str, errors: str, state: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Follow the polled feed pages and pass on events that are new or have changed.

    Each micro-batch is compared with ``state``, which holds a few bytes per column
    of each event's last element.  Changes, error rows of rejected pages and the new
    state go under the batch's ``batch_id``; a batch that is repeated after a stop
    starts from the state before it and replaces what it wrote."""
    prepare(spark)

    def compare(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        known = session.createDataFrame([], SEEN_SCHEMA)
        if batch_id:
            known = session.read.schema(SEEN_SCHEMA).parquet(batch_folder(state, batch_id - 1))
        elements = feed_elements(batch).persist()
        try:
            write_batch(feed_changes(elements, known), changes, batch_id)
            write_batch(last_seen(elements, known), state, batch_id)
        finally:
            elements.unpersist()
        write_batch(ingest.rejected_pages(batch), errors, batch_id)

    return _start(stream_pages(spark, pages).writeStream.foreachBatch(compare), checkpoint, available_now)
