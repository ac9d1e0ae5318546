"""Jobs over the pipeline's own logs: runs, statistics, consumer progress,
errors and batch writes.

A job given no ``as_of`` takes the newest time of the table it reports on.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import census, operations, reports, tracing
from marketlens.plans.reference_time import resolve
from marketlens.session import prepare, run_dir
from marketlens.sources.collections import append_rows, read_collection, replace_collection
from marketlens.sources.tables import read_table


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, base_dir, name)


def _runs(spark, base_dir):
    return operations.fold_runs(_table(spark, base_dir, "run_events"))


def fold_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return _runs(spark, base_dir)


def run_failure_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return operations.run_failure_rate(_runs(spark, base_dir))


def run_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return operations.run_summary(_runs(spark, base_dir))


def recent_run_summary(spark: SparkSession, base_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    events = _table(spark, base_dir, "run_events")
    return operations.recent_run_summary(operations.fold_runs(events), resolve(as_of, events, "logged_at"))


def latest_runs(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    return operations.latest_runs(_runs(spark, base_dir), n)


def attribute_errors_to_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return tracing.attribute_errors_to_runs(_table(spark, base_dir, "error_logs"), _runs(spark, base_dir))


def consumer_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    return tracing.consumer_lag(_table(spark, base_dir, "topic_metrics"), _table(spark, base_dir, "feed_messages"))


def latest_errors(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    return operations.latest(_table(spark, base_dir, "error_logs"), "timestamp", "id", n)


def latest_topic_metrics(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    return operations.latest(_table(spark, base_dir, "topic_metrics"), "timestamp", "id", n)


def latest_collection_sizes(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    return operations.latest_collection_sizes(_table(spark, base_dir, "collection_stats"), n)


# Consumer group named on the progress rows this package appends.
CONSUMER_GROUP = "marketlens-loader"


def partition_offsets(spark: SparkSession, base_dir: str, as_of: dt.datetime | None = None,
                      target: str | None = None) -> DataFrame:
    """Messages and offsets per topic partition; the rows are also appended
    to a topic-metrics folder with time ``as_of``."""
    messages = _table(spark, base_dir, "feed_messages")
    result = operations.partition_offsets(messages)
    stamp = resolve(as_of, messages, "msg_ts")
    progress = result.select(
        F.lit(stamp.isoformat(sep=" ")).cast("timestamp_ntz").alias("timestamp"),
        "topic", "partition", F.col("max_offset").alias("offset"),
        "messages_count",
        F.lit(None).cast("bigint").alias("lag"), F.lit(CONSUMER_GROUP).alias("consumer_group"),
    )
    append_rows(progress, target or run_dir(spark, "topic_metrics"), "partition_offsets")
    return result


def batch_write_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return operations.batch_write_summary(_table(spark, base_dir, "batch_inserts"))


def collection_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    return operations.collection_growth(_table(spark, base_dir, "collection_stats"))


def snapshot_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return operations.snapshot_history(_table(spark, base_dir, "collection_stats"))


def _stats_job(spark, base_dir, as_of):
    stats = _table(spark, base_dir, "collection_stats")
    return stats, resolve(as_of, stats, "timestamp")


def collection_health(spark: SparkSession, base_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    stats, as_of = _stats_job(spark, base_dir, as_of)
    return operations.collection_health(stats, as_of)


def recent_raw_count(spark: SparkSession, base_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    stats, as_of = _stats_job(spark, base_dir, as_of)
    return operations.recent_raw_count(stats, as_of)


def quality_comparison(spark: SparkSession, base_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    stats, as_of = _stats_job(spark, base_dir, as_of)
    quality = reports.quality_summary(_table(spark, base_dir, "market_events"))
    return operations.quality_comparison(quality, stats, as_of)


# Days of history the retention jobs keep.
RETENTION_DAYS = 30


def expire_old_events(spark: SparkSession, base_dir: str, as_of: dt.datetime | None = None,
                      days: int = RETENTION_DAYS, target: str | None = None) -> DataFrame:
    """Rewrite the curated table without events that ended more than
    ``days`` before ``as_of`` (events without an end date stay) to a new
    folder; readers switch to it after the write."""
    events = _table(spark, base_dir, "market_events")
    as_of = resolve(as_of, events, "inserted_at")
    kept = operations.expire_before(events, "end_date", as_of - dt.timedelta(days=days), keep_null=True)
    target = target or run_dir(spark, "market_events")
    replace_collection(kept, target, "expire_old_events")
    return read_collection(spark, target).select(
        "id", "doc_id", "title", "category", "end_date", "inserted_at", "updated_at"
    )


def expire_old_stats(spark: SparkSession, base_dir: str, as_of: dt.datetime | None = None,
                     days: int = RETENTION_DAYS, target: str | None = None) -> DataFrame:
    """Rewrite the statistics table without rows older than ``days``."""
    stats, as_of = _stats_job(spark, base_dir, as_of)
    kept = operations.expire_before(stats, "timestamp", as_of - dt.timedelta(days=days))
    target = target or run_dir(spark, "collection_stats")
    replace_collection(kept, target, "expire_old_stats")
    return read_collection(spark, target)


def collection_census(spark: SparkSession, base_dir: str) -> DataFrame:
    return census.collection_census(_table(spark, base_dir, "raw_documents"))


def snapshot_collection_stats(spark: SparkSession, base_dir: str, as_of: dt.datetime | None = None,
                              target: str | None = None) -> DataFrame:
    """Record a size snapshot of the raw and cleaned collections; the rows
    are appended to a statistics folder and returned."""
    raw = _table(spark, base_dir, "raw_documents")
    snapshot = census.snapshot_collection_stats(raw, resolve(as_of, raw, "ingested_at"))
    target = target or run_dir(spark, "collection_stats")
    append_rows(census.stats_rows(snapshot), target, "snapshot_collection_stats")
    return snapshot


def operations_dashboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hour by hour, what the pipeline's jobs produced, consumed, wrote and failed at."""
    tables = [_table(spark, base_dir, name) for name in ("feed_messages", "topic_metrics", "batch_inserts")]
    return operations.hourly_operations(*tables, _runs(spark, base_dir), _table(spark, base_dir, "error_logs"))
