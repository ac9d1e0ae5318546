"""Pipeline-health reports: job runs, collection statistics, consumer
progress, error logs and batch writes.

Runs are logged as separate start and end records; ``fold_runs`` reduces
them to one row per run with a single ``groupBy(run_id)``: conditional
``min``/``max`` of structs pick the earliest start and the latest end in
the same aggregation, so no self-join is needed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import pct_rounded, since, ts_lit


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Microseconds from ``start`` to ``end`` (negative when end is earlier)."""
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("MICROSECOND", start, end)


def fold_runs(run_events: DataFrame) -> DataFrame:
    """One row per run with a start record: type, times, final status,
    record count, error, metadata and duration in seconds."""
    is_start = F.col("record_type") == "start"
    is_end = F.col("record_type") == "end"
    runs = run_events.groupBy("run_id").agg(
        F.min(F.when(is_start, F.struct("logged_at", "run_type", "metadata"))).alias("_s"),
        F.max(F.when(is_end, F.struct("logged_at", "status", "records_processed", "error_message"))).alias("_e"),
    )
    has_end = F.col("_e").isNotNull()
    return runs.where(F.col("_s").isNotNull()).select(
        "run_id",
        F.col("_s.run_type").alias("run_type"),
        F.col("_s.logged_at").alias("start_time"),
        F.col("_e.logged_at").alias("end_time"),
        F.when(has_end, F.col("_e.status")).otherwise(F.lit("running")).alias("status"),
        F.when(has_end, F.col("_e.records_processed")).otherwise(F.lit(0).cast("bigint")).alias("records_processed"),
        F.col("_e.error_message").alias("error_message"),
        F.col("_s.metadata").alias("metadata"),
        (micros_between("_s.logged_at", "_e.logged_at") / F.lit(1e6)).alias("duration_seconds"),
    )


def run_summary(runs: DataFrame) -> DataFrame:
    """Finished runs per (run_type, status): count, records, mean duration in
    seconds and the latest start."""
    micros = micros_between("start_time", "end_time")
    agg = runs.where(F.col("end_time").isNotNull()).groupBy("run_type", "status").agg(
        F.count(F.lit(1)).alias("total_runs"),
        F.sum("records_processed").alias("total_records"),
        F.sum(micros).alias("_us"),
        F.count(micros).alias("_n"),
        F.max("start_time").alias("last_run"),
    )
    return agg.select(
        "run_type", "status", "total_runs", "total_records",
        (F.col("_us").cast("double") / F.col("_n") / F.lit(1e6)).alias("avg_duration_seconds"),
        "last_run",
    ).orderBy("run_type", "status")


def recent_run_summary(runs: DataFrame, as_of: dt.datetime, hours: int = 24) -> DataFrame:
    """Runs started since ``as_of - hours`` (finished or not) per
    (run_type, status): count, records and mean duration in milliseconds
    over the runs that ended."""
    micros = micros_between("start_time", "end_time")
    agg = runs.where(since("start_time", as_of, dt.timedelta(hours=hours))).groupBy(
        "run_type", "status"
    ).agg(
        F.count(F.lit(1)).alias("run_count"),
        F.sum("records_processed").alias("total_records"),
        F.sum(micros).alias("_us"),
        F.count(micros).alias("_n"),
    )
    return agg.select(
        "run_type", "status", "run_count", "total_records",
        F.when(F.col("_n") > 0, F.col("_us").cast("double") / F.col("_n") / F.lit(1e3)).alias("avg_duration_ms"),
    ).orderBy("run_type", "status")


def latest(df: DataFrame, time_col: str, tie_col: str, n: int = 10) -> DataFrame:
    """The newest n rows, ties by ``tie_col`` descending."""
    return df.orderBy(F.col(time_col).desc(), F.col(tie_col).desc()).limit(n)


def latest_runs(runs: DataFrame, n: int = 10) -> DataFrame:
    return latest(runs, "start_time", "run_id", n).select(
        "run_id", "run_type", "start_time", "end_time", "status", "records_processed", "error_message"
    )


def latest_collection_sizes(stats: DataFrame, n: int = 10) -> DataFrame:
    """Newest statistics rows with the size recorded in their metadata."""
    return latest(stats, "timestamp", "id", n).select(
        "id", "timestamp", "collection_name", "document_count",
        F.get_json_object("metadata", "$.size_bytes").alias("size_bytes"),
    )


def partition_offsets(messages: DataFrame) -> DataFrame:
    """Per topic partition: messages held and lowest and highest offset."""
    return messages.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages_count"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
    ).orderBy("topic", "partition")


def batch_write_summary(batches: DataFrame) -> DataFrame:
    """Per collection and day: write batches, documents and durations."""
    day = F.date_trunc("day", F.col("timestamp")).cast("timestamp_ntz")
    agg = batches.groupBy("collection", day.alias("day")).agg(
        F.count(F.lit(1)).alias("batches"),
        F.sum("count").alias("documents"),
        F.sum("duration_ms").alias("_ms"),
        F.max("duration_ms").alias("max_duration_ms"),
    )
    return agg.select(
        "collection", "day", "batches", "documents",
        (F.col("_ms").cast("double") / F.col("batches")).alias("avg_duration_ms"),
        "max_duration_ms",
    ).orderBy("collection", "day")


def snapshot_history(stats: DataFrame) -> DataFrame:
    """Per collection (NULL included): rows, largest document count and first
    and last record times."""
    return stats.groupBy("collection_name").agg(
        F.count(F.lit(1)).alias("nb_entries"),
        F.max("document_count").alias("max_documents"),
        F.min("timestamp").alias("first_entry"),
        F.max("timestamp").alias("last_entry"),
    ).orderBy(F.col("collection_name").asc_nulls_last())


def collection_growth(stats: DataFrame) -> DataFrame:
    """Per collection and day: the last snapshot's document count, its size in
    megabytes, and the documents added since the collection's previous day.

    Only rows that record ``size_bytes`` as a number are snapshots."""
    size = F.try_variant_get(F.try_parse_json("metadata"), "$.size_bytes", "variant")
    is_number = F.schema_of_variant(size).rlike("^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)")
    snapshots = stats.where(is_number).select(
        "collection_name", F.date_trunc("day", "timestamp").cast("timestamp_ntz").alias("day"), "timestamp", "id",
        "document_count", F.try_variant_get(size, "$", "double").alias("size_bytes"))
    last = F.max_by(F.struct("document_count", "size_bytes"), F.struct("timestamp", "id"))
    days = snapshots.groupBy("collection_name", "day").agg(last.alias("_last")).select("collection_name", "day", "_last.*")
    previous = F.lag("document_count").over(Window.partitionBy("collection_name").orderBy("day"))
    return days.select(
        "collection_name", "day", "document_count", F.round(F.col("size_bytes") / 1048576, 2).alias("size_mb"),
        (F.col("document_count") - previous).alias("documents_added"))


def collection_health(stats: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per collection, over rows since midnight of ``as_of``'s day: the last
    time, minutes since it (fractional) and the number of rows."""
    midnight = dt.datetime.combine(as_of.date(), dt.time())
    agg = stats.where(F.col("timestamp") >= ts_lit(midnight)).groupBy("collection_name").agg(
        F.max("timestamp").alias("last_update"), F.count(F.lit(1)).alias("total_entries_today")
    )
    return agg.select(
        "collection_name",
        "last_update",
        (micros_between(F.col("last_update"), ts_lit(as_of)).cast("double") / F.lit(6e7)).alias(
            "minutes_since_last_update"
        ),
        "total_entries_today",
    ).orderBy(F.col("collection_name").asc_nulls_last())


RAW_COLLECTION = "raw_events"
CLEANED_COLLECTION = "cleaned_events"


def recent_raw_count(stats: DataFrame, as_of: dt.datetime, hours: int = 1) -> DataFrame:
    """The largest raw document count recorded since ``as_of - hours``, 0
    when none was recorded."""
    return stats.where(
        (F.col("collection_name") == RAW_COLLECTION) & since("timestamp", as_of, dt.timedelta(hours=hours))
    ).agg(F.coalesce(F.max("document_count"), F.lit(0).cast("bigint")).alias("raw_count"))


def quality_comparison(quality: DataFrame, stats: DataFrame, as_of: dt.datetime, hours: int = 1) -> DataFrame:
    """Two labelled rows: the curated table's quality summary and the raw
    collection's largest recent document count (NULL when none)."""
    cleaned = quality.select(F.lit("cleaned").alias("data_source"), "*")
    raw = stats.where(
        (F.col("collection_name") == RAW_COLLECTION) & since("timestamp", as_of, dt.timedelta(hours=hours))
    ).agg(F.max("document_count").alias("total_records")).select(F.lit("raw").alias("data_source"), "total_records")
    return cleaned.unionByName(raw, allowMissingColumns=True)


def expire_before(df: DataFrame, column: str, cutoff: dt.datetime, keep_null: bool = False) -> DataFrame:
    """Rows whose ``column`` is at or after ``cutoff`` (and NULL ones when
    ``keep_null``)."""
    keep = F.col(column) >= ts_lit(cutoff)
    if keep_null:
        keep = keep | F.col(column).isNull()
    return df.where(keep)


def run_failure_rate(runs: DataFrame) -> DataFrame:
    """Per run type and day of start: runs, failed runs, runs still
    running, and the failed percentage of the runs that ended, rounded to 2
    places (NULL when none ended)."""
    day = F.date_trunc("day", F.col("start_time")).cast("timestamp_ntz")
    agg = runs.groupBy("run_type", day.alias("day")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == "failed").alias("failed"),
        F.count_if(F.col("end_time").isNull()).alias("running"),
        F.count_if(F.col("end_time").isNotNull()).alias("_ended"),
    )
    return agg.select(
        "run_type", "day", "runs", "failed", "running", pct_rounded("failed", "_ended").alias("failure_pct")
    ).orderBy("run_type", "day")


def hourly_operations(messages: DataFrame, progress: DataFrame, writes: DataFrame, runs: DataFrame, errors: DataFrame) -> DataFrame:
    """One row per hour with anything in it: messages produced and consumed, documents
    written, runs started, those of them that failed, and errors.

    Each log is reduced to its hours first, so only a few rows per hour are combined."""
    names = ("produced", "consumed", "documents_written", "runs_started", "runs_failed", "errors")

    def per_hour(log: DataFrame, time: str, **measures: Column) -> DataFrame:
        hour = F.date_trunc("hour", time).cast("timestamp_ntz").alias("hour")
        found = log.groupBy(hour).agg(*[measure.cast("long").alias(name) for name, measure in measures.items()])
        return found.select("hour", *[F.col(n) if n in measures else F.lit(None).cast("long").alias(n) for n in names])

    rows = F.count(F.lit(1))
    hours = per_hour(messages, "msg_ts", produced=rows)
    for part in (
        per_hour(progress, "timestamp", consumed=F.sum("messages_count")),
        per_hour(writes, "timestamp", documents_written=F.sum("count")),
        per_hour(runs, "start_time", runs_started=rows, runs_failed=F.count_if(F.col("status") == "failed")),
        per_hour(errors, "timestamp", errors=rows),
    ):
        hours = hours.unionByName(part)
    return hours.groupBy("hour").agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in names]).orderBy("hour")
