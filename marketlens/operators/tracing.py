"""Tracing across logs: errors to the runs they belong to, consumers to the
messages that they have not read.

Both match rows to the nearest of many others.  There are few run types and topic
partitions, so rows are ordered within blocks of time or of offsets, and one
small row per block carries over what lies outside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def attribute_errors_to_runs(errors: DataFrame, runs: DataFrame) -> DataFrame:
    """Every error with the latest started run of its source at that time, and
    whether it was still running; no run's columns are NULL where there is none."""
    run = F.struct("start_time", "run_id", "status", "end_time")
    hour = lambda name: F.date_trunc("hour", name).alias("_hour")
    starts = runs.where("run_type is not null").select(
        F.col("run_type").alias("source"), hour("start_time"), F.col("start_time").alias("timestamp"), run.alias("_run"))
    logged = errors.select("source", hour("timestamp"), "timestamp", "id", "error_type", F.lit(True).alias("_is_error"))
    rows = logged.unionByName(starts, allowMissingColumns=True)
    so_far = Window.partitionBy("source", "_hour").orderBy("timestamp").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy("source").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy("source", "_hour").agg(F.max("_run").alias("_run")).select(
        "source", "_hour", F.max("_run").over(earlier).alias("_carried"))
    found = rows.withColumn("_run", F.max("_run").over(so_far)).where("_is_error").join(carried, ["source", "_hour"], "left")
    return found.withColumn("_run", F.coalesce("_run", "_carried")).select(
        "id", "timestamp", "source", "error_type", "_run.run_id", F.col("_run.start_time").alias("run_start"),
        F.col("_run.status").alias("run_status"),
        F.when(F.col("_run").isNotNull(), F.col("_run.end_time").isNull() | (F.col("timestamp") <= F.col("_run.end_time"))).alias("during_run"))


# Offsets per block, as a power of two.
BLOCK_BITS = 20


def consumer_lag(metrics: DataFrame, messages: DataFrame) -> DataFrame:
    """Per topic partition and consumer group, the messages beyond the highest
    offset it reached and the earliest time among them."""
    groups = metrics.where("partition is not null and offset is not null").groupBy("topic", "partition", "consumer_group").agg(
        F.max("offset").alias("reached_offset"), F.max("timestamp").alias("last_report"))
    reached = groups.select("topic", "partition", F.col("reached_offset").alias("offset")).distinct()
    sent = messages.select("topic", "partition", "offset", "msg_ts", F.lit(1).alias("_n"))
    rows = sent.unionByName(reached, allowMissingColumns=True).withColumn("_block", F.shiftright("offset", BLOCK_BITS))
    place = ["topic", "partition"]
    beyond = Window.partitionBy(*place, "_block").orderBy(F.col("offset").desc(), F.col("_n").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    later = Window.partitionBy(*place).orderBy(F.col("_block").desc()).rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy(*place, "_block").agg(F.sum("_n").alias("_n"), F.min("msg_ts").alias("_ts")).select(
        *place, "_block", F.sum("_n").over(later).alias("_later"), F.min("_ts").over(later).alias("_later_ts"))
    points = (
        rows.select(*place, "_block", "offset", "_n", F.sum("_n").over(beyond).alias("_unread"), F.min("msg_ts").over(beyond).alias("_ts"))
        .where("_n is null")
        .join(blocks, [*place, "_block"])
        .select(*place, F.col("offset").alias("reached_offset"),
                (F.coalesce("_unread", F.lit(0)) + F.coalesce("_later", F.lit(0))).cast("bigint").alias("lag"),
                F.least("_ts", "_later_ts").alias("unread_since"))
    )
    return groups.join(points, [*place, "reached_offset"]).select(
        *place, "consumer_group", "reached_offset", "last_report", "lag", "unread_since")
