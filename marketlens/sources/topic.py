"""The message topic, as Kafka or as a Parquet file log.

Both forms expose the same columns: ``topic, partition, offset, timestamp,
value`` (``value`` as text).  The file log is a folder of Parquet segments.
A streaming read may cap each micro-batch: ``max_per_trigger`` messages for
Kafka (``maxOffsetsPerTrigger``), ``segments_per_trigger`` files for the
file log, where segment size then bounds the batch.  Uncapped, Spark takes
everything available in as few micro-batches as it can.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOPIC_SCHEMA = "topic string, partition int, offset bigint, timestamp timestamp_ntz, value string"


def is_kafka(source) -> bool:
    return isinstance(source, dict)


def _kafka_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "topic", "partition", "offset",
        F.col("timestamp").cast("timestamp_ntz").alias("timestamp"),
        F.col("value").cast("string").alias("value"),
    )


def read_topic(spark: SparkSession, source) -> DataFrame:
    """Bounded read of every retained message."""
    if is_kafka(source):
        options = {"startingOffsets": "earliest", "endingOffsets": "latest", **source}
        return _kafka_columns(spark.read.format("kafka").options(**options).load())
    return spark.read.schema(TOPIC_SCHEMA).parquet(source)


def stream_topic(spark: SparkSession, source, max_per_trigger: int | None = None,
                 segments_per_trigger: int | None = None) -> DataFrame:
    """Unbounded read from the earliest retained message, optionally capping
    each micro-batch (see the module notes)."""
    if is_kafka(source):
        options = {"startingOffsets": "earliest", **source}
        if max_per_trigger is not None:
            options["maxOffsetsPerTrigger"] = str(max_per_trigger)
        return _kafka_columns(spark.readStream.format("kafka").options(**options).load())
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if segments_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", segments_per_trigger)
    return reader.parquet(source)


def write_topic(values: DataFrame, target, records_per_segment: int = 100) -> None:
    """Append one unkeyed message per row of ``values`` (column ``value``).

    Kafka assigns partition and offset itself.  The file log has no broker
    to do that, so it stores the value with NULL position columns; use
    ``write_topic_log`` for messages that already carry their position."""
    if is_kafka(target):
        values.select("value").write.format("kafka").options(**target).save()
        return
    values.select(
        F.lit(None).cast("string").alias("topic"), F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("bigint").alias("offset"), F.lit(None).cast("timestamp_ntz").alias("timestamp"),
        "value",
    ).write.mode("append").option("maxRecordsPerFile", records_per_segment).parquet(target)


def write_topic_log(messages: DataFrame, path: str, records_per_segment: int = 100) -> None:
    """Write positioned messages (``topic, partition, offset, timestamp,
    value``) as a file log of segments holding at most
    ``records_per_segment`` messages each, in offset order per partition."""
    (
        messages.select("topic", "partition", "offset", "timestamp", "value")
        .repartitionByRange("topic", "partition", "offset")
        .sortWithinPartitions("topic", "partition", "offset")
        .write.mode("append")
        .option("maxRecordsPerFile", records_per_segment)
        .parquet(path)
    )
