"""Named Parquet tables under one base folder.

Every table is one Parquet dataset named ``<base>/<name>.parquet``.  Reads
are lazy, so column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The tables the pipeline reads and writes.
PIPELINE_TABLES = (
    "feed_pages",
    "feed_messages",
    "raw_documents",
    "market_events",
    "run_events",
    "topic_metrics",
    "error_logs",
    "collection_stats",
    "batch_inserts",
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Lazily read one named table."""
    return spark.read.parquet(table_path(base_dir, name))

