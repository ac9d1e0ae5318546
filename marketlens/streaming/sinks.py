"""Replay-safe micro-batch writes and stream draining."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def batch_folder(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/batch_id={int(batch_id)}"


def write_batch(df: DataFrame, path: str, batch_id: int, rows_per_file: int = 0) -> None:
    """Write a micro-batch's rows to the partition folder ``batch_id=<id>`` of
    ``path``, replacing what an earlier attempt of the same batch wrote
    there; readers of ``path`` see ``batch_id`` as a partition column.
    ``rows_per_file`` caps the rows of each file (0: no cap)."""
    df.write.mode("overwrite").option("maxRecordsPerFile", rows_per_file).parquet(batch_folder(path, batch_id))


def drain(query: StreamingQuery, timeout_seconds: float | None = None) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish, raising its error."""
    if timeout_seconds is None:
        query.awaitTermination()
    else:
        query.awaitTermination(timeout_seconds)
    if query.exception() is not None:
        raise query.exception()
    return query
