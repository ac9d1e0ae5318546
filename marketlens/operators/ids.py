"""Dense, ordered ids at scale.

A global ``row_number()`` over one ordering moves every row into a single
task.  Instead the rows are range-partitioned on the ordering columns, sorted
within each partition and written once with their partition and position.
Counting and numbering both read that stored copy, so they agree whatever
each of them selects.  The counts are one row per partition; their running
sum gives each partition's first id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import run_dir


def assign_ids(df: DataFrame, order_cols: list[str], start: int = 1, name: str = "id",
               partitions: int | None = None) -> DataFrame:
    """Add ``name``: ``start``, ``start + 1``, ... in the order of
    ``order_cols`` (which must be unique)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    pid = F.spark_partition_id()
    ranged = (
        df.repartitionByRange(n, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_pid", pid)
        .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33))
    )
    path = run_dir(spark, "ordered_rows")
    ranged.write.parquet(path)
    stored = spark.read.schema(ranged.schema).parquet(path)
    counts = stored.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        stored.join(F.broadcast(offsets), "_pid")
        .withColumn(name, F.col("_offset") + F.col("_pos") + F.lit(start).cast("long"))
        .drop("_pid", "_pos", "_offset")
    )
