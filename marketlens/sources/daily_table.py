"""The curated table stored by the day its rows were first loaded.

Rows keep their ``inserted_at``, so a load writes new rows to its own day and
touches an earlier day only where a row of it changes.  Spark's dynamic partition
overwrite replaces just the days that are written, when the whole write has
succeeded.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DAY = "load_day"
UNDATED = dt.date(1970, 1, 1)
"""The day of rows without a load time."""


def _with_day(table: DataFrame) -> DataFrame:
    return table.withColumn(DAY, F.coalesce(F.to_date("inserted_at"), F.lit(UNDATED)))


def write_days(table: DataFrame, path: str) -> None:
    """Write rows to their days under ``path``; the other days and their files stay."""
    # Rebalancing gives each day few files and splits a day that holds much of the table.
    _with_day(table).hint("rebalance", DAY).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(DAY).parquet(path)


def read_days(spark: SparkSession, path: str, days: list[dt.date] | None = None) -> DataFrame:
    """The stored table with ``load_day``, or only the given days of it."""
    table = spark.read.parquet(path)
    return table if days is None else table.where(F.col(DAY).isin(days))


def is_stored(spark: SparkSession, path: str) -> bool:
    """Whether a table has been written to ``path``."""
    try:
        return bool(spark.read.parquet(path).columns)
    except AnalysisException:
        return False
