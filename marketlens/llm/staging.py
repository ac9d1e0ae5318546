"""Intermediate tables of the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketlens.session import run_dir


def stage(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write ``df`` to a new folder under the cluster's shared folder and read it
    back.  Later steps then neither recompute it nor depend on the executors
    that produced it.  ``options`` are those of Spark's Parquet writer."""
    spark = df.sparkSession
    path = run_dir(spark, f"corpus-{name}")
    df.write.parquet(path, **options)
    return spark.read.schema(df.schema).parquet(path)


def stored(spark, path: str, schema) -> DataFrame:
    """Read a staged folder with a known schema, so that an empty one works too."""
    return spark.read.schema(schema).parquet(path)
