"""Staged validation shared by the jobs that validate curated rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import validate
from marketlens.session import run_dir


def staged_checks(spark: SparkSession, docs: DataFrame, scope: tuple[str, ...] = (),
                  keep: tuple[str, ...] = (), path: str | None = None) -> DataFrame:
    """Curated rows of ``docs`` with all their rejects, staged as Parquet
    under ``path`` (a new folder under the shared folder by default).

    Two stages: the per-row part (parsing, curation, row rules), read twice
    by the unique rule; then the rows with every reject, which the loads read
    several times (error log, valid rows, counts) without recomputing the
    unique rule's aggregation and joins."""
    base = path or run_dir(spark, "curated_checks")
    rows = validate.stage_checks(docs, f"{base}/rows", keep)
    checked = validate.with_rejects(rows, scope)
    checked.write.mode("overwrite").parquet(f"{base}/checked")
    return spark.read.parquet(f"{base}/checked")
