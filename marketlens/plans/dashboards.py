"""Dashboard refresh jobs and ad hoc SQL views."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import dashboards, operations, rankings, reports
from marketlens.plans.reference_time import resolve
from marketlens.session import prepare
from marketlens.sources.tables import read_table


def cleaned_dashboard(spark: SparkSession, base_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    prepare(spark)
    events = read_table(spark, base_dir, "market_events")
    return dashboards.cleaned_dashboard(events, resolve(as_of, events, "inserted_at"))


def comparison_dashboard(spark: SparkSession, base_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    prepare(spark)
    events = read_table(spark, base_dir, "market_events")
    stats = read_table(spark, base_dir, "collection_stats")
    return dashboards.comparison_dashboard(events, stats, resolve(as_of, events, "inserted_at"))


def register_report_views(spark: SparkSession, base_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Register the curated, run and statistics tables and the report views
    as temporary views for ad hoc SQL; returns the registered view names.

    Views are lazy plans: a query against them reads the Parquet tables with
    the usual pruning and pushdown."""
    prepare(spark)
    events = read_table(spark, base_dir, "market_events")
    stats = read_table(spark, base_dir, "collection_stats")
    runs = operations.fold_runs(read_table(spark, base_dir, "run_events"))
    as_of_events = resolve(as_of, events, "inserted_at")
    as_of_stats = resolve(as_of, stats, "timestamp")
    views = {
        "market_events": events,
        "pipeline_runs": runs,
        "collection_stats": stats,
        "category_stats": reports.category_stats(events),
        "active_events": rankings.active_events(events, as_of_events),
        "top_volume": rankings.top_volume(events),
        "run_summary": operations.run_summary(runs),
        "collection_health": operations.collection_health(stats, as_of_stats),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    names = ", ".join(f"'{n}'" for n in views)
    return spark.sql("SHOW VIEWS").where(f"viewName IN ({names})").select("viewName", "isTemporary")
