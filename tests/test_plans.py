"""Composite jobs: dashboards agree with the single reports, the
reconciliation's laws hold, views answer SQL, and the hourly chain runs."""

from __future__ import annotations

import pytest

from marketlens.plans import curated_reports as reports
from marketlens.plans import dashboards, operations, pipeline


def panel(df, name, metric):
    return [
        (r.label, r.value)
        for r in df.where(f"panel = '{name}' AND metric = '{metric}'").orderBy("position").collect()
    ]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cleaned_dashboard_panels(spark, root, folder):
    base = f"{root}/{folder}"
    dash = dashboards.cleaned_dashboard(spark, base)
    assert panel(dash, "event_count", "row_count") == [(None, reports.event_count(spark, base).first()[0])]
    assert panel(dash, "top_categories", "event_count") == [
        (r.category, r.event_count) for r in reports.top_categories(spark, base, 10).collect()
    ]
    share = reports.category_share(spark, base, 8).collect()
    assert [v for _, v in panel(dash, "category_share", "share_pct")] == pytest.approx([r.share_pct for r in share])
    assert panel(dash, "volume_by_category", "total_volume") == [
        (r.category, r.total_volume) for r in reports.volume_by_category(spark, base).collect()
    ]
    assert [v for _, v in panel(dash, "daily_inserts", "inserted_count")] == [
        r.inserted_count for r in reports.daily_inserts(spark, base).collect()
    ]
    assert len(panel(dash, "top_events", "volume_num")) == min(20, reports.event_count(spark, base).first()[0])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_comparison_dashboard_panels(spark, root, folder):
    base = f"{root}/{folder}"
    dash = dashboards.comparison_dashboard(spark, base)
    quality = reports.quality_summary(spark, base).first()
    got = dict((m, v) for m, v in dash.where("panel = 'quality_cleaned'").select("metric", "value").collect())
    assert got["total_records"] == quality.total_records
    assert got["unique_categories"] == quality.unique_categories
    assert got["quality_pct"] == quality.quality_pct
    assert panel(dash, "completeness_by_category", "completeness_pct") == [
        (r.category, r.completeness_pct) for r in reports.completeness_by_category(spark, base).collect()
    ]
    assert panel(dash, "status_share", "event_count") == [
        (r.status, r.event_count) for r in reports.status_share(spark, base).collect()
    ]
    raw = operations.recent_raw_count(spark, base).first().raw_count
    assert panel(dash, "raw_count", "raw_count") == [(None, raw)]


def test_views_answer_sql(spark, mid_dir):
    names = {r.viewName for r in dashboards.register_report_views(spark, mid_dir).collect()}
    assert names == {"market_events", "pipeline_runs", "collection_stats", "category_stats", "active_events",
                     "top_volume", "run_summary", "collection_health"}
    assert spark.sql("SELECT count(*) FROM top_volume").first()[0] == min(
        100, spark.sql("SELECT count(*) FROM market_events").first()[0])
    cats = spark.sql("SELECT sum(total_events) FROM category_stats").first()[0]
    assert cats == spark.sql("SELECT count(*) FROM market_events WHERE category IS NOT NULL").first()[0]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reconciliation_laws(spark, root, folder):
    stages = {r.stage: r.row_count for r in pipeline.ingest_reconciliation(spark, f"{root}/{folder}").collect()}
    assert stages["messages"] == stages["landed"] + stages["undecodable"]
    assert stages["cleaned"] == stages["landed"]
    assert stages["valid"] + stages["rejected"] == stages["cleaned"]


def test_hourly_run_records_steps(spark, small_dir):
    from marketlens.session import run_dir

    work = run_dir(spark, "hourly_test")
    steps = {r.step: r.row_count for r in pipeline.hourly_refresh_run(spark, small_dir, work=work).collect()}
    assert set(steps) == {"polled", "landed", "cleaned", "loaded"}
    before = spark.read.parquet(f"{small_dir}/market_events.parquet")
    table = spark.read.parquet(f"{work}/market_events")
    assert steps["loaded"] == table.count() >= before.count()
    assert table.select("doc_id").distinct().count() == table.count()
    assert table.select("id").distinct().count() == table.count()
    runs = {r.record_type: r for r in spark.read.parquet(f"{work}/run_events").collect()}
    assert runs["start"].status == "running" and runs["end"].status == "success"
    assert runs["end"].records_processed == steps["loaded"]
    raw = spark.read.parquet(f"{small_dir}/raw_documents.parquet").count()
    assert steps["cleaned"] == raw + steps["landed"]
