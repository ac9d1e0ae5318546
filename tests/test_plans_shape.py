"""Physical-plan properties: no Python UDFs, filters and column pruning
reach the Parquet scan, top-n plans as a bounded take, and JSON parsing
runs once per document."""

from __future__ import annotations

import pytest

from marketlens.plans import curated_reports, documents, observations, operations


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [
    curated_reports.completeness_by_category,
    curated_reports.daily_inserts,
    curated_reports.top_volume,
    curated_reports.volume_quantiles_by_category,
    documents.curate_documents,
    documents.duplicate_condition_ids,
    observations.latest_observation_per_event,
    observations.frequent_events,
    operations.fold_runs,
    operations.collection_health,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_udfs(spark, mid_dir, job):
    plan = physical(job(spark, mid_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_lookback_filter_is_pushed_and_columns_pruned(spark, mid_dir):
    plan = physical(curated_reports.daily_inserts(spark, mid_dir))
    assert "PushedFilters: [IsNotNull(inserted_at), GreaterThanOrEqual(inserted_at," in plan
    assert "ReadSchema: struct<inserted_at:timestamp_ntz>" in plan


def test_top_n_is_a_bounded_take(spark, mid_dir):
    plan = physical(curated_reports.top_volume(spark, mid_dir))
    assert "TakeOrderedAndProject(limit=100" in plan
    assert "rangepartitioning" not in plan


def test_documents_are_parsed_once(spark, mid_dir):
    # Adaptive execution shares repeated exchanges at run time, so the final
    # plan (after running) shows whether the scan and parse happen once.
    df = documents.duplicate_condition_ids(spark, mid_dir)
    df.collect()
    plan = physical(df).split("== Initial Plan ==")[0]
    assert "== Final Plan ==" in plan
    assert plan.count("parseJson") == 1, plan
    assert "DataFilters: []" in plan


def test_total_share_reuses_the_counts(spark, mid_dir):
    # The total behind each share is a scalar subquery over the per-event
    # counts; it must read the counts' shuffle, not parse the documents again.
    df = observations.frequent_events(spark, mid_dir)
    df.collect()
    plan = physical(df)
    assert "Subquery" in plan and "ReusedExchange" in plan
