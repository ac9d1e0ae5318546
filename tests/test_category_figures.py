"""Figures merged load by load against counting the whole table."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlens.operators import reports
from marketlens.operators.category_figures import category_panel, count_figures, insertion_panel, merge_figures
from marketlens.plans import loading
from marketlens.plans.operations import expire_old_events
from marketlens.sources.tables import read_table
from tests.test_loading import hour_batches, inputs, upsert_state


def rows_of(figures):
    return sorted((tuple(row) for row in figures.collect()), key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_figures_per_load_match_sequential_upserts(spark, root, folder):
    base = f"{root}/{folder}"
    documents, state = inputs(spark, base)
    expected = {}
    for hour, batch in sorted(hour_batches(documents).items()):
        before, stamp = set(state), hour + dt.timedelta(hours=1)
        upsert_state(state, batch, stamp)
        touched = {doc_id: row for doc_id, row in state.items() if row["updated_at"] == stamp}
        for category in {row["category"] for row in touched.values()}:
            of = [row for row in state.values() if row["category"] == category]
            volumes = [row["volume_num"] for row in of if row["volume_num"] is not None]
            expected[hour, category] = (
                sum(row["category"] == category and doc_id not in before for doc_id, row in touched.items()),
                sum(row["category"] == category and doc_id in before for doc_id, row in touched.items()),
                len(of), sum(all(row[c] not in (None, "") for c in ("image", "icon", "series_slug")) for row in of),
                float(sum(volumes)) if volumes else None)
    found = {tuple(row)[:2]: tuple(row)[2:] for row in loading.dashboard_figures_per_load(spark, base).collect()}
    assert found == expected


def test_merged_figures_equal_a_full_count(spark, mid_dir):
    table = read_table(spark, mid_dir, "market_events")
    figures = count_figures(table)
    upserted = loading.load_curated_upsert(spark, mid_dir)
    changed = upserted.join(table, upserted.columns, "left_anti")
    replaced = table.join(changed.select("doc_id"), "doc_id", "left_semi")
    after_load = merge_figures(figures, count_figures(changed), count_figures(replaced))
    assert rows_of(after_load) == rows_of(count_figures(upserted))

    left = expire_old_events(spark, mid_dir)
    expired = table.join(left.select("doc_id"), "doc_id", "left_anti")
    assert expired.count() > 0
    assert rows_of(merge_figures(figures, count_figures(table.limit(0)), count_figures(expired))) == rows_of(
        count_figures(table.join(left.select("doc_id"), "doc_id", "left_semi")))

    refreshed = loading.load_curated_refresh(spark, mid_dir)
    assert rows_of(merge_figures(figures, count_figures(refreshed), figures)) == rows_of(count_figures(refreshed))


def test_panels_equal_the_reports(spark, mid_dir):
    table = read_table(spark, mid_dir, "market_events")
    figures = count_figures(table)
    panel = {row.category: row for row in category_panel(figures).collect()}
    for row in reports.completeness_by_category(table, 1000).collect():
        found = panel[row.category]
        assert list(row)[1:5] == [found.total_events, found.with_images, found.with_icons, found.with_series]
        assert list(row)[5] == found.complete_pct
    for row in reports.volume_by_category(table, 1000).collect():
        assert (row.avg_volume, row.total_volume) == (panel[row.category].avg_volume_rounded, panel[row.category].total_volume_rounded)
    assert {row.category: row.total for row in reports.category_overview(table).collect()} == {c: row.total_events for c, row in panel.items()}
    newest = table.agg(F.max("inserted_at")).first()[0]
    days = [tuple(row) for row in insertion_panel(figures, "day", F.lit(dt.datetime(2020, 1, 1)).cast("timestamp_ntz")).collect()]
    assert sum(n for _, n in days) == table.where("inserted_at is not null").count() and days[-1][0].date() == newest.date()
