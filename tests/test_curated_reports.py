"""Curated-table reports against their reference SQL, on every data folder.

The odd folder holds NULLs, blanks, repeated rows and repeated keys, so it
exercises the NULL-group, tie and rounding rules.
"""

from __future__ import annotations

import os

import pytest

from marketlens.plans import curated_reports as jobs
from marketlens.plans import sql

# Job name -> whether its rows come in a defined order.
REPORTS = {
    "event_count": False,
    "top_categories": True,
    "category_share": True,
    "category_stats": True,
    "volume_by_category": True,
    "category_overview": True,
    "quality_summary": False,
    "quality_band": False,
    "completeness_by_category": True,
    "image_coverage": True,
    "distinct_categories": True,
    "event_status_counts": True,
    "status_share": True,
    "daily_inserts": True,
    "hourly_inserts": True,
    "hourly_insert_summary": False,
    "top_volume": True,
    "top_volume_brief": True,
    "top_events": True,
    "top_events_detail": True,
    "active_events": True,
    "events_ending_soon": True,
    "search_outcomes": True,
    "category_variants": True,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_volume_quantiles_within_rank_error(spark, root, folder):
    import math

    base = os.path.join(root, folder)
    values = {}
    for r in spark.read.parquet(f"{base}/market_events.parquet").select("category", "volume_num").collect():
        if r.category is not None and r.volume_num is not None:
            values.setdefault(r.category, []).append(float(r.volume_num))
    got = {r.category: r for r in jobs.volume_quantiles_by_category(spark, base).collect()}
    assert set(got) == set(values)
    for category, vals in values.items():
        vals.sort()
        n = len(vals)
        row = got[category]
        assert row.n == n
        assert row.p50 <= row.p90 <= row.p99
        for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == value]
            assert ranks, (category, q, value)
            slack = max(1, 0.01 * n)
            assert min(abs(rank - target) for rank in ranks) <= slack
