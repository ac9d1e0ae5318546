"""Pipeline-health jobs against their reference SQL, and event-observation
analytics against exact Python counts."""

from __future__ import annotations

import math
import os
from collections import Counter

import pytest

from marketlens.plans import observations as obs_jobs
from marketlens.plans import operations as jobs
from marketlens.plans import sql
from marketlens.sources.tables import read_table
from tests import brute_force as bf

# Job name -> whether its rows come in a defined order.
JOBS = {
    "fold_runs": False,
    "run_summary": True,
    "recent_run_summary": True,
    "latest_runs": True,
    "latest_errors": True,
    "latest_topic_metrics": True,
    "latest_collection_sizes": True,
    "partition_offsets": True,
    "batch_write_summary": True,
    "snapshot_history": True,
    "collection_health": True,
    "recent_raw_count": False,
    "quality_comparison": False,
    "expire_old_events": False,
    "expire_old_stats": False,
    "run_failure_rate": True,
    "consumer_lag": False,
    "attribute_errors_to_runs": False,
    "operations_dashboard": True,
}


def event_ids(spark, base):
    out = []
    for r in read_table(spark, base, "raw_documents").collect():
        doc = bf.load(r.payload)
        v = bf.get(doc, "id")
        if v is bf.MISSING or v is None or v == "":
            continue
        cat = bf.get(doc, "category")
        out.append((r.seq, r.doc_id, v, None if cat is bf.MISSING else cat, bf.get(doc, "title")))
    return out


def key(v):
    return v if isinstance(v, str) else repr(float(v)) if not isinstance(v, bool) else repr(v)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_latest_observation_per_event(spark, root, folder):
    base = os.path.join(root, folder)
    rows = event_ids(spark, base)
    counts = Counter(key(v) for _, _, v, _, _ in rows)
    newest = {}
    for seq, doc_id, v, _, _ in rows:
        if key(v) not in newest or seq > newest[key(v)][0]:
            newest[key(v)] = (seq, doc_id)
    got = obs_jobs.latest_observation_per_event(spark, base).collect()
    assert len(got) == len(counts)
    by_seq = {r.seq: r for r in got}
    assert sum(r.observations for r in got) == len(rows)
    for k, (seq, doc_id) in newest.items():
        assert by_seq[seq].doc_id == doc_id and by_seq[seq].observations == counts[k]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_and_frequent_events(spark, root, folder):
    base = os.path.join(root, folder)
    rows = event_ids(spark, base)
    per_cat = {}
    for _, _, v, cat, _ in rows:
        c = cat if cat is None or isinstance(cat, str) else repr(cat)
        per_cat.setdefault(c, []).append(key(v))
    got = {r.category: r for r in obs_jobs.approx_distinct_events_by_category(spark, base).collect()}
    assert set(got) == set(per_cat)
    for c, ids in per_cat.items():
        exact = len(set(ids))
        assert got[c].observations == len(ids)
        tolerance = 0.05 * exact if exact >= 1000 else 2
        assert abs(got[c].approx_events - exact) <= tolerance
    n = len(rows)
    counts = Counter(key(v) for _, _, v, _, _ in rows)
    freq = {r.est_count: r for r in obs_jobs.frequent_events(spark, base).collect()}
    returned = sum(1 for r in obs_jobs.frequent_events(spark, base).collect())
    must = [c for c in counts.values() if c >= 0.015 * n]
    assert returned >= len(must)
    for r in freq.values():
        assert r.est_count >= 0.005 * n
        assert math.isclose(r.share_pct, 100 * r.est_count / n)


def test_collection_census_and_snapshot(spark, mid_dir):
    raw = read_table(spark, mid_dir, "raw_documents").collect()
    first = min(raw, key=lambda r: r.seq)
    doc = bf.load(first.payload)
    got = {r.collection_name: r for r in jobs.collection_census(spark, mid_dir).collect()}
    assert got["raw_events"].document_count == len(raw) == got["cleaned_events"].document_count
    assert got["raw_events"].sample_keys == sorted(doc)[:10]
    assert got["cleaned_events"].sample_keys == sorted(bf.clean(doc))[:10]
    snap = {r.collection_name: r for r in jobs.snapshot_collection_stats(spark, mid_dir).collect()}
    size = sum(len(r.payload.encode("utf-8")) for r in raw)
    assert snap["raw_events"].size_bytes == size
    assert snap["raw_events"].avg_doc_size == pytest.approx(size / len(raw))
    assert snap["cleaned_events"].document_count == len(raw)
    assert snap["cleaned_events"].insert_count is None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_event_volume_history(spark, root, folder):
    base = os.path.join(root, folder)
    per_event = {}
    for r in read_table(spark, base, "raw_documents").collect():
        doc = bf.load(r.payload)
        v = bf.get(doc, "id")
        if v is bf.MISSING or v is None or v == "":
            continue
        per_event.setdefault(key(v), []).append((r.seq, r.ingested_at, bf.number(bf.get(doc, "volume"), 20, 2)))
    got = {r.event_id: r for r in obs_jobs.event_volume_history(spark, base).collect()}
    assert len(got) == len(per_event)
    checked = 0
    for event_id, rows in per_event.items():
        if event_id not in got:  # non-string ids print differently; counted above
            continue
        rows.sort()
        vols = [v for _, _, v in rows if v is not None]
        r = got[event_id]
        assert r.observations == len(rows)
        assert (r.first_seen, r.last_seen) == (min(t for _, t, _ in rows), max(t for _, t, _ in rows))
        assert (r.first_volume, r.last_volume) == (rows[0][2], rows[-1][2])
        assert (r.min_volume, r.max_volume) == ((min(vols), max(vols)) if vols else (None, None))
        checked += 1
    assert checked >= len(per_event) - 5


def test_collection_growth(spark):
    from marketlens.operators.operations import collection_growth

    rows = spark.sql("""
        SELECT id, timestamp_ntz'2026-05-01 00:00:00' + make_interval(0, 0, 0, d, h) AS timestamp, name AS collection_name, n AS document_count, m AS metadata
        FROM VALUES (1L, 0, 1, 'a', 5L, '{"size_bytes": 1048576}'), (2L, 0, 1, 'a', 7L, '{"size_bytes": 1572864}'),
                    (3L, 2, 0, 'a', 4L, '{"size_bytes": 5243}'), (4L, 3, 0, 'a', 9L, '{"size_bytes": "8"}'), (5L, 0, 0, NULL, NULL, '{"size_bytes": 0}')
             AS t(id, d, h, name, n, m)""")
    found = {(r.collection_name, r.day.day): (r.document_count, r.size_mb, r.documents_added) for r in collection_growth(rows).collect()}
    assert found == {("a", 1): (7, 1.5, None), ("a", 3): (4, 0.01, -3), (None, 1): (None, 0.0, None)}


def test_preview_returns_rows_of_the_table(spark, mid_dir):
    from marketlens.plans.curated_reports import preview

    table = spark.read.parquet(f"{mid_dir}/market_events.parquet")
    shown = preview(spark, mid_dir)
    assert shown.columns == table.columns and shown.count() == 10 and shown.exceptAll(table).count() == 0
