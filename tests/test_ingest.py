"""Feed pages to messages, messages to raw documents, and fan-out."""

from __future__ import annotations

import json
import os

import pytest

from marketlens.operators import ingest
from marketlens.plans import ingest as jobs
from marketlens.session import run_dir
from marketlens.sources.tables import read_table
from tests import brute_force as bf


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_feed_messages_match_python(spark, root, folder):
    base = os.path.join(root, folder)
    expected = {}
    for page in read_table(spark, base, "feed_pages").collect():
        body = bf.load(page.body)
        if page.http_status == 200 and isinstance(body, list):
            expected.update({(page.page_id, i): e for i, e in enumerate(body)})
    got = {(r.page_id, r.position): bf.load(r.value) for r in jobs.feed_to_topic(spark, base).collect()}
    assert got == expected


def test_rejected_pages_are_logged(spark):
    # Made-up pages: a good array, an empty array, an error object and HTML.
    pages = spark.createDataFrame(
        [(1, 200, '[{"id":"a"},{"id":"b"}]'), (2, 200, "[]"), (3, 200, '{"error":"x"}'), (4, 502, "<html>")],
        "page_id long, http_status int, body string",
    ).selectExpr("*", "TIMESTAMP_NTZ'2026-01-01 00:00:00' AS fetched_at", "'u' AS request_url")
    assert [(r.page_id, r.position) for r in ingest.feed_messages(pages).orderBy("position").collect()] == [(1, 0), (1, 1)]
    rejected = {json.loads(r.context)["page_id"] for r in ingest.rejected_pages(pages).collect()}
    assert rejected == {3, 4}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_landing_rules_and_idempotence(spark, root, folder):
    base = os.path.join(root, folder)
    msgs = read_table(spark, base, "feed_messages").collect()
    landable = {(m.topic, m.partition, m.offset): m.value for m in msgs
                if isinstance(bf.load(m.value), dict) and m.value.lstrip().startswith("{")}
    target = run_dir(spark, "raw")
    spark.range(0).selectExpr(
        "CAST(NULL AS STRING) doc_id", "CAST(NULL AS BIGINT) seq", "CAST(NULL AS STRING) topic",
        "CAST(NULL AS INT) partition", "CAST(NULL AS BIGINT) offset",
        "CAST(NULL AS TIMESTAMP_NTZ) ingested_at", "CAST(NULL AS STRING) payload",
    ).write.parquet(target)
    first = jobs.land_raw_documents(spark, base, target=target).collect()
    assert {(r.topic, r.partition, r.offset): r.payload for r in first} == landable
    assert len({r.doc_id for r in first}) == len(first) == len({r.seq for r in first})
    ordered = sorted(first, key=lambda r: (r.offset, r.partition))
    assert [r.seq for r in ordered] == sorted(r.seq for r in first)
    again = jobs.land_raw_documents(spark, base, target=target).count()
    assert again == 0
    assert spark.read.parquet(target).count() == len(first)


def test_fan_out_modes(spark, mid_dir):
    n = ingest.feed_messages(read_table(spark, mid_dir, "feed_pages")).count()
    for mode, factor in (("topic", 1), ("collection", 1), ("both", 2)):
        out = jobs.fan_out_events(spark, mid_dir, mode=mode)
        assert out.count() == n * factor
        assert {r.destination for r in out.select("destination").distinct().collect()} == set(ingest.DESTINATIONS[mode])


def test_read_json_lines(spark):
    import tempfile

    from marketlens.sources.collections import read_json_lines

    folder = tempfile.mkdtemp(prefix="jsonl-")
    # Made-up exported documents: an object id, a plain id, no id, and junk.
    lines = [
        '{"_id": {"$oid": "65a1b2c3d4e5f60718293a4b"}, "title": "a"}',
        '{"_id": "d2", "title": "b"}',
        '{"title": "c"}',
        "not json",
        "",
    ]
    with open(f"{folder}/part.jsonl", "w") as fh:
        fh.write("\n".join(lines))
    rows = read_json_lines(spark, folder).orderBy("seq").collect()
    assert [r.doc_id for r in rows[:2]] == ["65a1b2c3d4e5f60718293a4b", "d2"]
    assert len(rows) == 3 and len(rows[2].doc_id) == 24
    assert [json.loads(r.payload) for r in rows] == [{"title": "a"}, {"title": "b"}, {"title": "c"}]


def test_second_landing_adds_nothing(spark, mid_dir, tmp_path):
    from marketlens.plans import ingest as jobs

    target, errors = str(tmp_path / "raw"), str(tmp_path / "errors")
    first = jobs.land_raw_documents(spark, mid_dir, target=target, errors=errors).count()
    logged = spark.read.parquet(errors).count()
    assert first > 0 and logged > 0
    assert jobs.land_raw_documents(spark, mid_dir, target=target, errors=errors).count() == 0
    assert spark.read.parquet(target).count() == first
    assert spark.read.parquet(errors).count() == logged


def test_text_after_an_object_is_refused(spark):
    from marketlens.operators.ingest import is_object_text

    texts = ['{"a":1}', ' {"a":{}} ', '{"a":1} junk', '{"a":1},{"b":2}', '{"a":1', "[]", "", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, value string")
    assert [r.i for r in rows.where(is_object_text("value")).orderBy("i").collect()] == [0, 1]


def test_fan_out_continues_the_order_of_the_collection(spark, mid_dir, tmp_path):
    from marketlens.plans import ingest as jobs

    collection = str(tmp_path / "raw")
    for _ in range(2):
        jobs.fan_out_events(spark, mid_dir, "collection", collection=collection)
    seqs = sorted(r.seq for r in spark.read.parquet(collection).select("seq").collect())
    assert seqs == list(range(1, len(seqs) + 1))


def test_polled_events_reach_the_curated_table(spark, mid_dir, tmp_path):
    from marketlens.plans.pipeline import hourly_refresh_run

    steps = {r.step: r.row_count for r in hourly_refresh_run(spark, mid_dir, work=str(tmp_path)).collect()}
    landed = spark.read.parquet(f"{tmp_path}/raw_new")
    assert steps["landed"] >= steps["polled"] > 0
    assert landed.select("seq").distinct().count() == landed.count()
    table = spark.read.parquet(f"{tmp_path}/market_events")
    assert table.join(landed, "doc_id").count() > 0
