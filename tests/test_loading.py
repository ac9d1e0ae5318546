"""Refresh, upsert and hour-by-hour replay against a sequential Python
simulation of the same rules."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from pyspark.sql import functions as F

from marketlens.operators import changes, load
from marketlens.plans import loading
from marketlens.plans.staging import staged_checks
from marketlens.sources.daily_table import read_days, write_days
from marketlens.sources.tables import read_table
from tests import brute_force as bf

MUTABLE = ("title", "description", "volume", "volume_num", "outcome_prices")


def batch_valid(batch):
    """Rows of one batch (seq, doc_id, doc, row) without any reject."""
    first = {}
    for seq, _, _, row in batch:
        c = row["condition_id"]
        if c is not None:
            key = repr(c)
            first[key] = min(first.get(key, seq), seq)
    out = []
    for seq, doc_id, doc, row in batch:
        c = row["condition_id"]
        if bf.row_rejects(doc, row):
            continue
        if c is not None and seq > first[repr(c)]:
            continue
        out.append((seq, doc_id, row))
    return out


def upsert_state(state, batch, stamp):
    """Apply one batch to ``state`` (doc_id -> row dict), in place."""
    valid = batch_valid(batch)
    holders = {}
    for doc_id, row in state.items():
        if row["condition_id"] is not None:
            holders.setdefault(repr(row["condition_id"]), set()).add(doc_id)
    next_id = max((r["id"] for r in state.values()), default=0) + 1
    for seq, doc_id, row in sorted(valid, key=lambda x: x[0]):
        c = row["condition_id"]
        if c is not None and holders.get(repr(c), set()) - {doc_id}:
            continue
        if doc_id in state:
            for col in MUTABLE:
                state[doc_id][col] = row[col]
            state[doc_id]["updated_at"] = stamp
        else:
            new = dict(row, id=next_id, inserted_at=stamp, updated_at=stamp)
            next_id += 1
            state[doc_id] = new


def inputs(spark, base):
    raw = read_table(spark, base, "raw_documents").collect()
    table = read_table(spark, base, "market_events").collect()
    state = {r.doc_id: r.asDict() for r in table}
    docs = [(r.seq, r.doc_id, bf.load(r.payload), r.ingested_at) for r in raw]
    return docs, state


def hour_batches(docs):
    batches = {}
    for seq, doc_id, doc, ingested_at in docs:
        hour = ingested_at.replace(minute=0, second=0, microsecond=0)
        batches.setdefault(hour, []).append((seq, doc_id, doc, bf.curate(doc_id, doc)))
    return batches


def compare(result_rows, state, columns):
    got = {r.doc_id: r.asDict() for r in result_rows}
    assert set(got) == set(state)
    for doc_id, expected in state.items():
        for col in columns:
            assert bf.same_value(got[doc_id][col], expected[col]), (doc_id, col, got[doc_id][col], expected[col])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_replay_matches_sequential_upserts(spark, root, folder):
    base = os.path.join(root, folder)
    docs, state = inputs(spark, base)
    batches = hour_batches(docs)
    for hour in sorted(batches):
        upsert_state(state, batches[hour], hour + dt.timedelta(hours=1))
    result = loading.replay_hourly_upserts(spark, base).collect()
    compare(result, state, loading.REPLAY_COLUMNS)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_upsert_matches_python(spark, root, folder):
    base = os.path.join(root, folder)
    docs, state = inputs(spark, base)
    as_of = max(d[3] for d in docs)
    upsert_state(state, [(s, d, doc, bf.curate(d, doc)) for s, d, doc, _ in docs], as_of)
    result = loading.load_curated_upsert(spark, base).collect()
    compare(result, state, ["id", "doc_id", "condition_id", "title", "volume_num", "category", "inserted_at", "updated_at"])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_refresh_matches_python(spark, root, folder):
    base = os.path.join(root, folder)
    docs, _ = inputs(spark, base)
    as_of = max(d[3] for d in docs)
    valid = batch_valid([(s, d, doc, bf.curate(d, doc)) for s, d, doc, _ in docs])
    expected = {}
    for i, (seq, doc_id, row) in enumerate(sorted(valid, key=lambda x: x[0]), start=1):
        expected[doc_id] = dict(row, id=i, inserted_at=as_of, updated_at=as_of)
    result = loading.load_curated_refresh(spark, base).collect()
    compare(result, expected, ["id", "doc_id", "condition_id", "title", "volume", "end_date", "inserted_at"])


def test_load_report_laws(spark, mid_dir):
    rows = {r.mode: r for r in loading.load_report(spark, mid_dir).collect()}
    for r in rows.values():
        assert r.source_count == r.loaded_count + r.rejected_count
    table = read_table(spark, mid_dir, "market_events").count()
    assert rows["refresh"].final_count == (rows["refresh"].loaded_count or table)
    upserted = loading.load_curated_upsert(spark, mid_dir).count()
    assert rows["upsert"].final_count == upserted


def test_dense_ids_many_partitions(spark):
    from pyspark.sql import functions as F

    from marketlens.operators.ids import assign_ids

    df = spark.range(0, 50000, 1, 13).select((F.col("id") * 7919 % 100003).alias("seq")).distinct()
    pairs = sorted((r.seq, r.id) for r in assign_ids(df, ["seq"], 7).collect())
    assert [i for _, i in pairs] == list(range(7, len(pairs) + 7))


def test_skew_join_equals_plain_join_and_splits_the_hot_key(spark):
    from pyspark.sql import functions as F

    from marketlens.operators.skew import hot_keys, skew_join

    # One hot key holds a third of the rows; some keys are NULL.
    large = spark.range(0, 3000).select(
        F.col("id").cast("string").alias("row_id"),
        F.when(F.col("id") % 3 == 0, F.lit("hot")).when(F.col("id") % 7 == 0, F.lit(None))
        .otherwise((F.col("id") % 50).cast("string")).alias("k"),
    )
    small = spark.range(0, 40).select(F.col("id").cast("string").alias("k"), F.col("id").alias("v")).union(
        spark.createDataFrame([("hot", 999)], "k string, v long"))
    for how in ("inner", "left"):
        plain = sorted(map(tuple, large.join(small, ["k"], how).select("row_id", "k", "v").collect()), key=str)
        skewed = sorted(map(tuple, skew_join(large, small, ["k"], how, "row_id").select("row_id", "k", "v").collect()),
                        key=str)
        assert skewed == plain
    counts = large.where("k IS NOT NULL").groupBy("k").agg(F.count(F.lit(1)).alias("n"))
    hot = {r.k: r._splits for r in hot_keys(counts, ["k"], "n", 8).collect()}
    assert set(hot) == {"hot"} and hot["hot"] > 8


def test_dense_ids_on_wide_rows_from_several_files(spark, tmp_path):
    from pyspark.sql import functions as F

    from marketlens.operators.ids import assign_ids

    path = str(tmp_path / "rows")
    spark.range(0, 150_000, 1, 9).select(
        (F.col("id") * 7919 % 150_001).alias("seq"), F.sha2(F.col("id").cast("string"), 256).alias("text"),
        F.repeat(F.lit("x"), (F.col("id") % 50).cast("int")).alias("more")).write.parquet(path)
    numbered = assign_ids(spark.read.parquet(path), ["seq"]).select("seq", "id", "text").toPandas().sort_values("seq")
    assert numbered["id"].tolist() == list(range(1, 150_001))


def test_upsert_logs_every_rejected_document_once(spark, mid_dir, tmp_path):
    errors = str(tmp_path / "errors")
    loading.load_curated_upsert(spark, mid_dir, errors=errors)
    rejected = {r.mode: r.rejected_count for r in loading.load_report(spark, mid_dir).collect()}["upsert"]
    logged = spark.read.parquet(errors)
    assert logged.count() == logged.select("doc_id").distinct().count() == rejected


def stored_files(path):
    return {os.path.join(folder, file): os.stat(os.path.join(folder, file)).st_mtime_ns
            for folder, _, files in os.walk(path) for file in files if file.endswith(".parquet")}


def test_an_upsert_rewrites_only_the_days_it_changes(spark, mid_dir, tmp_path):
    current = read_table(spark, mid_dir, "market_events").where("inserted_at is not null")
    path, as_of = str(tmp_path / "table"), dt.datetime(2026, 9, 1, 12)
    write_days(current, path)
    before = stored_files(path)
    old = current.orderBy("id").select("doc_id", "condition_id", F.to_date("inserted_at").alias("day")).first()
    documents = read_table(spark, mid_dir, "raw_documents")
    rows = staged_checks(spark, documents).where("size(_rejects) = 0").limit(2).collect()
    assert len(rows) == 2
    incoming = spark.createDataFrame(
        [{**row.asDict(), "doc_id": doc_id, "condition_id": None, "title": "new title"} for row, doc_id in zip(rows, (old.doc_id, "unseen"))],
        staged_checks(spark, documents.limit(1)).schema)
    matched = load.upsert_days(path, incoming, as_of)
    after = stored_files(path)
    gone = {file for file in before if file not in after}
    kept = {f for f in before if after.get(f) == before[f]}
    days = {row.load_day for row in read_days(spark, path).select("load_day").distinct().collect()}
    assert gone and len(kept) > len(gone) and kept | gone == set(before)
    assert as_of.date() in days
    assert load.matched_counts(matched, current.count()).first().final_count == read_days(spark, path).count() == current.count() + 1
    changed = {row.doc_id: row for row in read_days(spark, path).where("title = 'new title'").collect()}
    assert set(changed) == {old.doc_id, "unseen"}
    assert changed["unseen"].inserted_at == changed[old.doc_id].updated_at == as_of


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_refresh_impact_names_what_a_refresh_changes(spark, root, folder):
    base = os.path.join(root, folder)
    found = {row.doc_id: (row.change, row.changed_columns) for row in loading.refresh_impact(spark, base).collect()}
    old = {row.doc_id: row.asDict() for row in read_table(spark, base, "market_events").collect()}
    refreshed = loading.load_curated_refresh(spark, base)
    new = {row.doc_id: row.asDict() for row in refreshed.collect()}
    expected = {doc_id: ("added", None) for doc_id in new.keys() - old.keys()}
    expected |= {doc_id: ("removed", None) for doc_id in old.keys() - new.keys()}
    for doc_id in new.keys() & old.keys():
        value = lambda row, name: bf.load(row[name]) if name in ("outcomes", "outcome_prices") else row[name]
        changed = sorted(name for name in changes.COMPARED_COLUMNS if value(old[doc_id], name) != value(new[doc_id], name))
        if changed:
            expected[doc_id] = ("changed", changed)
    assert found == expected and {change for change, _ in found.values()} >= {"added", "removed"}
    assert changes.refresh_impact(refreshed, refreshed).count() == 0
