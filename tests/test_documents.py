"""Cleaning, curation, date parsing and validation against plain Python."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from marketlens.operators import cleaning, curate, validate
from marketlens.sources.tables import read_table
from tests import brute_force as bf

FOLDERS = ["sf0.01", "odd"]


def raw_docs(spark, root, folder):
    raw = read_table(spark, os.path.join(root, folder), "raw_documents")
    rows = raw.select("doc_id", "seq", "payload").collect()
    return raw, rows


@pytest.mark.parametrize("folder", FOLDERS)
def test_clean_plain_and_strict(spark, root, folder):
    raw, rows = raw_docs(spark, root, folder)
    for strict in (False, True):
        got = {r.doc_id: r.payload for r in cleaning.clean_documents(raw, strict).collect()}
        expected = {}
        for r in rows:
            doc = bf.load(r.payload)
            if strict and not bf.passes_strict(doc):
                continue
            expected[r.doc_id] = bf.clean(doc) if isinstance(doc, dict) else None
        assert set(got) == set(expected)
        for doc_id, payload in got.items():
            assert bf.load(payload) == expected[doc_id], doc_id


@pytest.mark.parametrize("folder", FOLDERS)
def test_cleaning_is_idempotent(spark, root, folder):
    raw, _ = raw_docs(spark, root, folder)
    once = cleaning.clean_documents(raw)
    twice = cleaning.clean_documents(once)
    a = {r.doc_id: bf.load(r.payload) for r in once.collect()}
    b = {r.doc_id: bf.load(r.payload) for r in twice.collect()}
    assert a == b


@pytest.mark.parametrize("folder", FOLDERS)
def test_cleaning_report(spark, root, folder):
    raw, rows = raw_docs(spark, root, folder)
    kept = sum(bf.passes_strict(bf.load(r.payload)) for r in rows)
    strict = cleaning.cleaning_report(raw, True).first()
    plain = cleaning.cleaning_report(raw, False).first()
    assert (strict.source_count, strict.kept_count, strict.excluded_count) == (len(rows), kept, len(rows) - kept)
    assert (plain.source_count, plain.kept_count, plain.excluded_count) == (len(rows), len(rows), 0)


@pytest.mark.parametrize("folder", FOLDERS)
def test_curate_matches_python(spark, root, folder):
    raw, rows = raw_docs(spark, root, folder)
    got = {r.doc_id: r.asDict() for r in curate.curate_documents(raw).collect()}
    assert len(got) == len(rows)
    for r in rows:
        expected = bf.curate(r.doc_id, bf.load(r.payload))
        for column, value in expected.items():
            assert bf.same_value(got[r.doc_id][column], value), (r.doc_id, column, got[r.doc_id][column], value)


@pytest.mark.parametrize("folder", FOLDERS)
def test_rejects_match_python(spark, root, folder):
    raw, rows = raw_docs(spark, root, folder)
    got = {(r.doc_id, r.column, r.rule) for r in validate.reject_invalid_rows(validate.checked_rows(raw)).collect()}
    expected = set()
    first_seq = {}
    curated = []
    for r in rows:
        doc = bf.load(r.payload)
        row = bf.curate(r.doc_id, doc)
        curated.append((r.seq, r.doc_id, row))
        expected |= {(r.doc_id, c, rule) for c, rule in bf.row_rejects(doc, row)}
        cond = row["condition_id"]
        if cond is not None:
            key = cond if isinstance(cond, str) else repr(cond)
            first_seq[key] = min(first_seq.get(key, r.seq), r.seq)
    for seq, doc_id, row in curated:
        cond = row["condition_id"]
        if cond is not None:
            key = cond if isinstance(cond, str) else repr(cond)
            if seq > first_seq[key]:
                expected.add((doc_id, "condition_id", "unique"))
    assert got == expected


def test_date_rules(spark):
    # Made-up date values covering every accepted and refused form.
    cases = {
        '"2024-01-02T03:04:05.1Z"': "2024-01-02 03:04:05.100000",
        '"2024-01-02T03:04:05Z"': "2024-01-02 03:04:05",
        '"2024-01-02"': "2024-01-02 00:00:00",
        '"2024-1-2"': "2024-01-02 00:00:00",
        "1700000000.5": "2023-11-14 22:13:20.500000",
        "true": "1970-01-01 00:00:01",
        "0": None, "false": None, '""': None, "null": None,
        '"1700000000"': None, "1700000000000": None,
        '"2024-01-02T03:04:05+02:00"': None, '"2024-01-02 03:04:05"': None,
        '"2024-01-02T03:04:05.1234567Z"': None, '"2024-02-30"': None, '"0000-01-01"': None,
        "[1]": None, '{"a": 1}': None, '"2024-01-02T24:00:00Z"': None, '"2024-01-02T23:59:60Z"': None,
    }
    docs = spark.createDataFrame(
        [(f"d{i}", f'{{"endDate": {k}}}') for i, k in enumerate(cases)], "doc_id string, payload string"
    )
    got = {r.doc_id: r.end_date for r in curate.parse_event_dates(docs).collect()}
    for i, (k, expected) in enumerate(cases.items()):
        value = got[f"d{i}"]
        shown = None if value is None else value.isoformat(sep=" ") if value.microsecond == 0 else value.isoformat(sep=" ", timespec="microseconds")
        assert shown == expected, (k, shown, expected)
    missing = spark.createDataFrame([("m", "{}")], "doc_id string, payload string")
    assert curate.parse_event_dates(missing).first().end_date is None


def test_edge_projection(spark):
    # Made-up documents for the projection rules.
    docs = {
        "a": '{"conditionId":"","condition_id":"c1"}',
        "b": '{"conditionId":""}',
        "c": '{"condition_id":""}',
        "d": "{}",
        "e": '{"title":null}',
        "f": '{"outcomes":[]}',
        "g": '{"outcomes":["Yes","No"]}',
        "h": '{"outcomes":"[\\"Yes\\"]"}',
        "i": '{"volume":"1.005"}',
        "j": '{"volume":""}',
        "k": '{"volume":1e18}',
        "l": '{"secondsDelay":"2.5","secondsSinceStart":true}',
        "m": '{"title":"x","title":"y","category":42}',
    }
    df = spark.createDataFrame(list(docs.items()), "doc_id string, payload string")
    got = {r.doc_id: r for r in curate.curate_documents(df).collect()}
    assert got["a"].condition_id == "c1"
    assert got["b"].condition_id is None
    assert got["c"].condition_id == ""
    assert (got["d"].title, got["d"].description, got["d"].question, got["d"].slug) == ("", "", "", None)
    assert got["e"].title is None
    assert got["f"].outcomes is None
    assert bf.load(got["g"].outcomes) == ["Yes", "No"]
    assert bf.load(got["h"].outcomes) == '["Yes"]'
    assert str(got["i"].volume) == "1.01" and got["i"].volume_num is None
    assert got["j"].volume is None and got["k"].volume is None
    assert got["l"].seconds_delay == 3 and got["l"].seconds_since_start is None
    assert got["m"].title == "y" and got["m"].category == "42"
    rejects = {
        (r.doc_id, r.column, r.rule)
        for r in validate.reject_invalid_rows(validate.checked_rows(df.withColumn("seq", F.monotonically_increasing_id()))).collect()
    }
    assert ("e", "title", "not_null") in rejects
    assert ("k", "volume", "number") in rejects
    assert ("l", "seconds_since_start", "number") in rejects
    assert not any(d == "j" for d, _, _ in rejects)


def test_strict_filter_cases(spark):
    # Made-up documents varying the image key.
    base = '"icon":"i","seriesSlug":"s","resolutionSource":"r"'
    docs = {
        "u": '{"image":"u",' + base + "}",
        "space": '{"image":" ",' + base + "}",
        "null": '{"image":null,' + base + "}",
        "empty": '{"image":"",' + base + "}",
        "missing": "{" + base + "}",
        "capital": '{"Image":"u",' + base + "}",
        "array": '{"image":["u",""],' + base + "}",
    }
    df = spark.createDataFrame([(k, i, v) for i, (k, v) in enumerate(docs.items())], "doc_id string, seq long, payload string")
    kept = {r.doc_id for r in cleaning.clean_documents(df, strict=True).collect()}
    assert kept == {"u", "space", "null"}


@pytest.mark.parametrize("folder", FOLDERS)
def test_duplicate_condition_ids(spark, root, folder):
    from marketlens.plans import documents as jobs

    _, rows = raw_docs(spark, root, folder)
    holders = {}
    other = 0  # condition ids given as JSON numbers or objects print as Spark text
    for r in rows:
        cond = bf.curate(r.doc_id, bf.load(r.payload))["condition_id"]
        if isinstance(cond, str):
            holders.setdefault(cond, []).append((r.seq, r.doc_id))
        elif cond is not None:
            other += 1
    expected = {c: (len(h), min(h)[1], len(h) - 1) for c, h in holders.items() if len(h) > 1}
    got = {r.condition_id: (r.n_rows, r.kept_doc_id, r.n_rejected)
           for r in jobs.duplicate_condition_ids(spark, os.path.join(root, folder)).collect()}
    assert {c: v for c, v in got.items() if c in expected} == expected
    assert len(set(got) - set(expected)) <= other
