"""Histories of events against plain-Python computations over the same documents."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from marketlens.operators import event_history, tracing
from marketlens.plans import observations, pipeline
from marketlens.session import run_dir
from marketlens.sources.tables import read_table
from tests import brute_force as bf

FOLDERS = ["sf0.01", "odd"]


def as_text(value):
    if value is None or value is bf.MISSING or isinstance(value, str):
        return None if value is bf.MISSING else value
    return json.dumps(value, default=float)


def events(spark, base) -> dict:
    """Per event id, its observations ``(ingested_at, seq, doc_id, document)`` in order."""
    found = defaultdict(list)
    for row in read_table(spark, base, "raw_documents").collect():
        doc = bf.load(row.payload)
        event = as_text(bf.get(doc, "id"))
        if event:
            found[event].append((row.ingested_at, row.seq, row.doc_id, doc))
    return {event: sorted(rows, key=lambda r: r[:3]) for event, rows in found.items()}


def midnight(time):
    return time.replace(hour=0, minute=0, second=0, microsecond=0)


@pytest.mark.parametrize("folder", FOLDERS)
def test_category_volume_trend(spark, root, folder):
    base = f"{root}/{folder}"
    count, total = Counter(), defaultdict(list)
    for rows in events(spark, base).values():
        for day, same in groupby(rows, key=lambda r: midnight(r[0])):
            doc = list(same)[-1][3]
            key = (as_text(bf.get(doc, "category")), day)
            count[key] += 1
            volume = bf.number(bf.get(doc, "volume"), 20, 2)
            total[key] += [] if volume is None else [volume]
    got = {(r.category, r.day): (r.events, r.total_volume) for r in observations.category_volume_trend(spark, base).collect()}
    assert got == {key: (n, float(sum(total[key])) if total[key] else None) for key, n in count.items()}


def expected_versions(rows):
    state = lambda r: (None if (row := bf.curate(r[2], r[3])) is None else as_text(row["title"]), as_text(row["category"]), row["end_date"],
                       as_text(bf.get(r[3], "closed")))
    runs = [(key, list(same)) for key, same in groupby(rows, key=state)]
    starts = [same[0][0] for _, same in runs] + [None]
    return [(number + 1, starts[number], starts[number + 1], *key, len(same)) for number, (key, same) in enumerate(runs)]


@pytest.mark.parametrize("folder", FOLDERS)
def test_event_versions(spark, root, folder):
    base = f"{root}/{folder}"
    expected = {(event, *version) for event, rows in events(spark, base).items() for version in expected_versions(rows)}
    got = [tuple(r) for r in observations.event_versions(spark, base).collect()]
    assert len(got) == len(expected) and set(got) == expected


def elements(value):
    value = bf.load(value) if isinstance(value, str) else value
    return value if isinstance(value, list) else None


def price_of(value):
    value = bf.load(value) if isinstance(value, str) else value
    return float(value) if isinstance(value, (int, Decimal)) and not isinstance(value, bool) else None


def expected_bars(all_events):
    prices = defaultdict(list)
    for event, rows in all_events.items():
        for time, _, _, doc in rows:
            names, values = elements(bf.get(doc, "outcomes")), elements(bf.get(doc, "outcomePrices"))
            if names is None or values is None or len(names) != len(values):
                continue
            firsts = {}
            for name, value in zip(names, values):
                if isinstance(name, str) and price_of(value) is not None:
                    firsts.setdefault(name, price_of(value))
            for name, price in firsts.items():
                prices[event, name, midnight(time)].append(price)
    return {key: (p[0], max(p), min(p), p[-1], len(p)) for key, p in prices.items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_outcome_price_bars(spark, root, folder):
    base = f"{root}/{folder}"
    got = {tuple(r)[:3]: tuple(r)[3:] for r in observations.outcome_price_bars(spark, base).collect()}
    assert got == expected_bars(events(spark, base))


def priced(doc) -> dict:
    """The first price that a document gives each outcome."""
    names, values = elements(bf.get(doc, "outcomes")), elements(bf.get(doc, "outcomePrices"))
    firsts = {}
    if names is not None and values is not None and len(names) == len(values):
        for name, value in zip(names, values):
            if isinstance(name, str) and price_of(value) is not None:
                firsts.setdefault(name, price_of(value))
    return firsts


def expected_calibration(all_events) -> dict:
    bands = defaultdict(list)
    for rows in all_events.values():
        seen = defaultdict(list)
        for time, _, _, doc in rows:
            for name, price in priced(doc).items():
                if 0 <= price <= 1:
                    seen[name].append((midnight(time), as_text(bf.get(doc, "closed")), price))
        for history in seen.values():
            ends = [place for place, (_, closed, _) in enumerate(history) if closed == "true"]
            if ends:
                by_day = {day: price for day, closed, price in history[: ends[-1]] if closed == "false"}
                for price in by_day.values():
                    bands[min(int(Decimal(repr(price)) * 10), 9)].append((price, history[ends[-1]][2]))
    mean = lambda values: sum(values) / len(values)
    return {band: (len(p), mean([a for a, _ in p]), mean([b for _, b in p]), mean([(a - b) ** 2 for a, b in p])) for band, p in bands.items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_price_calibration(spark, root, folder):
    base = f"{root}/{folder}"
    got = {r.band: tuple(r)[1:] for r in observations.price_calibration(spark, base).collect()}
    expected = expected_calibration(events(spark, base))
    assert got.keys() == expected.keys()
    assert all(got[band] == pytest.approx(expected[band]) for band in got)


RAW = "doc_id string, seq long, ingested_at timestamp_ntz, payload string"


def test_prices_after_settling_foretell_nothing(spark):
    # Made-up observations: hour of the first or second day, closed, price of the one outcome.
    seen = [(1, False, 0.2), (3, False, 0.3), (25, False, 0.7), (26, True, 0.9), (27, False, 0.8), (28, True, 1), (29, False, 0.1), (50, False, 0.1)]
    start = dt.datetime(2026, 5, 1)
    rows = [(str(hour), hour, start + dt.timedelta(hours=hour), json.dumps({"id": 1, "closed": closed, "outcomes": ["Yes"], "outcomePrices": [price]}))
            for hour, closed, price in seen]
    got = event_history.price_calibration(event_history.outcome_prices(spark.createDataFrame(rows, RAW))).collect()
    assert {(r.band, r.predictions, r.mean_price, r.mean_settled) for r in got} == {(3, 1, 0.3, 1.0), (8, 1, 0.8, 1.0)}


def expected_markets(all_events) -> dict:
    found = {}
    for event, rows in all_events.items():
        for time, _, _, doc in rows:
            nested = bf.get(doc, "markets")
            here = {as_text(bf.get(m, "id")): m for m in nested if isinstance(m, dict)} if isinstance(nested, list) else {}
            for market, m in here.items():
                if market:
                    prices = elements(bf.get(m, "outcomePrices"))
                    first, count = found.get((event, market), (time, 0, None))[:2]
                    found[event, market] = (first, count + 1, time, as_text(bf.get(m, "question")), as_text(bf.get(m, "conditionId")),
                                            None if prices is None else [price_of(p) for p in prices])
            last = here
        for key in [key for key in found if key[0] == event]:
            found[key] += (key[1] in last,)
    return found


def by_market(rows) -> dict:
    return {(r.event_id, r.market_id): (r.first_seen, r.observations, r.last_seen, r.question, r.condition_id, r.prices, r.listed) for r in rows}


def test_markets_table(spark, root):
    for folder in FOLDERS:
        base = f"{root}/{folder}"
        rows = observations.build_markets_table(spark, base).collect()
        assert by_market(rows) == expected_markets(events(spark, base)) and len(rows) == len(by_market(rows))


def test_markets_of_odd_documents(spark):
    # Made-up documents: repeated, nameless and misshapen markets, then one without any.
    listed = [
        [{"id": 5, "question": "old", "outcomePrices": "[0.5, \"0.5\"]"}, {"id": "5", "question": "new", "outcomePrices": [True, 1]}, {"id": ""}, {"question": "x"}, 7, None],
        [{"id": "6", "question": None, "conditionId": 12, "outcomePrices": "none"}],
        "[]",
    ]
    rows = [(str(n), n, dt.datetime(2026, 5, 1, n), json.dumps({"id": event, "markets": one})) for event in (1, 2) for n, one in enumerate(listed[: 4 - event])]
    raw = spark.createDataFrame([*rows, ("z", 9, dt.datetime(2026, 5, 2), None)], RAW)
    got = by_market(event_history.markets(raw).collect())
    assert {key: value[3:] for key, value in got.items()} == {
        ("1", "5"): ("new", None, [None, 1.0], False), ("1", "6"): (None, "12", None, False),
        ("2", "5"): ("new", None, [None, 1.0], False), ("2", "6"): (None, "12", None, True)}


def test_an_outcome_named_twice_takes_its_first_price(spark):
    payload = json.dumps({"id": 7, "outcomes": '["Yes", "Yes", 3, "No", "Off"]', "outcomePrices": ["x", "0.25", 1, 0.5, "NaN"]})
    raw = spark.createDataFrame([("a", 1, dt.datetime(2026, 5, 1, 9), payload)], "doc_id string, seq long, ingested_at timestamp_ntz, payload string")
    got = {r.outcome: r.open_price for r in event_history.outcome_price_bars(raw).collect()}
    assert got == {"Yes": 0.25, "No": 0.5}


def test_volume_forecast_beats_the_last_volume(spark, root):
    rows = observations.forecast_event_volume(spark, f"{root}/sf0.1").collect()
    error = lambda name: sum(abs(math.log(float(r[name]) / float(r.actual_volume))) for r in rows) / len(rows)
    assert len(rows) >= 500 and error("forecast_volume") <= 0.7 * error("last_volume")


def test_volume_forecast_ignores_what_comes_later(spark, mid_dir):
    raw = read_table(spark, mid_dir, "raw_documents")
    cut = observations.FORECAST_CUT
    forecast = lambda docs: {r.event_id: r.forecast_volume for r in event_history.forecast_event_volume(docs, cut).collect()}
    late = F.col("ingested_at") >= F.lit(cut)
    other = raw.withColumn("payload", F.when(late, F.regexp_replace("payload", '(?<key>"volume": ?"?)[1-9]', "${key}9")).otherwise(F.col("payload")))
    before, after = forecast(raw), forecast(other)
    same = before.keys() & after.keys()
    assert same and all(before[event] == pytest.approx(after[event]) for event in same)


def test_lag_counts_across_blocks_of_offsets(spark, monkeypatch):
    monkeypatch.setattr(tracing, "BLOCK_BITS", 2)
    start = dt.datetime(2026, 5, 1)
    sent = [("t", 0, offset, start + dt.timedelta(minutes=(offset * 7) % 30)) for offset in range(0, 30, 2)]
    messages = spark.createDataFrame(sent, "topic string, partition int, offset long, msg_ts timestamp_ntz")
    read = [("t", 0, offset, start, f"g{offset}") for offset in range(-1, 32)] + [("t", 1, 5, start, None), ("t", None, 5, start, "g")]
    metrics = spark.createDataFrame(read, "topic string, partition int, offset long, timestamp timestamp_ntz, consumer_group string")
    got = {(r.partition, r.reached_offset): (r.lag, r.unread_since) for r in tracing.consumer_lag(metrics, messages).collect()}
    unread = {offset: [m[3] for m in sent if m[2] > offset] for offset in range(-1, 32)}
    assert got == {(0, offset): (len(times), min(times, default=None)) for offset, times in unread.items()} | {(1, 5): (0, None)}


def test_backfill_accounts_for_every_polled_event(spark, mid_dir):
    work = run_dir(spark, "backfill_test")
    rows = pipeline.backfill_from_feed(spark, mid_dir, work).collect()
    fates = Counter(r.fate for r in rows)
    table = lambda name: spark.read.parquet(f"{work}/{name}")
    assert len(rows) == len({(r.page_id, r.position) for r in rows}) == table("topic").count()
    assert table("market_events").count() == fates["loaded"] > 0
    assert table("raw_documents").count() == fates["loaded"] + fates["rejected"]
    assert all((r.broken_rules is None) == (r.fate != "rejected") for r in rows)
    ids = [(r.page_id, r.position) for r in rows if r.fate == "loaded" and r.condition_id is not None]
    assert len(ids) == len({r.condition_id for r in rows if r.fate == "loaded" and r.condition_id is not None})
    first = {}
    for r in sorted(rows, key=lambda r: (r.page_id, r.position)):
        if r.condition_id is not None:
            first.setdefault(r.condition_id, r)
    assert all("unique" not in (r.broken_rules or []) for r in first.values())
    before = {name: table(name).count() for name in ("raw_documents", "market_events", "error_logs")}
    pipeline.backfill_from_feed(spark, mid_dir, work)
    assert before == {name: table(name).count() for name in before}
    assert table("run_events").count() == 4
