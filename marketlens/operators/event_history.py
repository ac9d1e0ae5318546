"""What repeated observations tell about an event over time.

A few events dominate the raw collection, so no step sorts all observations of
one event in one task: they are aggregated per event and day, or ordered within
one event and hour, whose results are then joined in order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import ts_lit
from marketlens.functions.documents import (
    Field,
    as_text,
    field,
    kind,
    parse_whole,
    text_or_empty,
    to_number,
    to_timestamp,
    with_doc,
    with_fields,
)

# Observations of one event in the order they were made.
OBSERVED = ("ingested_at", "seq", "doc_id")


def _observed(raw: DataFrame, *keys: str) -> DataFrame:
    """Documents that carry an event id, as ``event_id``, with the fields of ``keys``."""
    fields = with_fields(with_doc(raw), ("id", *keys))
    return fields.where(Field("id").t != "").withColumn("event_id", Field("id").t)


def _day() -> Column:
    return F.date_trunc("day", "ingested_at").cast("timestamp_ntz").alias("day")


def category_volume_trend(raw: DataFrame) -> DataFrame:
    """Per category and day, the events observed that day and the sum of the
    volumes they showed last on it."""
    rows = _observed(raw, "category", "volume").select(
        "event_id", _day(), *OBSERVED, Field("category").t.alias("category"), to_number(Field("volume"), 20, 2).alias("volume"))
    last = rows.groupBy("event_id", "day").agg(F.max(F.struct(*OBSERVED, "category", "volume")).alias("_last"))
    return last.groupBy(F.col("_last.category").alias("category"), "day").agg(
        F.count(F.lit(1)).alias("events"), F.sum("_last.volume").cast("double").alias("total_volume"))


VERSIONED = ("title", "category", "end_date", "closed")


def unchanged_runs(raw: DataFrame) -> DataFrame:
    """Runs of consecutive observations of an event that agree in the
    ``VERSIONED`` attributes, cut at full hours.  ``run`` numbers those of an hour."""
    rows = _observed(raw, "title", "category", "endDate", "closed").select(
        "event_id", F.date_trunc("hour", "ingested_at").alias("hour"), *OBSERVED,
        F.struct(text_or_empty(Field("title")).alias("title"), Field("category").t.alias("category"),
                 to_timestamp(Field("endDate")).alias("end_date"), Field("closed").t.alias("closed")).alias("state"))
    in_order = Window.partitionBy("event_id", "hour").orderBy(*OBSERVED)
    changed = rows.withColumn("_changed", (~F.lag("state").over(in_order).eqNullSafe(F.col("state"))).cast("int"))
    return changed.withColumn("run", F.sum("_changed").over(in_order)).groupBy("event_id", "hour", "run").agg(
        F.min("ingested_at").alias("valid_from"), F.count(F.lit(1)).alias("observations"), F.first("state").alias("state"))


def event_versions(runs: DataFrame) -> DataFrame:
    """One row per period in which an event's attributes stayed the same, from its
    ``unchanged_runs``; the last period of each event is open (``valid_to`` NULL)."""
    hours = runs.groupBy("event_id", "hour").agg(
        F.max("run").alias("_runs"), F.min_by("state", "run").alias("_first"), F.max_by("state", "run").alias("_last"))
    by_hour = Window.partitionBy("event_id").orderBy("hour")
    # The first run of an hour may go on with the last state of the hour before it.
    hours = hours.withColumn("_goes_on", F.lag("_last").over(by_hour).eqNullSafe(F.col("_first")).cast("int"))
    started = F.sum(F.col("_runs") - F.col("_goes_on")).over(by_hour.rowsBetween(Window.unboundedPreceding, -1))
    hours = hours.select("event_id", "hour", (F.coalesce(started, F.lit(0)) - F.col("_goes_on")).alias("_before"))
    versions = (
        runs.join(hours, ["event_id", "hour"])
        .groupBy("event_id", (F.col("_before") + F.col("run")).cast("int").alias("version"))
        .agg(F.min("valid_from").alias("valid_from"), F.sum("observations").alias("observations"), F.first("state").alias("state"))
    )
    following = versions.select("event_id", (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"))
    return versions.join(following, ["event_id", "version"], "left").select(
        "event_id", "version", "valid_from", "valid_to", *[f"state.{name}" for name in VERSIONED], "observations")


def _elements(f: Field) -> Column:
    """The elements of an array, or of a string that is the JSON text of one."""
    return F.when(f.k == "array", f.v).when(f.k == "string", parse_whole(f.t)).try_cast("array<variant>")


def _price(value: Column) -> Column:
    """A JSON number, or a string that is the JSON text of one, as a double."""
    number = F.when(kind(value) == "string", parse_whole(as_text(value))).otherwise(value)
    return F.when(kind(number) == "number", F.try_variant_get(number, "$", "double"))


def outcome_prices(raw: DataFrame) -> DataFrame:
    """One row per document and outcome that it prices, with the document's ``closed``.

    The k-th price belongs to the k-th outcome; documents whose lists differ in
    length give none, and an outcome named twice takes its first price."""
    lists = _observed(raw, "outcomes", "outcomePrices", "closed").select(
        "event_id", _day(), *OBSERVED, Field("closed").t.alias("closed"),
        _elements(Field("outcomes")).alias("_names"), _elements(Field("outcomePrices")).alias("_prices"))
    pairs = F.zip_with("_names", "_prices", lambda name, price: F.struct(
        F.when(kind(name) == "string", as_text(name)).alias("outcome"), _price(price).alias("price")))
    counting = lists.where(F.size("_names") == F.size("_prices")).withColumn(
        "_pairs", F.filter(pairs, lambda p: p["outcome"].isNotNull() & p["price"].isNotNull()))
    firsts = F.filter("_pairs", lambda p, place: F.array_position(F.col("_pairs.outcome"), p["outcome"]) == place + 1)
    return counting.select("event_id", "day", F.struct(*OBSERVED).alias("at"), "closed", F.inline(firsts))


def outcome_price_bars(raw: DataFrame) -> DataFrame:
    """Opening, highest, lowest and closing price per event, outcome and day."""
    return outcome_prices(raw).groupBy("event_id", "outcome", "day").agg(
        F.min_by("price", "at").alias("open_price"), F.max("price").alias("high_price"), F.min("price").alias("low_price"),
        F.max_by("price", "at").alias("close_price"), F.count(F.lit(1)).alias("observations"))


PRICE_BANDS = 10


def price_calibration(prices: DataFrame) -> DataFrame:
    """How well ``outcome_prices`` foretold what the outcomes settled at, per price band.

    An outcome settles at its last price in a closed event.  Each day's last price of
    the open event before that is a prediction."""
    prices = prices.where(F.col("price").between(0, 1))
    settled = prices.where("closed = 'true'").groupBy("event_id", "outcome").agg(
        F.max("at").alias("settled_at"), F.max_by("price", "at").alias("settled"), F.max("day").alias("settled_day"))
    # Only on the day of settling can a price come too late, so the prices of an event
    # meet the end by day, and a much observed event is spread over its days.
    ends = settled.select("event_id", "outcome", F.col("settled_day").alias("day"), "settled_at")
    in_time = prices.where("closed = 'false'").join(ends, ["event_id", "outcome", "day"], "left").where("settled_at is null or at < settled_at")
    predicted = in_time.groupBy("event_id", "outcome", "day").agg(F.max_by("price", "at").alias("price"))
    both = predicted.join(settled, ["event_id", "outcome"]).where("day <= settled_day")
    # As a decimal, 0.3 lies on the border of its band and not beside it.
    band = F.least(F.floor(F.col("price").cast("decimal(30,18)") * PRICE_BANDS), F.lit(PRICE_BANDS - 1)).cast("int")
    return both.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("predictions"), F.avg("price").alias("mean_price"), F.avg("settled").alias("mean_settled"),
        F.avg(F.pow(F.col("price") - F.col("settled"), F.lit(2))).alias("squared_error"))


def markets(raw: DataFrame) -> DataFrame:
    """The single markets nested in the events: what the last document that lists a
    market tells about it, how long it was listed, and whether it still is.

    A market without an id is left out; of several with one id in a document the
    last counts."""
    named = F.transform(Field("markets").v.try_cast("array<variant>"), lambda one: F.struct(as_text(field(one, "id")).alias("market_id"), one.alias("market")))
    documents = _observed(raw, "markets").select(
        "event_id", "ingested_at", F.struct(*OBSERVED).alias("at"),
        F.reverse(F.filter(F.when(Field("markets").k == "array", named), lambda one: one["market_id"] != "")).alias("_listed"))
    lasts = F.filter("_listed", lambda one, place: F.array_position(F.col("_listed.market_id"), one["market_id"]) == place + 1)
    # A document without markets keeps a row, as it may be the event's last.
    listed = documents.select("event_id", "ingested_at", "at", F.inline_outer(lasts))
    told = with_fields(listed, ("question", "conditionId", "outcomePrices"), "market").select(
        "event_id", "market_id", "ingested_at", "at", F.struct(
            Field("question").t.alias("question"), Field("conditionId").t.alias("condition_id"),
            F.transform(_elements(Field("outcomePrices")), _price).alias("prices")).alias("told"))
    found = told.groupBy("event_id", "market_id").agg(
        F.max_by("told", "at").alias("told"), F.min("ingested_at").alias("first_seen"), F.max("ingested_at").alias("last_seen"),
        F.count(F.lit(1)).alias("observations"), F.max("at").alias("_last"))
    newest = F.max("_last").over(Window.partitionBy("event_id"))
    return found.withColumn("listed", F.col("_last") == newest).where("market_id is not null").select(
        "event_id", "market_id", "told.*", "first_seen", "last_seen", "observations", "listed")


# How many squared days of an event's own history weigh as much as the growth of all events.
SHARED_GROWTH_WEIGHT = 3000.0


def forecast_event_volume(raw: DataFrame, cut: dt.datetime) -> DataFrame:
    """Each event's next volume after ``cut``, forecast from those before it.

    Volumes grow by a steady rate: that between an event's first and last volume,
    drawn towards the mean rate of all events the shorter its history is."""
    rows = _observed(raw, "volume").select("event_id", *OBSERVED, to_number(Field("volume"), 20, 2).alias("volume")).where("volume > 0")
    seen, before = F.struct(*OBSERVED, "volume"), F.col("ingested_at") < ts_lit(cut)
    events = rows.groupBy("event_id").agg(
        F.min(F.when(before, seen)).alias("_first"), F.max(F.when(before, seen)).alias("_last"), F.min(F.when(~before, seen)).alias("_next"),
    ).where("_last is not null")
    days = lambda start, end: (F.unix_micros(F.col(end).cast("timestamp")) - F.unix_micros(F.col(start).cast("timestamp"))) / F.lit(86400e6)
    events = events.select(
        "event_id", "_last", "_next", days("_first.ingested_at", "_last.ingested_at").alias("_days"),
        F.ln(F.col("_last.volume").cast("double") / F.col("_first.volume").cast("double")).alias("_growth"))
    shared = events.agg(F.coalesce(F.try_divide(F.sum("_growth"), F.sum("_days")), F.lit(0.0))).scalar()
    rate = (F.col("_days") * F.col("_growth") + SHARED_GROWTH_WEIGHT * shared) / (F.col("_days") * F.col("_days") + SHARED_GROWTH_WEIGHT)
    return events.where("_next is not null").select(
        "event_id", F.col("_next.ingested_at").alias("target_time"), F.col("_last.volume").alias("last_volume"),
        F.col("_next.volume").alias("actual_volume"),
        (F.col("_last.volume").cast("double") * F.exp(rate * days("_last.ingested_at", "_next.ingested_at"))).alias("forecast_volume"))
