"""Jobs over the raw collection's repeated event observations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import event_history, observations
from marketlens.session import prepare, run_dir
from marketlens.sources.collections import append_rows, read_collection, replace_collection
from marketlens.sources.tables import read_table


def _raw(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, base_dir, "raw_documents")


def latest_observation_per_event(spark: SparkSession, base_dir: str) -> DataFrame:
    return observations.latest_observation_per_event(_raw(spark, base_dir))


def approx_distinct_events_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return observations.approx_distinct_events_by_category(_raw(spark, base_dir))


def frequent_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return observations.frequent_events(_raw(spark, base_dir))


def event_volume_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return observations.event_volume_history(_raw(spark, base_dir))


def category_volume_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return event_history.category_volume_trend(_raw(spark, base_dir))


def event_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each event's change history; the runs it is joined from are stored once."""
    runs = run_dir(spark, "unchanged_runs")
    append_rows(event_history.unchanged_runs(_raw(spark, base_dir)), runs, "unchanged_runs")
    return event_history.event_versions(read_collection(spark, runs))


def outcome_price_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    return event_history.outcome_price_bars(_raw(spark, base_dir))


def price_calibration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted against settled prices; the prices, which are used twice, are stored once."""
    prices = run_dir(spark, "outcome_prices")
    append_rows(event_history.outcome_prices(_raw(spark, base_dir)), prices, "outcome_prices")
    return event_history.price_calibration(read_collection(spark, prices))


def build_markets_table(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Replace the table of single markets at ``target``, by default a new folder."""
    target = target or run_dir(spark, "markets")
    replace_collection(event_history.markets(_raw(spark, base_dir)), target, "markets")
    return read_collection(spark, target)


# Volumes from here on are forecast unless the caller names another time.
FORECAST_CUT = dt.datetime(2026, 7, 1)


def forecast_event_volume(spark: SparkSession, base_dir: str, cut: dt.datetime = FORECAST_CUT) -> DataFrame:
    return event_history.forecast_event_volume(_raw(spark, base_dir), cut)
