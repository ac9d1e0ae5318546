"""Report jobs over the curated ``market_events`` table.

The reference time, where a report needs one, defaults to the newest
``inserted_at`` of the table (see ``reference_time``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import rankings, reports
from marketlens.plans.reference_time import resolve
from marketlens.session import prepare
from marketlens.sources.tables import read_table

# Default search term of the outcome search.
DEFAULT_SEARCH_TERM = "yes"


def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, base_dir, "market_events")


def _as_of(events: DataFrame, as_of: dt.datetime | None) -> dt.datetime:
    return resolve(as_of, events, "inserted_at")


def event_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.event_count(_events(spark, base_dir))


def top_categories(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    return reports.top_categories(_events(spark, base_dir), n)


def category_share(spark: SparkSession, base_dir: str, n: int = 8) -> DataFrame:
    return reports.category_share(_events(spark, base_dir), n)


def category_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.category_stats(_events(spark, base_dir))


def volume_by_category(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    return reports.volume_by_category(_events(spark, base_dir), n)


def category_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.category_overview(_events(spark, base_dir))


def quality_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.quality_summary(_events(spark, base_dir))


def quality_band(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.quality_band(_events(spark, base_dir))


def completeness_by_category(spark: SparkSession, base_dir: str, n: int = 15) -> DataFrame:
    return reports.completeness_by_category(_events(spark, base_dir), n)


def image_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.image_coverage(_events(spark, base_dir))


def distinct_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.distinct_categories(_events(spark, base_dir))


def event_status_counts(spark: SparkSession, base_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    events = _events(spark, base_dir)
    return reports.event_status_counts(events, _as_of(events, as_of))


def status_share(spark: SparkSession, base_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    events = _events(spark, base_dir)
    return reports.status_share(events, _as_of(events, as_of))


def daily_inserts(spark: SparkSession, base_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    events = _events(spark, base_dir)
    return reports.daily_inserts(events, _as_of(events, as_of))


def hourly_inserts(spark: SparkSession, base_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    events = _events(spark, base_dir)
    return reports.hourly_inserts(events, _as_of(events, as_of))


def hourly_insert_summary(spark: SparkSession, base_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    events = _events(spark, base_dir)
    return reports.hourly_insert_summary(events, _as_of(events, as_of))


def volume_quantiles_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.volume_quantiles_by_category(_events(spark, base_dir))


def preview(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    return rankings.preview(_events(spark, base_dir), n)


def top_volume(spark: SparkSession, base_dir: str, n: int = 100) -> DataFrame:
    return rankings.top_volume(_events(spark, base_dir), n)


def top_volume_brief(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    return rankings.top_volume_brief(_events(spark, base_dir), n)


def top_events(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    return rankings.top_events(_events(spark, base_dir), n)


def top_events_detail(spark: SparkSession, base_dir: str, as_of: dt.datetime | None = None, n: int = 30) -> DataFrame:
    events = _events(spark, base_dir)
    return rankings.top_events_detail(events, _as_of(events, as_of), n)


def active_events(spark: SparkSession, base_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    events = _events(spark, base_dir)
    return rankings.active_events(events, _as_of(events, as_of))


def events_ending_soon(spark: SparkSession, base_dir: str, as_of: dt.datetime | None = None, hours: int = 24) -> DataFrame:
    events = _events(spark, base_dir)
    return rankings.events_ending_soon(events, _as_of(events, as_of), hours)


def search_outcomes(spark: SparkSession, base_dir: str, term: str = DEFAULT_SEARCH_TERM, n: int = 10) -> DataFrame:
    return rankings.search_outcomes(_events(spark, base_dir), term, n)


def category_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.category_variants(_events(spark, base_dir))
