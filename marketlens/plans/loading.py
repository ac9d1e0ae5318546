"""Jobs that load the curated table from the raw collection.

Each writes the new table to a new folder (``target`` or a folder under
the shared folder); readers switch to it only after the write succeeded,
so a failed load leaves the current table in place.  Rejected documents
are written to an error-log folder beside it, and the load's counts are
logged.  The reference time defaults to the newest raw ``ingested_at``.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import changes, load, validate
from marketlens.operators.category_figures import figures_per_load
from marketlens.plans.documents import raw_as_of
from marketlens.session import prepare, run_dir
from marketlens.sources.collections import append_rows, read_collection, replace_collection
from marketlens.sources.daily_table import DAY, is_stored, read_days, write_days
from marketlens.plans.staging import staged_checks
from marketlens.sources.tables import read_table

log = logging.getLogger(__name__)


def _inputs(spark: SparkSession, base_dir: str):
    prepare(spark)
    return read_table(spark, base_dir, "raw_documents"), read_table(spark, base_dir, "market_events")


def _write_table(spark, table: DataFrame, target: str | None, name: str) -> DataFrame:
    target = target or run_dir(spark, "market_events")
    replace_collection(table, target, name)
    return read_collection(spark, target)


def load_curated_refresh(spark: SparkSession, base_dir: str, as_of: dt.datetime | None = None,
                         target: str | None = None, errors: str | None = None) -> DataFrame:
    """Replace the curated table with all valid rows, ids from 1 by ``seq``;
    keep the current table when no row is valid."""
    raw, current = _inputs(spark, base_dir)
    as_of = raw_as_of(raw, as_of)
    checked = staged_checks(spark, raw)
    append_rows(load.reject_error_log(checked, as_of), errors or run_dir(spark, "error_logs"), "load_errors")
    valid = validate.valid_rows(checked)
    if valid.isEmpty():
        log.warning("load_curated_refresh: no valid row; the current table stays")
        return current
    result = _write_table(spark, load.refresh(valid, as_of), target, "load_curated_refresh")
    log.info("load report: %s", load.load_counts(checked, current, "refresh").first().asDict())
    return result


def load_curated_upsert(spark: SparkSession, base_dir: str, as_of: dt.datetime | None = None,
                        target: str | None = None, errors: str | None = None) -> DataFrame:
    """Merge valid rows into the curated table by ``doc_id``.

    The table is kept by day of loading at ``target``.  A folder that is not
    there yet starts with the rows of ``market_events``; later loads into it
    rewrite only the days they change."""
    raw, current = _inputs(spark, base_dir)
    as_of = raw_as_of(raw, as_of)
    if target is None or not is_stored(spark, target):
        target = target or run_dir(spark, "market_events")
        write_days(current, target)
    rows_before = read_days(spark, target).count()
    matched = load.upsert_days(target, staged_checks(spark, raw), as_of)
    append_rows(load.reject_error_log(matched, as_of), errors or run_dir(spark, "error_logs"), "load_errors")
    log.info("load report: %s", load.matched_counts(matched, rows_before).first().asDict())
    return read_days(spark, target).drop(DAY)


def dashboard_figures_per_load(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Category figures after each hourly load of the raw collection, merged
    from the changes of that load and stored for the dashboards."""
    raw, current = _inputs(spark, base_dir)
    checked = staged_checks(spark, load.hour_batches(raw), scope=("_hour",), keep=("_hour",))
    figures = figures_per_load(current, load.accepted_by_hour(current, checked))
    return _write_table(spark, figures, target, "dashboard_figures_per_load")


def refresh_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """What a full refresh from the raw collection would change in the curated
    table; nothing when no row is valid, as the table then stays."""
    raw, current = _inputs(spark, base_dir)
    valid = validate.valid_rows(staged_checks(spark, raw))
    return changes.refresh_impact(current, current if valid.isEmpty() else valid)


# Columns the replay returns.
REPLAY_COLUMNS = (
    "id", "doc_id", "condition_id", "title", "description", "category", "outcome_prices", "volume",
    "volume_num", "end_date", "inserted_at", "updated_at",
)


def replay_hourly_upserts(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """The curated table after applying the raw collection hour by hour as
    successive upserts."""
    raw, current = _inputs(spark, base_dir)
    checked = staged_checks(spark, load.hour_batches(raw), scope=("_hour",), keep=("_hour",))
    table = load.replay(current, checked)
    return _write_table(spark, table, target, "replay_hourly_upserts").select(*REPLAY_COLUMNS)


def load_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Source, loaded, rejected and final counts of a refresh and of an
    upsert of the raw collection into the current table."""
    raw, current = _inputs(spark, base_dir)
    checked = staged_checks(spark, raw)
    return load.load_counts(checked, current, "refresh").unionByName(load.load_counts(checked, current, "upsert"))
