"""Jobs over the raw collection: cleaning, curation and validation.

The reference time of a job given no ``as_of`` is the newest
``ingested_at`` of the raw collection.  Jobs that write take a ``target``
folder; without one they write a new folder under the session's shared
folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import cleaning, curate, load, validate
from marketlens.plans.reference_time import resolve
from marketlens.session import prepare, run_dir
from marketlens.sources.collections import (
    AppendRefused,
    append_checked,
    append_rows,
    key_clashes,
    read_collection,
    replace_collection,
)
from marketlens.plans.staging import staged_checks
from marketlens.sources.tables import read_table

log = logging.getLogger(__name__)


def _raw(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, base_dir, "raw_documents")


def raw_as_of(raw: DataFrame, as_of: dt.datetime | None) -> dt.datetime:
    return resolve(as_of, raw, "ingested_at")


def _clean_job(spark, base_dir, strict: bool, target: str | None) -> DataFrame:
    raw = _raw(spark, base_dir)
    target = target or run_dir(spark, "cleaned_events")
    source = Observation("clean_source")
    parsed = cleaning.with_parsed(raw.observe(source, F.count(F.lit(1)).alias("rows")))
    if strict:
        parsed = cleaning.strict_filter(parsed)
    out = parsed.select(
        "doc_id",
        "seq",
        cleaning.drop_keys(F.col("_doc")).alias("payload"),
        cleaning.dropped_key_count(F.col("_doc")).alias("_dropped"),
    )
    report = replace_collection(
        out, target, "clean_documents", drop=("_dropped",), dropped_keys=F.sum(F.col("_dropped"))
    )
    log.info(
        "cleaning (%s): source %s, written %s, dropped keys %s",
        "strict" if strict else "plain", source.get["rows"], report["rows"], report["dropped_keys"],
    )
    return read_collection(spark, target)


def clean_documents(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Replace the cleaned collection with every raw document minus the
    feed-internal keys; returns the collection as written."""
    return _clean_job(spark, base_dir, False, target)


def clean_documents_strict(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Replace the cleaned collection with the raw documents that carry all
    required keys, minus the feed-internal keys."""
    return _clean_job(spark, base_dir, True, target)


def cleaning_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read, kept, excluded and written counts for both variants."""
    raw = _raw(spark, base_dir)
    return cleaning.cleaning_report(raw, False).unionByName(cleaning.cleaning_report(raw, True))


def curate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return curate.curate_documents(_raw(spark, base_dir))


def parse_event_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    return curate.parse_event_dates(_raw(spark, base_dir))


def reject_invalid_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return validate.reject_invalid_rows(staged_checks(spark, _raw(spark, base_dir)))


def duplicate_condition_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return validate.duplicate_condition_ids(curate.curate_documents(_raw(spark, base_dir), keep=("seq",)))


def reject_error_log(spark: SparkSession, base_dir: str, as_of: dt.datetime | None = None,
                     target: str | None = None) -> DataFrame:
    """Append one error-log row per rejected document; returns those rows."""
    raw = _raw(spark, base_dir)
    rows = load.reject_error_log(staged_checks(spark, raw), raw_as_of(raw, as_of))
    target = target or run_dir(spark, "error_logs")
    append_rows(rows, target, "reject_error_log")
    return read_collection(spark, target)


def append_cleaned_checked(spark: SparkSession, base_dir: str, as_of: dt.datetime | None = None,
                           target: str | None = None) -> DataFrame:
    """Append the last day's cleaned documents to the collection cleaned
    before ``as_of``, refusing the append when any ``doc_id`` is already
    there.  Returns the clashing ``doc_id``s with their ``seq``."""
    raw = _raw(spark, base_dir)
    as_of = raw_as_of(raw, as_of)
    cut = F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz")
    existing = cleaning.clean_documents(raw.where(F.col("ingested_at") < cut))
    incoming = cleaning.clean_documents(
        raw.where(F.col("ingested_at") >= F.lit((as_of - dt.timedelta(days=1)).isoformat(sep=" ")).cast("timestamp_ntz"))
    )
    target = target or run_dir(spark, "cleaned_events")
    replace_collection(existing, target, "cleaned_existing")
    try:
        append_checked(incoming, existing, target)
    except AppendRefused as refused:
        log.error("append_cleaned_checked: %s", refused)
    # Judged against the collection as it was before the append, which is
    # recomputed from the raw documents rather than re-read from the folder.
    return key_clashes(incoming, existing).select("doc_id", "seq")
