"""The hourly chain and its reconciliation.

``hourly_refresh_run`` runs poll → land → clean → load as one job and
records the run as start and end records.  ``ingest_reconciliation``
accounts for every topic message across the stages.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import cleaning, ingest, load, validate
from marketlens.operators.ids import assign_ids
from marketlens.plans.reference_time import resolve
from marketlens.session import prepare, run_dir
from marketlens.sources.collections import append_rows, read_collection, replace_collection
from marketlens.sources.daily_table import read_days, write_days
from marketlens.plans.staging import staged_checks
from marketlens.sources.tables import read_table

log = logging.getLogger(__name__)


def reconcile(messages: DataFrame, landed: DataFrame, cleaned: DataFrame, checked: DataFrame) -> DataFrame:
    """Counts per stage from topic to curated rows: messages, undecodable,
    landed, cleaned, valid and rejected, each counted on the rows of its own
    stage, so that a row lost between two stages shows."""
    totals = messages.agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(~ingest.is_object_text("value")).alias("undecodable"),
    )
    valid = checked.agg(F.count_if(F.size("_rejects") == 0)).scalar()
    rejected = checked.agg(F.count_if(F.size("_rejects") > 0)).scalar()
    stages = F.array(
        *[
            F.struct(F.lit(name).alias("stage"), expr.cast("bigint").alias("row_count"))
            for name, expr in (
                ("messages", F.col("messages")),
                ("undecodable", F.col("undecodable")),
                ("landed", landed.agg(F.count(F.lit(1))).scalar()),
                ("cleaned", cleaned.agg(F.count(F.lit(1))).scalar()),
                ("valid", valid),
                ("rejected", rejected),
            )
        ]
    )
    return totals.select(F.inline(stages))


def ingest_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    messages = read_table(spark, base_dir, "feed_messages").withColumnRenamed("msg_ts", "timestamp")
    as_of = resolve(None, messages, "timestamp")
    work = run_dir(spark, "reconciliation")
    append_rows(ingest.land_documents(messages, as_of), f"{work}/landed", "landed")
    landed = read_collection(spark, f"{work}/landed")
    replace_collection(cleaning.clean_documents(landed), f"{work}/cleaned", "cleaned")
    cleaned = read_collection(spark, f"{work}/cleaned")
    return reconcile(messages, landed, cleaned, staged_checks(spark, cleaned))


RUN_TYPE = load.LOAD_RUN_TYPE


def run_records(run_id: str, run_type: str, started: dt.datetime, ended: dt.datetime, status: str,
                records: int, error: str | None, spark: SparkSession) -> DataFrame:
    """The start and end records of one run, as the run log stores them."""
    rows = [
        (run_id, "start", run_type, started, "running", 0, None, None),
        (run_id, "end", run_type, ended, status, records, error, None),
    ]
    schema = (
        "run_id string, record_type string, run_type string, logged_at timestamp_ntz, status string, "
        "records_processed bigint, error_message string, metadata string"
    )
    return spark.createDataFrame(rows, schema)


def hourly_refresh_run(spark: SparkSession, base_dir: str, as_of: dt.datetime | None = None,
                       work: str | None = None) -> DataFrame:
    """Poll the feed, land its events and the topic's messages that are not yet
    in the raw collection, clean the raw collection, upsert the curated table and
    record the run.  Returns one row per step with its row count.

    Every output goes to a new folder under ``work``; the inputs are left
    untouched, so a failed run can be rerun from the same inputs."""
    prepare(spark)
    work = work or run_dir(spark, "hourly_run")
    pages = read_table(spark, base_dir, "feed_pages")
    messages = read_table(spark, base_dir, "feed_messages").withColumnRenamed("msg_ts", "timestamp")
    raw = read_table(spark, base_dir, "raw_documents")
    table = read_table(spark, base_dir, "market_events")
    as_of = resolve(as_of, messages, "timestamp")
    started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    run_id = uuid.uuid4().hex[:24]
    steps: list[tuple[str, int]] = []
    status, error = "success", None
    try:
        polled = ingest.feed_messages(pages)
        steps.append(("polled", append_rows(polled, f"{work}/polled", "polled")["rows"]))

        # A polled event has no topic position: its page and place name it.
        events = read_collection(spark, f"{work}/polled").select(
            F.lit("feed_pages").alias("topic"), F.col("position").alias("partition"), F.col("page_id").alias("offset"), "value")
        waiting = messages.select("topic", "partition", "offset", "value").unionByName(events)
        landed_docs = ingest.land_documents(waiting, as_of)
        new_docs = landed_docs.join(raw.select("doc_id"), "doc_id", "left_anti")
        last = raw.agg(F.coalesce(F.max("seq"), F.lit(0))).first()[0]
        new_docs = assign_ids(new_docs.drop("seq"), ["topic", "offset", "partition"], last + 1, name="seq").select(
            "doc_id", "seq", "ingested_at", "payload"
        )
        steps.append(("landed", append_rows(new_docs, f"{work}/raw_new", "landed")["rows"]))
        collection = raw.select("doc_id", "seq", "ingested_at", "payload").unionByName(
            read_collection(spark, f"{work}/raw_new")
        )

        cleaned = cleaning.clean_documents(collection)
        steps.append(("cleaned", replace_collection(cleaned, f"{work}/cleaned", "cleaned")["rows"]))

        write_days(table, f"{work}/market_events")
        checked = staged_checks(spark, read_collection(spark, f"{work}/cleaned"), path=f"{work}/checks")
        matched = load.upsert_days(f"{work}/market_events", checked, as_of)
        append_rows(load.reject_error_log(matched, as_of), f"{work}/error_logs", "rejects")
        steps.append(("loaded", read_days(spark, f"{work}/market_events").count()))
    except Exception as exc:  # recorded in the run log, then raised
        status, error = "failed", str(exc)
        raise
    finally:
        ended = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        loaded = dict(steps).get("loaded", 0)
        append_rows(run_records(run_id, RUN_TYPE, started, ended, status, loaded, error, spark),
                    f"{work}/run_events", "run_log")
        log.info("hourly run %s: %s %s", run_id, status, steps)
    return spark.createDataFrame(
        [(run_id, step, n) for step, n in steps], "run_id string, step string, row_count bigint"
    )


# Topic under which a backfill sends the events of stored feed pages.
BACKFILL_TOPIC = "feed_pages"


def _backfill(spark: SparkSession, pages: DataFrame, work: str) -> int:
    """Fill the folders of ``work``, each from the one before it; returns the rows loaded."""
    # A polled event's page and place in it are its position in the topic.
    events = ingest.feed_messages(pages).join(pages.select("page_id", F.col("fetched_at").alias("timestamp")), "page_id").select(
        F.lit(BACKFILL_TOPIC).alias("topic"), F.col("position").alias("partition"), F.col("page_id").alias("offset"), "timestamp", "value")
    replace_collection(events, f"{work}/topic", "backfill_topic")
    messages = read_collection(spark, f"{work}/topic")
    as_of = resolve(None, pages, "fetched_at")
    landed = assign_ids(ingest.land_documents(messages, as_of).drop("seq"), ["offset", "partition"], 1, name="seq")
    replace_collection(landed, f"{work}/raw_documents", "backfill_raw")
    replace_collection(cleaning.clean_documents(read_collection(spark, f"{work}/raw_documents")), f"{work}/cleaned", "backfill_cleaned")
    checked = staged_checks(spark, read_collection(spark, f"{work}/cleaned"), path=f"{work}/checks")
    loaded = replace_collection(load.refresh(validate.valid_rows(checked), as_of), f"{work}/market_events", "backfill_loaded")["rows"]
    errors = ingest.rejected_pages(pages).unionByName(ingest.decode_errors(messages, as_of)).unionByName(
        load.reject_error_log(checked, as_of).drop("doc_id"))
    replace_collection(errors, f"{work}/error_logs", "backfill_errors")
    return loaded


def backfill_from_feed(spark: SparkSession, base_dir: str, work: str | None = None) -> DataFrame:
    """Fill an empty curated table from the stored feed pages and tell what became
    of every polled event: loaded, rejected (with the broken rules) or not landed.

    The topic, both collections, the table and the error log under ``work`` are
    rebuilt from the pages, so a second run adds nothing to them; the run log grows."""
    prepare(spark)
    work = work or run_dir(spark, "backfill")
    started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    status, error, loaded = "success", None, 0
    try:
        loaded = _backfill(spark, read_table(spark, base_dir, "feed_pages"), work)
    except Exception as exc:  # recorded in the run log, then raised
        status, error = "failed", str(exc)
        raise
    finally:
        ended = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        append_rows(run_records(uuid.uuid4().hex[:24], RUN_TYPE, started, ended, status, loaded, error, spark),
                    f"{work}/run_events", "run_log")
    events = read_collection(spark, f"{work}/topic").select(
        F.col("offset").alias("page_id"), F.col("partition").alias("position"),
        ingest.document_id(F.col("topic"), F.col("partition"), F.col("offset")).alias("doc_id"))
    rules = F.array_sort(F.array_distinct(F.transform("_rejects", lambda r: r["rule"])))
    fate = F.when(F.col("_rejects").isNull(), "not_landed").when(F.size("_rejects") > 0, "rejected").otherwise("loaded")
    return events.join(read_collection(spark, f"{work}/checks/checked"), "doc_id", "left").select(
        "page_id", "position", fate.alias("fate"), F.when(F.size("_rejects") > 0, rules).alias("broken_rules"),
        "condition_id", "title", "category", "volume_num", "end_date")
