"""Loading validated rows into the curated ``market_events`` table.

* ``refresh``: replace the table with every valid row, ids renumbered from
  1 by ``seq``; with no valid row the old table stays.
* ``upsert``: insert new ``doc_id``s with ids continuing after the table's
  largest id, and on a match change only the mutable columns (an incoming
  NULL overwrites) and ``updated_at``.  A row whose non-NULL
  ``condition_id`` is held by another ``doc_id`` of the table is rejected.
* ``replay``: apply the raw documents hour by hour as successive upserts,
  computed in one set-based plan instead of one job per hour.

All matching is an equi-join on ``doc_id`` or ``condition_id``; adaptive
execution chooses broadcast or sort-merge at run time.  The joins here need
no skew handling: ``doc_id`` is unique, and validation has already removed
every row but the first of each condition id (per batch for the replay), so
a condition id has at most one incoming row per batch however hot its
event is.  The hot-key work happens once, in validation's unique rule.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.columns import ts_lit
from marketlens.operators.curate import CURATED_COLUMNS
from marketlens.operators.ids import assign_ids
from marketlens.operators.validate import valid_rows
from marketlens.session import run_dir
from marketlens.sources.daily_table import DAY, read_days, write_days

TABLE_COLUMNS = ("id", *CURATED_COLUMNS, "inserted_at", "updated_at")
# Run type of curated-table loads in the run log, also the source of their
# error-log rows.
LOAD_RUN_TYPE = "postgres_load"
# Columns an upsert changes on an existing row (besides updated_at).
MUTABLE_COLUMNS = ("title", "description", "volume", "volume_num", "outcome_prices")


def max_id(table: DataFrame) -> int:
    value = table.agg(F.max("id")).first()[0]
    return int(value) if value is not None else 0


def refresh(valid: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The new table from valid curated rows with ``seq``: ids from 1 by
    ``seq``, both audit columns ``as_of``."""
    numbered = assign_ids(valid, ["seq"], 1)
    stamp = ts_lit(as_of)
    return numbered.select("id", *CURATED_COLUMNS, stamp.alias("inserted_at"), stamp.alias("updated_at"))


def conflicting_docs(incoming: DataFrame, target: DataFrame) -> DataFrame:
    """``doc_id``s of incoming rows whose condition id is held by another
    document of the target table."""
    holders = target.where(F.col("condition_id").isNotNull()).select(
        "condition_id", F.col("doc_id").alias("_holder")
    )
    rows = incoming.where(F.col("condition_id").isNotNull()).select("doc_id", "condition_id")
    return (
        rows.join(holders, "condition_id")
        .where(F.col("_holder") != F.col("doc_id"))
        .select("doc_id")
        .distinct()
    )


def with_conflicts(checked: DataFrame, target: DataFrame) -> DataFrame:
    """Checked rows where those whose condition id another document of the
    target table holds are rejected too, under the ``unique`` rule."""
    conflicts = conflicting_docs(valid_rows(checked), target).select("doc_id", F.lit(True).alias("_conflict"))
    reject = F.array(F.struct(F.lit("condition_id").alias("column"), F.lit("unique").alias("rule")))
    return (
        checked.join(conflicts, "doc_id", "left")
        .withColumn("_rejects", F.when(F.col("_conflict"), F.concat("_rejects", reject)).otherwise(F.col("_rejects")))
        .drop("_conflict")
    )


def _merged(column: str, matched) -> F.Column:
    """A target column after the merge: mutable columns and ``updated_at``
    take the incoming value on a match, all others keep the target's."""
    if column in MUTABLE_COLUMNS:
        return F.when(matched, F.col(f"_u_{column}")).otherwise(F.col(column)).alias(column)
    if column == "updated_at":
        return F.when(matched, F.col("_u_stamp")).otherwise(F.col(column)).alias(column)
    return F.col(column)


def merge(target: DataFrame, incoming: DataFrame, first_id: int) -> DataFrame:
    """Merge accepted incoming rows (curated columns, ``seq``, a ``_stamp``
    and optionally an ``_order`` column ranking batches) into the target;
    new rows are numbered from ``first_id`` by (``_order``, ``seq``)."""
    updates = incoming.select(
        "doc_id", F.lit(True).alias("_matched"), F.col("_stamp").alias("_u_stamp"),
        *[F.col(c).alias(f"_u_{c}") for c in MUTABLE_COLUMNS],
    )
    merged = target.join(updates, "doc_id", "left")
    matched = F.coalesce(F.col("_matched"), F.lit(False))
    kept = merged.select(*[_merged(c, matched) for c in TABLE_COLUMNS])
    new = incoming.join(target.select("doc_id"), "doc_id", "left_anti")
    numbered = assign_ids(new, ["_order", "seq"] if "_order" in new.columns else ["seq"], first_id)
    inserted = numbered.select(
        "id", *CURATED_COLUMNS, F.col("_stamp").alias("inserted_at"), F.col("_stamp").alias("updated_at")
    )
    return kept.unionByName(inserted)


def hour_batches(raw: DataFrame) -> DataFrame:
    """Raw documents with ``_hour``, the hour batch they belong to."""
    return raw.withColumn("_hour", F.date_trunc("hour", F.col("ingested_at")).cast("timestamp_ntz"))


def accepted_by_hour(target: DataFrame, checked: DataFrame) -> DataFrame:
    """The rows that successive hourly upserts of the raw documents (by
    ``ingested_at``) accept, with ``seq`` and ``_hour``, their batch.

    Document ids are unique in the raw collection, so each document belongs
    to one batch.  The only state carried between batches is condition-id
    ownership: a condition id held by the starting table stays with it; else
    the first new document (by batch) that passes every other rule takes it
    and later batches' documents with that id are rejected.  That reduces
    to aggregations per (hour, condition id) and per condition id.

    ``checked`` holds the checked rows of ``hour_batches(raw)``, with the
    unique rule judged per ``_hour`` and ``_hour`` kept.
    """
    candidates = valid_rows(checked)
    # Rows without a condition id conflict with none and skip the joins on it.
    free = candidates.where(F.col("condition_id").isNull())
    candidates = candidates.where(F.col("condition_id").isNotNull())

    in_target = target.select("doc_id", F.lit(True).alias("_in_target"))
    holders = target.where(F.col("condition_id").isNotNull()).groupBy("condition_id").agg(
        F.min("doc_id").alias("_h_min"), F.max("doc_id").alias("_h_max")
    )
    cand = candidates.join(in_target, "doc_id", "left").join(holders, "condition_id", "left")
    target_conflict = F.col("_h_min").isNotNull() & ~(
        (F.col("_h_min") == F.col("doc_id")) & (F.col("_h_max") == F.col("doc_id"))
    )
    cand = cand.withColumn("_target_conflict", target_conflict).withColumn(
        "_new", F.col("_in_target").isNull()
    )
    first_new_hour = (
        cand.where(F.col("condition_id").isNotNull() & F.col("_new") & ~F.col("_target_conflict"))
        .groupBy("condition_id")
        .agg(F.min("_hour").alias("_owner_hour"))
    )
    return (
        cand.join(first_new_hour, "condition_id", "left")
        .where(
            ~F.col("_target_conflict")
            & (F.col("_owner_hour").isNull() | (F.col("_hour") <= F.col("_owner_hour")))
        )
        .select(*free.columns)
        .unionByName(free)
    )


def replay(target: DataFrame, checked: DataFrame) -> DataFrame:
    """The table after all hourly upserts of ``accepted_by_hour``, each stamped
    with its hour + 1 hour."""
    accepted = accepted_by_hour(target, checked).select(
        *CURATED_COLUMNS, "seq", (F.col("_hour") + F.expr("INTERVAL 1 HOUR")).alias("_stamp"), F.col("_hour").alias("_order"))
    return merge(target, accepted, max_id(target) + 1)


def upsert_days(path: str, checked: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Merge the valid rows of ``checked`` into the table stored by day at ``path``.

    Conflicts and matches are looked up in three narrow columns of the table.
    Then only the days with a matching row, and the day of the load, are read
    whole and written again; the files of all other days stay.  Returns the
    checked rows with their conflicts and ``load_day``, the day of the row each
    updates (NULL for a new row), stored for the load's error log and counts."""
    spark = checked.sparkSession
    keys = read_days(spark, path).select("doc_id", "condition_id", DAY)
    staged = run_dir(spark, "matched_rows")
    with_conflicts(checked, keys).join(keys.select("doc_id", DAY), "doc_id", "left").write.parquet(staged)
    matched = spark.read.parquet(staged)
    accepted = valid_rows(matched)
    # At most one value per day of loading.
    days = {row[0] for row in accepted.select(DAY).distinct().collect()} - {None}
    if accepted.isEmpty():
        return matched
    touched = read_days(spark, path, sorted(days | {as_of.date()})).drop(DAY)
    first_id = max_id(read_days(spark, path)) + 1
    write_days(merge(touched, accepted.drop(DAY).withColumn("_stamp", ts_lit(as_of)), first_id), path)
    return matched


def matched_counts(matched: DataFrame, rows_before: int) -> DataFrame:
    """The load report of ``upsert_days``: documents read, loaded and rejected, and the table's rows."""
    valid = F.size("_rejects") == 0
    return matched.agg(
        F.count(F.lit(1)).alias("source_count"), F.count_if(valid).alias("loaded_count"), F.count_if(~valid).alias("rejected_count"),
        (F.lit(rows_before) + F.count_if(valid & F.col(DAY).isNull())).cast("bigint").alias("final_count"),
    ).select(F.lit("upsert").alias("mode"), "*")




def load_counts(checked: DataFrame, target: DataFrame, mode: str) -> DataFrame:
    """One row: documents read, loaded and rejected, and the table's rows
    after the load."""
    if mode == "refresh":
        agg = checked.agg(
            F.count(F.lit(1)).alias("source_count"),
            F.count_if(F.size("_rejects") > 0).alias("rejected_count"),
        )
        old = target.agg(F.count(F.lit(1))).scalar()
        loaded = F.col("source_count") - F.col("rejected_count")
        final = F.when(loaded > 0, loaded).otherwise(old)
    elif mode == "upsert":
        valid = valid_rows(checked)
        conflicts = conflicting_docs(valid, target).select("doc_id", F.lit(True).alias("_conflict"))
        new_ids = target.select("doc_id", F.lit(True).alias("_exists"))
        flagged = checked.join(conflicts, "doc_id", "left").join(new_ids, "doc_id", "left")
        bad = (F.size("_rejects") > 0) | F.col("_conflict").isNotNull()
        agg = flagged.agg(
            F.count(F.lit(1)).alias("source_count"),
            F.count_if(bad).alias("rejected_count"),
            F.count_if(~bad & F.col("_exists").isNull()).alias("_new"),
        )
        old = target.agg(F.count(F.lit(1))).scalar()
        loaded = F.col("source_count") - F.col("rejected_count")
        final = old + F.col("_new")
    else:
        raise ValueError(f"unknown load mode {mode!r}")
    return agg.select(
        F.lit(mode).alias("mode"),
        "source_count",
        loaded.alias("loaded_count"),
        "rejected_count",
        final.cast("bigint").alias("final_count"),
    )


def reject_error_log(checked: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One error-log row per document with at least one reject."""
    failures = F.transform("_rejects", lambda r: F.concat_ws(" ", r["column"], r["rule"]))
    return checked.where(F.size("_rejects") > 0).select(
        "doc_id",
        ts_lit(as_of).alias("timestamp"),
        F.lit(LOAD_RUN_TYPE).alias("source"),
        F.lit("validation_error").alias("error_type"),
        F.concat(F.lit("rejected: "), F.array_join(failures, ", ")).alias("error_message"),
        F.lit(None).cast("string").alias("stack_trace"),
        F.to_json(F.struct(F.col("doc_id"), F.col("_rejects").alias("failures"))).alias("context"),
    )
