"""Which curated columns differ between two versions of a row.

A row is reduced to one number per column, a 64-bit hash of its value, so versions
meet in joins, windows and stored state without their long texts.  JSON columns are
hashed as parsed: spacing and key order make no difference.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.documents import Field
from marketlens.operators.curate import CURATED_COLUMNS, READ_KEYS, curate_columns, document_fields
from marketlens.operators.ingest import feed_messages

COMPARED_COLUMNS = tuple(sorted(CURATED_COLUMNS[1:]))
JSON_COLUMNS = ("outcomes", "outcome_prices")
SEEN_SCHEMA = "event_id string, seen array<bigint>, page_id bigint, position int"


def column_hashes() -> Column:
    """One hash per column of ``COMPARED_COLUMNS``, NULL where the value is."""
    def hashed(name: str) -> Column:
        value = F.col(name)
        if name in JSON_COLUMNS:
            value = F.coalesce(F.to_json(F.try_parse_json(value)), value)
        return F.when(F.col(name).isNotNull(), F.xxhash64(value))

    return F.array(*[hashed(name) for name in COMPARED_COLUMNS])


def differing_columns(before: str, after: str) -> Column:
    """Names of the columns whose hashes differ, ascending."""
    return F.array_compact(F.array(*[
        F.when(~F.col(before)[place].eqNullSafe(F.col(after)[place]), F.lit(name)) for place, name in enumerate(COMPARED_COLUMNS)]))


def refresh_impact(table: DataFrame, valid: DataFrame) -> DataFrame:
    """Documents that replacing ``table`` by the rows of ``valid`` would add, remove or change,
    with the changed columns.  Ids and audit times are not compared."""
    old = table.select("doc_id", column_hashes().alias("_old"))
    new = valid.select("doc_id", column_hashes().alias("_new"))
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").otherwise("changed")
    changed = differing_columns("_old", "_new")
    return (
        old.join(new, "doc_id", "full_outer").where(~F.col("_old").eqNullSafe(F.col("_new")))
        .select("doc_id", change.alias("change"), F.when(change == "changed", changed).alias("changed_columns")))


def feed_elements(pages: DataFrame) -> DataFrame:
    """The events listed by usable feed pages: ``page_id``, ``position``, ``event_id``, ``value``
    and ``seen``, the hashes of their curated columns.  Elements without an event id are left out."""
    fields = document_fields(feed_messages(pages).withColumn("payload", F.col("value")), [*READ_KEYS, "id"])
    rows = fields.where(F.col("value").startswith("{") & (Field("id").t != "")).select(
        "page_id", "position", Field("id").t.alias("event_id"), "value", *curate_columns())
    return rows.select("page_id", "position", "event_id", "value", column_hashes().alias("seen"))


def feed_changes(elements: DataFrame, known: DataFrame) -> DataFrame:
    """Elements that are new or differ from the same event's previous one, by page and
    position.  ``known`` holds the last element seen of each event before these."""
    rows = elements.select("event_id", "page_id", "position", "value", "seen").unionByName(known, allowMissingColumns=True)
    earlier = F.lag("seen").over(Window.partitionBy("event_id").orderBy("page_id", "position"))
    return (
        rows.withColumn("_before", earlier).where(F.col("value").isNotNull() & ~F.col("_before").eqNullSafe(F.col("seen")))
        .select("page_id", "position", "event_id",
                F.when(F.col("_before").isNotNull(), differing_columns("_before", "seen")).alias("changed_columns"), "value"))


def last_seen(elements: DataFrame, known: DataFrame) -> DataFrame:
    """The last element of each event, as ``SEEN_SCHEMA``."""
    rows = elements.select("event_id", "seen", "page_id", "position").unionByName(known)
    return rows.groupBy("event_id").agg(F.max(F.struct("page_id", "position", "seen")).alias("_last")).select(
        "event_id", "_last.seen", "_last.page_id", "_last.position")
