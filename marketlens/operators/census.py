"""Collection census and size snapshots of the raw and cleaned collections.

Both read the raw collection once: the cleaned form of each document is
computed in the same pass, so no cleaned copy has to be materialised.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.columns import ts_lit
from marketlens.operators.cleaning import DROPPED_KEYS, drop_keys
from marketlens.operators.operations import CLEANED_COLLECTION, RAW_COLLECTION


def _sorted_keys(payload, drop=()) -> F.Column:
    keys = F.map_keys(F.try_parse_json(payload).try_cast("map<string,variant>"))
    if drop:
        keys = F.array_except(keys, F.array(*[F.lit(k) for k in drop]))
    return F.slice(F.array_sort(F.array_distinct(keys)), 1, 10)


def collection_census(raw: DataFrame, sample: int = 10) -> DataFrame:
    """Per collection: documents, and the first ``sample`` sorted top-level
    keys of the document with the smallest ``seq``."""
    agg = raw.agg(F.count(F.lit(1)).alias("n"), F.min_by("payload", "seq").alias("_first"))
    rows = F.array(
        F.struct(F.lit(RAW_COLLECTION).alias("collection_name"), F.col("n").alias("document_count"),
                 _sorted_keys(F.col("_first")).alias("sample_keys")),
        F.struct(F.lit(CLEANED_COLLECTION).alias("collection_name"), F.col("n").alias("document_count"),
                 _sorted_keys(F.col("_first"), DROPPED_KEYS).alias("sample_keys")),
    )
    return agg.select(F.inline(rows))


def snapshot_collection_stats(raw: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One statistics row per collection: document count, total UTF-8 size of
    the documents' JSON text and mean size; insert columns NULL."""
    cleaned = drop_keys(F.try_parse_json("payload"))
    agg = raw.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.octet_length("payload")).alias("raw_bytes"),
        F.sum(F.octet_length(cleaned)).alias("cleaned_bytes"),
    )

    def row(name: str, size: str) -> F.Column:
        return F.struct(
            ts_lit(as_of).alias("timestamp"),
            F.lit(name).alias("collection_name"),
            F.col("n").alias("document_count"),
            F.coalesce(F.col(size), F.lit(0)).cast("bigint").alias("size_bytes"),
            F.when(F.col("n") > 0, F.col(size).cast("double") / F.col("n")).alias("avg_doc_size"),
            F.lit(None).cast("int").alias("insert_count"),
            F.lit(None).cast("int").alias("insert_duration_ms"),
        )

    return agg.select(F.inline(F.array(row(RAW_COLLECTION, "raw_bytes"), row(CLEANED_COLLECTION, "cleaned_bytes"))))


def stats_rows(snapshot: DataFrame) -> DataFrame:
    """Snapshot rows in the statistics table's shape, sizes in metadata."""
    return snapshot.select(
        "timestamp", "collection_name", "document_count", "insert_count", "insert_duration_ms",
        F.to_json(F.struct("size_bytes", "avg_doc_size")).alias("metadata"),
    )
