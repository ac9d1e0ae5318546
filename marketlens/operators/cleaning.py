"""Cleaning: from raw documents to the cleaned collection.

Two variants exist.  The plain one removes thirty feed-internal top-level
keys from every document and drops no document.  The strict one first keeps
only documents that carry an image, an icon, a series slug and a resolution
source.  Both are narrow, per-row expressions: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.documents import Field, drop_fields, with_doc, with_fields

# Top-level keys the feed uses internally; cleaning removes them
# (case-sensitive; absent keys are ignored).
DROPPED_KEYS = (
    "liquidity archived new featured restricted sortBy competitive volume24hr volume1wk volume1mo "
    "volume1yr liquidityAmm LiquidityAmm liquidityClob cyom showAllOutcomes openInterest markets series "
    "tags enableNegRisk negRiskAugmented pendingDeployment deploying requiresTranslation commentsEnabled "
    "subcategory closed active showMarketImages"
).split()

# Keys a document must carry, non-empty, to pass the strict variant.
REQUIRED_KEYS = ("image", "icon", "seriesSlug", "resolutionSource")


def drop_keys(doc: Column, keys: tuple[str, ...] | list[str] = tuple(DROPPED_KEYS)) -> Column:
    """The JSON text of an object document without the given top-level keys;
    every other key keeps its value.  NULL when the document is not an
    object."""
    as_map = doc.try_cast("map<string,variant>")
    drop = F.array(*[F.lit(k) for k in keys])
    kept = F.map_filter(as_map, lambda k, _: ~F.array_contains(drop, k))
    return F.to_json(kept)


def dropped_key_count(doc: Column, keys: tuple[str, ...] | list[str] = tuple(DROPPED_KEYS)) -> Column:
    """How many of the given top-level keys an object document holds."""
    return F.size(F.array_intersect(F.map_keys(doc.try_cast("map<string,variant>")), F.array(*[F.lit(k) for k in keys])))


def has_required(keys: tuple[str, ...] = REQUIRED_KEYS) -> Column:
    """True when every key is present and its value is neither the string ""
    nor an array with a "" element.  An explicit null passes.  Reads the
    field columns added by ``with_fields``."""
    ok = F.lit(True)
    for key in keys:
        f = Field(key)
        empty_text = (f.k == "string") & (f.t == "")
        elements = F.when(f.k == "array", f.v.try_cast("array<variant>"))
        empty_element = F.coalesce(
            F.exists(elements, lambda e: F.coalesce(F.try_variant_get(e, "$", "string") == "", F.lit(False))),
            F.lit(False),
        )
        ok = ok & f.k.isNotNull() & ~empty_text & ~empty_element
    return ok


def strict_filter(parsed: DataFrame) -> DataFrame:
    """Keep rows of a frame with a parsed ``_doc`` that pass the strict
    variant's required-key test."""
    return drop_fields(with_fields(parsed, REQUIRED_KEYS).where(has_required()))


def with_parsed(docs: DataFrame, column: str = "payload") -> DataFrame:
    """Add ``_doc``, the payload parsed once as VARIANT."""
    return with_doc(docs, column)


def clean_documents(raw: DataFrame, strict: bool = False) -> DataFrame:
    """The cleaned collection: ``doc_id, seq, payload`` with the feed-internal
    keys removed; with ``strict``, only documents carrying all required
    keys."""
    parsed = with_parsed(raw)
    if strict:
        parsed = strict_filter(parsed)
    return parsed.select("doc_id", "seq", drop_keys(F.col("_doc")).alias("payload"))


def cleaning_report(raw: DataFrame, strict: bool) -> DataFrame:
    """One row: documents read, kept, excluded and written by a variant."""
    if strict:
        fields = with_fields(with_parsed(raw), REQUIRED_KEYS)
        agg = fields.agg(
            F.count(F.lit(1)).alias("source_count"), F.count_if(has_required()).alias("kept_count")
        )
    else:
        agg = raw.agg(F.count(F.lit(1)).alias("source_count"), F.count(F.lit(1)).alias("kept_count"))
    return agg.select(
        F.lit("strict" if strict else "plain").alias("variant"),
        "source_count",
        "kept_count",
        (F.col("source_count") - F.col("kept_count")).alias("excluded_count"),
        F.col("kept_count").alias("written_count"),
    )
