"""Validation of curated rows against the curated table's constraints.

Rules, one reject row per (doc_id, column, rule):

* ``not_null``: ``title`` is NULL (an explicit JSON null).
* ``length``: more characters than the column allows.
* ``number``: the document's value is truthy but does not convert (text that
  is not a number, ``true``, an array, or beyond the column's range).
* ``unique``: a non-NULL ``condition_id`` already held by a row with a
  smaller ``seq``; the earliest row keeps it.

Row rules are narrow expressions.  The unique rule aggregates the smallest
``seq`` per condition id (partial aggregation absorbs a hot id) and joins it
back with a skew join that splits hot condition ids across tasks (the
aggregate's row counts tell which ids are hot).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.documents import Field, is_truthy
from marketlens.operators.curate import NUMBER_KEYS, curate_columns, document_fields
from marketlens.operators.skew import skew_join

# Column -> the most characters it may hold.
MAX_LENGTHS = {
    "doc_id": 50,
    "condition_id": 100,
    "question_id": 100,
    "slug": 255,
    "category": 100,
    "series_slug": 255,
    "resolution_source": 255,
    "question_type": 50,
}


def curate_with_checks(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Curated rows with ``seq`` and ``_row_rejects``: an array of
    ``struct(column, rule)`` for the row-level rules."""
    number_flags = {name: is_truthy(Field(key)) for name, (key, _) in NUMBER_KEYS.items()}
    curated = document_fields(docs).select(
        "doc_id",
        *curate_columns(),
        "seq",
        *keep,
        *[flag.alias(f"_truthy_{name}") for name, flag in number_flags.items()],
    )
    checks = [F.when(F.col("title").isNull(), F.struct(F.lit("title").alias("column"), F.lit("not_null").alias("rule")))]
    for name, limit in MAX_LENGTHS.items():
        checks.append(
            F.when(F.char_length(name) > limit, F.struct(F.lit(name).alias("column"), F.lit("length").alias("rule")))
        )
    for name in NUMBER_KEYS:
        checks.append(
            F.when(
                F.col(f"_truthy_{name}") & F.col(name).isNull(),
                F.struct(F.lit(name).alias("column"), F.lit("number").alias("rule")),
            )
        )
    return curated.withColumn("_row_rejects", F.array_compact(F.array(*checks))).drop(
        *[f"_truthy_{name}" for name in NUMBER_KEYS]
    )


def first_holders(curated: DataFrame, scope: tuple[str, ...] = ()) -> DataFrame:
    """Per non-NULL condition id (within ``scope``, e.g. a batch): rows
    holding it and the doc of the smallest ``seq``."""
    return (
        curated.where(F.col("condition_id").isNotNull())
        .groupBy(*scope, "condition_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min("seq").alias("_first_seq"),
            F.min_by("doc_id", "seq").alias("kept_doc_id"),
        )
    )


def with_rejects(curated: DataFrame, scope: tuple[str, ...] = ()) -> DataFrame:
    """Add ``_rejects``: the row rules plus the unique rule, judged within
    ``scope``."""
    keys = [*scope, "condition_id"]
    counts = first_holders(curated, scope)
    holders = counts.where(F.col("n_rows") > 1).select(*keys, "_first_seq")
    # Rows without a condition id cannot break the rule and skip the join.
    free = curated.where(F.col("condition_id").isNull()).withColumn("_first_seq", F.lit(None).cast("bigint"))
    joined = skew_join(curated.where(F.col("condition_id").isNotNull()), holders, keys, "left", spread_by="doc_id",
                       key_counts=counts.select(*keys, "n_rows"), count_col="n_rows")
    joined = joined.select(*free.columns).unionByName(free)
    unique = F.when(
        F.col("_first_seq").isNotNull() & (F.col("seq") > F.col("_first_seq")),
        F.array(F.struct(F.lit("condition_id").alias("column"), F.lit("unique").alias("rule"))),
    ).otherwise(F.array().cast("array<struct<column:string,rule:string>>"))
    return joined.withColumn("_rejects", F.concat(F.col("_row_rejects"), unique)).drop("_first_seq", "_row_rejects")


def stage_checks(docs: DataFrame, path: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Write the curated rows with their row-level rejects to ``path`` and
    return them as read back.

    The unique rule needs the rows twice (its aggregate, then the join back);
    reading them from the staged Parquet parses every document once, and the
    aggregate reads only the two columns it needs.  The staged folder also
    cuts the lineage, so a lost executor does not recompute the parsing."""
    curate_with_checks(docs, keep).write.mode("overwrite").parquet(path)
    return docs.sparkSession.read.parquet(path)


def checked_rows(docs: DataFrame, scope: tuple[str, ...] = (), keep: tuple[str, ...] = ()) -> DataFrame:
    """Curated rows of raw documents, each with ``seq`` and its list of
    rejects; the unique rule is judged within ``scope`` columns."""
    return with_rejects(curate_with_checks(docs, keep), scope)


def reject_invalid_rows(checked: DataFrame) -> DataFrame:
    """One row per (doc_id, column, rule) that fails."""
    return checked.select("doc_id", F.explode("_rejects").alias("r")).select(
        "doc_id", F.col("r.column").alias("column"), F.col("r.rule").alias("rule")
    )


def valid_rows(checked: DataFrame) -> DataFrame:
    return checked.where(F.size("_rejects") == 0).drop("_rejects")


def rejected_rows(checked: DataFrame) -> DataFrame:
    return checked.where(F.size("_rejects") > 0)


def duplicate_condition_ids(curated: DataFrame) -> DataFrame:
    """Condition ids held by two or more rows, the doc that keeps each and
    how many rows lose it."""
    return (
        first_holders(curated)
        .where(F.col("n_rows") > 1)
        .select("condition_id", "n_rows", "kept_doc_id", (F.col("n_rows") - 1).alias("n_rejected"))
    )
