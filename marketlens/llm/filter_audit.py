"""How text filters interact: what each removes, in every order of applying them.

Five filters judge a document on its own, so a bit mask of those it fails is all
that an order needs.  Documents are counted once per mask, and all orders are
read off these counts.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.staging import stage
from marketlens.llm.term_matrix import row_totals, term_matrix
from marketlens.operators.skew import skew_join
from marketlens.sources.tables import read_table

FILTERS = "ABCDE"
"""A: too few words.  B: too few different ones.  C: too many capitals.  D: symbols of
markup or code.  E: the same text as a document with a smaller id."""

LEAST_WORDS = 100
LEAST_DISTINCT_PERCENT = 80
MOST_CAPITALS_PERCENT = 10
SYMBOLS = r"[#$%&*|]"


def failed_filters(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``part`` (the language) and ``failed``, a mask with bit 0 for A to
    bit 4 for E, per row of ``documents(doc_id, text, lang)``.

    Words and different words are row sums and entries of the term matrix.  A null
    text counts as an empty one and a null language as an empty name.  A row without
    an id repeats none and is repeated by none."""
    text = F.coalesce("text", F.lit(""))
    capitals = F.regexp_count(text, F.lit("[A-Z]"))
    described = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("lang", F.lit("")).alias("part"), text.alias("text"),
        F.md5(text).alias("digest"), (100 * capitals > MOST_CAPITALS_PERCENT * F.length(text)).alias("loud"),
        text.rlike(SYMBOLS).alias("marked"))
    shards, _ = term_matrix(described)
    rows = stage(row_totals(shards), "document-totals")
    groups = rows.where("doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("rows"))
    groups = stage(groups.where("rows > 1"), "repeated-texts")
    rows = skew_join(rows, groups.select("digest", "first"), ["digest"], "left", "doc_id", groups.select("digest", "rows"), "rows")
    failures = [
        F.col("n_words") < LEAST_WORDS,
        100 * F.col("n_distinct") < LEAST_DISTINCT_PERCENT * F.col("n_words"),
        F.col("loud"),
        F.col("marked"),
        F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False)),
    ]
    mask = sum((F.when(failure, 1 << bit).otherwise(0) for bit, failure in enumerate(failures)), F.lit(0))
    return rows.select("doc_id", "part", mask.alias("failed"))


def order_report(counts: DataFrame) -> DataFrame:
    """What each filter does at each place of each order, per part.

    ``counts`` has a row per ``part`` and ``failed`` mask with the number of
    documents ``rows``, of good ones and of toxic ones."""
    spark = counts.sparkSession
    steps = spark.createDataFrame(
        [("".join(order), step + 1, 1 << FILTERS.index(order[step]), sum(1 << FILTERS.index(f) for f in order[:step]))
         for order in permutations(FILTERS) for step in range(len(FILTERS))],
        "filter_order string, step int, own int, before int")
    places = F.array(*[F.struct(F.lit(1 << bit).alias("own"), F.lit(before).alias("before"))
                       for bit in range(len(FILTERS)) for before in range(1 << len(FILTERS)) if not before >> bit & 1])
    fails = F.col("failed").bitwiseAND(F.col("own")) != 0
    reached = F.col("failed").bitwiseAND(F.col("before")) == 0
    total = lambda condition, column="rows": F.sum(F.when(condition, F.col(column)).otherwise(F.lit(0).cast("long")))
    effects = (
        counts.select("*", F.explode(places).alias("place")).select("*", "place.*").groupBy("part", "own", "before")
        .agg(total(reached & ~fails).alias("kept"), total(reached & fails).alias("removed"),
             total(~reached & fails).alias("redundant"), total(F.col("failed") == F.col("own")).alias("unique_fails"),
             total(reached & fails, "good").alias("good_lost"), total(reached & fails, "toxic").alias("toxic_lost")))
    report = effects.join(F.broadcast(steps), ["own", "before"])
    shares = report.groupBy("part", "own").agg(F.sum("removed").alias("shapley"))
    return report.join(shares, ["part", "own"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per language, order of the five filters and step in it.

    ``kept`` documents are left after the step, ``removed`` ones go in it,
    ``redundant`` ones fail its filter but went before, and ``unique_fails`` fail no
    other.  ``good_lost`` and ``toxic_lost`` are the removed ones that ``labels``
    calls good or toxic, in any of its rows for the id.  ``shapley`` adds up what the
    filter removes over all 120 orders.  An empty table gives no rows."""
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    counts = failed_filters(documents).join(marks, "doc_id", "left").groupBy("part", "failed").agg(
        F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"))
    return order_report(stage(counts, "filter-masks"))


def audited_filters(spark, base_dir: str) -> DataFrame:
    """Audit the five filters over the whole ``documents`` table."""
    return audit_filters(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))
