"""From crawled documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns those it
keeps, with their columns; the last returns the packed pieces.  Stages are
written as tables in between, so each reads only what is left.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.decontamination import find_passages
from marketlens.llm.id_filter import rows_without
from marketlens.llm.near_duplicates import near_duplicates
from marketlens.llm.packing import pack_documents
from marketlens.llm.quality_model import graded_documents
from marketlens.llm.quality_rules import passes, rule_ledger
from marketlens.llm.staging import stage
from marketlens.sources.tables import read_table


def _filtered(docs: DataFrame, rejected: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``docs`` without the rows that ``rejected`` names, for decisions that need other rows too.

    Decisions hold for rows, not ids: every row gets a number, which ``rejected``
    sees as its ``doc_id``.  So a row without an id is judged like any other, and
    one that shares its id with a rejected one stays.  The numbers must not change
    between uses, so the rows are written with them, packed more tightly than usual."""
    rows = stage(docs.withColumn("row", F.monotonically_increasing_id()), "numbered-documents", compression="zstd")
    gone = stage(rejected(rows.withColumn("doc_id", F.col("row")).drop("row")).select(F.col("doc_id").alias("row")), "rejected-rows")
    return rows_without(rows, gone, ["row"]).select(docs.columns)


def _with_whole_rows(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns of a row as one more, ``document``, to be carried through a stage
    that judges each row by itself.  Nothing is then written or joined."""
    return docs.withColumn("document", F.struct("*"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier finds toxic or poor."""
    return graded_documents(spark, sf_dir, _with_whole_rows(docs), others=["document"]).where("kept").select("document.*")


def keep_regular_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule."""
    return rule_ledger(_with_whole_rows(docs), others=["document"]).where(passes("strict-1")).select("document.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all but one document of each group of near duplicates."""
    return _filtered(docs, lambda rows: near_duplicates(rows).where("not kept"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    return _filtered(docs, lambda rows: find_passages(rows, read_table(spark, sf_dir, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("quality rules", keep_regular_text),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark passages", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
