"""A ledger of quality rules: every rule is evaluated once per document.

The ledger keeps a document's measurements and one failure bit per rule.
Policies name the rules they apply and can change without measuring again;
the ledger also tells what a policy would keep without one of its rules.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.words import _ORDER, WHITE_SPACE, Block, find_words, mix, text_blocks, window_hashes
from marketlens.sources.tables import read_table

REPEAT_WORDS = 3
SYMBOLS = np.zeros(256, dtype=bool)
SYMBOLS[[ord(c) for c in "#*$%&|<>"]] = True
_LINE_VALUES = np.random.default_rng(11).integers(1, 2**64, 256, dtype=np.uint64)
_LINE_POWERS = np.multiply.accumulate(np.full(1 << 16, 0xD1342543DE82EF95, dtype=np.uint64))

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_letters"]

RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "n_dup_lines >= 3 and 10 * n_dup_lines > 5 * n_lines",
    "capitals": "n_letters > 0 and 10 * n_capitals > 5 * n_letters",
    "word_length": "word_chars < 2 * n_words or word_chars > 20 * n_words",
}
"""Conditions under which a document fails, in the order of their bits.  New rules
are added at the end, so stored bits keep their meaning."""

BASE_RULES = ("few_words", "repeated_words")

POLICIES: dict[str, tuple[str, ...]] = {
    "base-1": BASE_RULES,
    "strict-1": tuple(RULES),
}
"""Versioned policies by name.  A changed policy gets a new name."""


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])


def measure_block(block: Block) -> np.ndarray:
    """One row of ``MEASURES`` per text of the block."""
    data, offsets, texts = block.data, block.offsets, len(block)
    words = find_words(block)
    white = WHITE_SPACE[data]
    result = np.zeros((texts, len(MEASURES)), np.int64)
    result[:, 0] = words.counts
    result[:, 1] = _per_text(~white & ((data & 0xC0) != 0x80), offsets)
    result[:, 2] = _per_text(SYMBOLS[data], offsets)
    capitals = (data >= ord("A")) & (data <= ord("Z"))
    result[:, 6] = _per_text(capitals, offsets)
    result[:, 7] = result[:, 6] + _per_text((data >= ord("a")) & (data <= ord("z")), offsets)
    if not len(words.hashes):
        return result

    begins = np.unique(np.concatenate([offsets[:-1][np.diff(offsets) > 0], np.flatnonzero(data == 0x0A) + 1]))
    begins = begins[begins < len(data)]
    lengths = np.diff(np.append(begins, len(data)))
    places = np.arange(len(data)) - np.repeat(begins, lengths)
    values = np.where(data == 0x0A, np.uint64(0), _LINE_VALUES[data] * _LINE_POWERS[places & 0xFFFF])
    filled = np.add.reduceat((~white).astype(np.int64), begins) > 0
    lines = np.add.reduceat(values, begins)[filled]
    owners = np.searchsorted(offsets, begins[filled], side="right") - 1
    _, firsts = np.unique(mix(lines + owners.astype(np.uint64) * _ORDER[0]), return_index=True)
    result[:, 5] = np.bincount(owners, minlength=texts)
    result[:, 3] = result[:, 5] - np.bincount(owners[firsts], minlength=texts)

    owners = np.repeat(np.arange(texts), words.counts)
    windows = window_hashes(words.hashes, REPEAT_WORDS)
    if len(windows):
        within = np.flatnonzero(owners[: len(windows)] == owners[REPEAT_WORDS - 1 :])
        keys = mix(windows[within] + owners[within].astype(np.uint64) * _ORDER[1])
        order = np.argsort(keys)
        equal = keys[order][1:] == keys[order][:-1]
        found = within[order[np.append(equal, False) | np.append(False, equal)]]
        repeated = np.zeros(len(owners), dtype=bool)
        for place in range(REPEAT_WORDS):
            repeated[found + place] = True
        result[:, 4] = np.bincount(owners[repeated], minlength=texts)
    return result


def _measure(texts: pa.Array) -> pa.Array:
    rows = [measure_block(block) for block in text_blocks(texts)]
    table = np.concatenate(rows) if rows else np.zeros((0, len(MEASURES)), np.int64)
    return pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(column)) for column in table.T], MEASURES)


def rule_mask(rules: tuple[str, ...]) -> int:
    """The bits of some rules."""
    return sum(1 << list(RULES).index(rule) for rule in rules)


def failures() -> Column:
    """The bits of all rules that a measured document fails."""
    bits = [F.when(F.expr(condition), F.lit(1 << bit)).otherwise(F.lit(0)) for bit, condition in enumerate(RULES.values())]
    return sum(bits[1:], bits[0]).cast("long")


def rule_ledger(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", others: Sequence[str] = ()) -> DataFrame:
    """Measurements and failure bits of every row: the id, the ``others`` among its
    columns, ``MEASURES`` and ``failures``.

    A null or empty text has no words and fails ``few_words``.  Repeated rows and
    rows without an id each get their own row."""
    # Said to be nondeterministic, so that Spark measures a text once however many of the columns are used.
    measure = F.arrow_udf(_measure, ", ".join(f"{name} long" for name in MEASURES)).asNondeterministic()
    measured = documents.select(F.col(id_column).cast("long").alias(id_column), *others, measure(F.col(text_column)).alias("_measures"))
    return measured.select(id_column, *others, "_measures.*").withColumn("failures", failures())


def passes(policy: str) -> Column:
    """Whether a row of the ledger passes a policy."""
    return F.col("failures").bitwiseAND(F.lit(rule_mask(POLICIES[policy]))) == 0


def policy_ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy does: ``rule``, ``failed`` documents, ``only`` (those
    that fail no other rule of it) and ``kept_without`` (kept if the rule were dropped)."""
    applied = F.col("failures").bitwiseAND(F.lit(rule_mask(POLICIES[policy])))
    counts = ledger.groupBy(applied.alias("bits")).agg(F.count(F.lit(1)).alias("rows"))
    rules = F.explode(F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(rule_mask((rule,))).cast("long").alias("bit"))
                                for rule in POLICIES[policy]])).alias("one")
    each = counts.select("bits", "rows", rules).select("bits", "rows", "one.*")
    return each.groupBy("rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("rows")).otherwise(0)).alias("failed"),
        F.sum(F.when(F.col("bits") == F.col("bit"), F.col("rows")).otherwise(0)).alias("only"),
        F.sum(F.when(F.col("bits").bitwiseAND(F.bitwise_not("bit")) == 0, F.col("rows")).otherwise(0)).alias("kept_without"))


def rule_verdicts(spark, base_dir: str) -> DataFrame:
    """The ledger of the whole ``documents`` table with the verdicts of both policies."""
    ledger = rule_ledger(read_table(spark, base_dir, "documents"))
    return ledger.select("doc_id", *MEASURES[:5], (~passes("base-1")).alias("base_failed"), passes("strict-1").alias("kept"), "failures")
