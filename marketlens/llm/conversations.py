"""Repair of conversations whose turns are lost, repeated or broken off.

Turns are put in order once, by ranges over the whole table, and get a ``place``.
From then on one byte says all about a turn that its repair depends on.  A long
conversation is worked on in blocks of turns by many tasks: each block sums up its
costs in a table of four by four states, these tables give the states between the
blocks, and each block then finds its own edits.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.groups import map_groups
from marketlens.llm.staging import stage
from marketlens.llm.turn_edits import (
    ASSISTANT, BROKEN_OFF, CHANGE_COST, END_TABLE, ENDINGS, FOLLOWING, INITIALS, NOTHING, UNUSABLE, WHOLE, borders,
    cheapest_edits, stretch_table,
)
from marketlens.operators.skew import skew_join

BLOCK_BITS = 14
"""A block has up to 2**14 turns in a row."""

SPACE = r"\x20\x09-\x0D"
FOLLOWS = np.zeros((4, 4), bool)
"""Whether a turn with the first initial may stand before one with the second."""
for _pair in ("su", "ua", "au"):
    FOLLOWS[INITIALS.index(_pair[0]), INITIALS.index(_pair[1])] = True


def ordered_turns(turns: DataFrame) -> DataFrame:
    """Store the turns in order, each with a ``place`` that grows along its conversation."""
    filled = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    order = ["conv_id", "turn", "role", "text"]
    return stage(
        filled.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()),
        "ordered-turns")


def turn_faults(ordered: DataFrame) -> DataFrame:
    """``conv_id``, ``place``, ``block``, ``initial`` (its place in ``INITIALS``) and the first
    fault of each turn: ``blank``, ``duplicate``, ``truncated`` or none (null)."""
    narrow = ordered.select(
        "conv_id", "place", "role", F.md5("text").alias("digest"), (~F.col("text").rlike(f"[^{SPACE}]")).alias("blank"),
        (~F.col("text").rlike(rf"[.!?][{SPACE}]*\z")).alias("truncated"))
    said = narrow.groupBy("conv_id", "role", "digest").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("rows"))
    said = stage(said.where("rows > 1"), "repeated-turns")
    keys = ["conv_id", "role", "digest"]
    marked = skew_join(narrow, said.drop("rows"), keys, "left", "place", said.drop("first"), "rows")
    first = F.substring("role", 1, 1)
    initial = F.when(first == "s", 0).when(first == "u", 1).when(first == "a", 2).otherwise(3)
    return marked.select(
        "conv_id", "place", F.shiftright("place", BLOCK_BITS).alias("block"),
        initial.alias("initial"),
        F.when(F.col("blank"), "blank").when(F.col("place") > F.col("first"), "duplicate")
        .when(F.col("truncated"), "truncated").alias("fault"))


def _sum_up(group: pa.RecordBatch):
    """One row for the turns of a block: their codes, the table of their costs and their number."""
    codes = group.column("code").to_numpy()[np.argsort(group.column("place").to_numpy())].astype(np.uint8).tobytes()
    table = np.array(stretch_table(codes), np.int64).tobytes()
    one = lambda value: np.array([value], object)
    return {"conv_id": group.column("conv_id").to_numpy()[:1], "block": group.column("block").to_numpy()[:1],
            "codes": one(codes), "costs": one(table), "first": np.array([codes[0] // 3]), "last": np.array([codes[-1] // 3])}


def _between_blocks(group: pa.RecordBatch):
    """The states before and after each block of a conversation, on its cheapest path."""
    order = np.argsort(group.column("block").to_numpy())
    tables = [np.frombuffer(costs, np.int64).reshape(4, 4, 2).tolist() for costs in group.column("costs").take(pa.array(order)).to_pylist()]
    states = borders([*tables, END_TABLE], NOTHING, ASSISTANT)
    first, last = group.column("first").to_numpy()[order], group.column("last").to_numpy()[order]
    broken = np.zeros(len(order), np.int64)
    broken[1:] = ~FOLLOWS[last[:-1], first[1:]]
    return {"conv_id": group.column("conv_id").to_numpy(), "block": group.column("block").to_numpy()[order],
            "before": np.array(states[:-2]), "after": np.array(states[1:-1]), "final": np.arange(1, len(order) + 1) == len(order),
            "joint": broken}


def _edit_blocks(batches):
    """The letters and the cost of each block's edits, and how many of its turns follow wrongly."""
    for batch in batches:
        letters, costs, illegal = [], [], []
        for codes, before, after, final, joint in zip(*[batch.column(name).to_pylist() for name in ("codes", "before", "after", "final", "joint")]):
            cost, edits = cheapest_edits(codes, before, after)
            ending = ENDINGS[after] if final else ""
            letters.append(edits + ending)
            costs.append(cost + CHANGE_COST * len(ending))
            roles = np.frombuffer(codes, np.uint8) // 3
            illegal.append(int((~FOLLOWS[roles[:-1], roles[1:]]).sum()) + joint)
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), batch.column("block"), batch.column("before"), pa.array(letters, pa.string()),
             pa.array(costs, pa.int64()), pa.array(illegal, pa.int64())], ["conv_id", "block", "before", "edits", "cost", "illegal"])


def block_edits(faults: DataFrame) -> DataFrame:
    """The cheapest edits of each block of ``turn_faults``, as letters: ``conv_id``, ``block``,
    ``before`` (the state it begins in), ``edits``, ``cost`` and ``illegal``, the number of its
    turns whose role may not follow the one before."""
    condition = F.when(F.col("fault").isin("blank", "duplicate"), UNUSABLE).when(F.col("fault") == "truncated", BROKEN_OFF).otherwise(WHOLE)
    codes = faults.select("conv_id", "block", "place", (3 * F.col("initial") + condition).alias("code"))
    blocks = stage(map_groups(codes, ["conv_id", "block"], _sum_up,
                              "conv_id long, block long, codes binary, costs binary, first long, last long", rows_per_batch=1000), "turn-blocks")
    states = map_groups(blocks.drop("codes"), ["conv_id"], _between_blocks,
                        "conv_id long, block long, before long, after long, final boolean, joint long")
    return stage(
        blocks.select("conv_id", "block", "codes").join(states, ["conv_id", "block"])
        .mapInArrow(_edit_blocks, "conv_id long, block long, before long, edits string, cost long, illegal long"), "turn-edits")


def _apply_edits(batches):
    """Follow each block's letters, which come before its turns."""
    letters, conversation, place, state, step = iter(""), None, None, NOTHING, 0
    columns: list[list] = [[] for _ in range(6)]

    def add(edit, role, text):
        for column, value in zip(columns, (conversation, place, step, edit, role, text)):
            column.append(value)

    def insert():
        nonlocal state, step
        state = FOLLOWING[state]
        add("I", "assistant" if state == ASSISTANT else "user", "")
        step += 1

    for batch in batches:
        for row_conversation, row_place, role, text, edits, before in zip(*[column.to_pylist() for column in batch.columns]):
            if edits is not None:
                for _ in letters:
                    insert()
                letters, state, conversation = iter(edits), before, row_conversation
                continue
            place, step = row_place, 0
            letter = next(letters)
            while letter == "I":
                insert()
                letter = next(letters)
            if letter == "R":
                state = FOLLOWING[state]
                role = "assistant" if state == ASSISTANT else "user"
            elif letter == "K":
                state = INITIALS.index(role[0]) + 1
            add(letter, role, text)
            step += 1
        yield pa.RecordBatch.from_pydict(dict(zip(("conv_id", "place", "step", "edit", "role", "text"), columns)), REPAIRED)
        for column in columns:
            column.clear()
    for _ in letters:
        insert()
    yield pa.RecordBatch.from_pydict(dict(zip(("conv_id", "place", "step", "edit", "role", "text"), columns)), REPAIRED)


REPAIRED = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("step", pa.int64()), ("edit", pa.string()),
                      ("role", pa.string()), ("text", pa.string())])


def edited_turns(ordered: DataFrame, edits: DataFrame) -> DataFrame:
    """All turns with what becomes of them: ``conv_id``, ``place`` and ``step`` (their order),
    ``edit`` (K, R, D or I), ``role`` after the edit and ``text``.  Deleted turns are listed too."""
    turns = ordered.select("conv_id", F.shiftright("place", BLOCK_BITS).alias("block"), "place", "role", "text",
                           F.lit(None).cast("string").alias("edits"), F.lit(None).cast("long").alias("before"))
    heads = edits.select("conv_id", "block", F.lit(-1).cast("long").alias("place"), F.lit(None).cast("string").alias("role"),
                         F.lit(None).cast("string").alias("text"), "edits", "before")
    return (
        turns.unionByName(heads).repartition("conv_id", "block").sortWithinPartitions("conv_id", "block", "place").drop("block")
        .mapInArrow(_apply_edits, "conv_id long, place long, step long, edit string, role string, text string"))


def _digests(batches):
    current, digest, empty = None, None, True
    for batch in batches:
        ids, sums = [], []
        for conversation, role, text in zip(*[batch.column(name).to_pylist() for name in ("conv_id", "role", "text")]):
            if conversation != current:
                if current is not None:
                    ids.append(current)
                    sums.append(digest.hexdigest())
                current, digest, empty = conversation, hashlib.sha256(), True
            digest.update(f"{'' if empty else chr(10)}{role}:{text}".encode())
            empty = False
        yield pa.RecordBatch.from_pydict({"conv_id": pa.array(ids, pa.int64()), "repaired_sha256": pa.array(sums, pa.string())})
    if current is not None:
        yield pa.RecordBatch.from_pydict({"conv_id": pa.array([current], pa.int64()), "repaired_sha256": [digest.hexdigest()]})


def repair_report(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation of ``turns(conv_id, turn, role, text)`` and its repair.

    ``gaps`` counts the turn numbers missing between the first and the last.
    ``blank``, ``duplicate`` (role and text were there before) and ``truncated`` (no
    ``.``, ``!`` or ``?`` at the end) count turns by their first fault, and ``illegal``
    the turns that may not follow the one before.  ``cost`` and ``audit`` are those of
    the cheapest edits (see ``turn_edits``); ``repaired_sha256`` is the digest of what
    they leave, as lines of ``role:text``.

    Turns are in the order of their numbers, a null first, then of role and text.  A
    null role or text counts as one space.  Rows without a ``conv_id`` belong to no
    conversation and are left out.  An empty table gives no rows.

    A digest has to read its turns in order, so one task streams a whole conversation,
    a batch at a time."""
    ordered = ordered_turns(turns)
    faults = stage(turn_faults(ordered), "turn-faults")
    edits = block_edits(faults)
    numbers = ordered.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"))
    found = faults.groupBy("conv_id").agg(*[F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")])
    audits = edits.groupBy("conv_id").agg(
        F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("block", "edits"))), lambda x: x["edits"]), "").alias("audit"))
    digests = (
        edited_turns(ordered, edits).where("edit != 'D'").repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")
        .select("conv_id", "role", "text").mapInArrow(_digests, "conv_id long, repaired_sha256 string"))
    return (
        numbers.join(found, "conv_id").join(audits, "conv_id").join(digests, "conv_id", "left")
        .withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256))))
