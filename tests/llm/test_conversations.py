"""Repair of conversations against a search over all edits."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from marketlens.llm import conversations
from marketlens.llm.conversations import repair_report
from marketlens.llm.turn_edits import ASSISTANT, END_TABLE, ENDINGS, NOTHING, borders, cheapest_edits, stretch_table

VISIBLE = re.compile("[^\x20\x09-\x0d]")


def plain_repair(turns):
    """``(blank, duplicate, truncated, illegal, cost, audit, lines)`` of ``(role, text)`` turns in order,
    by a shortest path search over (turn, roles so far)."""
    counts, faults, seen = {"blank": 0, "duplicate": 0, "truncated": 0}, [], set()
    for role, text in turns:
        visible = VISIBLE.findall(text)
        fault = ("blank" if not visible else "duplicate" if (role, text) in seen
                 else "truncated" if visible[-1] not in ".!?" else None)
        seen.add((role, text))
        faults.append(fault)
        if fault:
            counts[fault] += 1
    initials = [role[:1] for role, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    regular = re.compile("(s?(ua)*u?)?$")
    waiting, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, place, roles, lines = heapq.heappop(waiting)
        short = roles[:1] + roles[-1:] if len(roles) > 2 else roles
        if (place, short) in done:
            continue
        done.add((place, short))
        if place == len(turns) and (not roles or roles[-1] == "a"):
            return (*counts.values(), illegal, cost, audit, "\n".join(lines))
        options = [("I", 3, 0, name, "") for name in ("user", "assistant")]
        if place < len(turns):
            (role, text), more = turns[place], 3 * (faults[place] == "truncated")
            options.append(("D", 4, 1, None, None))
            if faults[place] in (None, "truncated"):
                options += [("K", more, 1, role, text), *[("R", 3 + more, 1, name, text) for name in ("user", "assistant")]]
        for letter, price, step, role, text in options:
            after = roles + role[:1] if role is not None else roles
            if role == "" or (after not in ("", "s") and not regular.match(after)):
                continue
            heapq.heappush(waiting, (cost + price, audit + letter, place + step, after, lines if role is None else (*lines, f"{role}:{text}")))


@pytest.fixture(scope="module")
def made_up_turns():
    """Invented turns with faults of every kind."""
    choose = random.Random(5)
    roles, texts = ["user", "assistant", "user", "assistant", "system", "tool", "", None, "Udo"], ["Yes.", "No", "Why? ", "", " \n", None, "Ça va!\n", "x. y", "|"]
    turns = []
    for conversation in range(150):
        for turn in range(choose.randrange(1, 10)):
            text = choose.choice(texts)
            text = f"{choose.randrange(99)} {text}" if text and text.strip() and choose.random() < 0.7 else text
            turns.append((conversation, choose.choice([turn, turn, turn, None, turn + 3]), choose.choice(roles), text))
    return turns + [(None, 1, "user", "Lost."), (-5, 2**40, "user", "Late."), (-5, 1, "user", "Early.")]


@pytest.mark.parametrize("bits", [1, 14])
def test_equals_the_plain_search(spark, monkeypatch, made_up_turns, bits):
    monkeypatch.setattr(conversations, "BLOCK_BITS", bits)
    frame = spark.createDataFrame([(*row, "x") for row in made_up_turns], "conv_id long, turn long, role string, text string, place string")
    found = {row.conv_id: row for row in repair_report(frame.repartition(4)).collect()}
    sorted_turns = {}
    for conversation, turn, role, text in sorted(
            ((c, -1 if t is None else t, r if r is not None else " ", x if x is not None else " ") for c, t, r, x in made_up_turns if c is not None),
            key=lambda row: (*row[:2], row[2].encode(), row[3].encode())):
        sorted_turns.setdefault(conversation, []).append((turn, role, text))
    assert set(found) == set(sorted_turns)
    for conversation, turns in sorted_turns.items():
        *numbers, lines = plain_repair([turn[1:] for turn in turns])
        row = found[conversation]
        assert [row.blank, row.duplicate, row.truncated, row.illegal, row.cost, row.audit] == numbers, turns
        assert row.repaired_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        known = {turn for turn, *_ in turns if turn >= 0}
        assert row.gaps == (max(known) - min(known) + 1 - len(known) if known else 0)


def test_blocks_give_the_same_edits_as_the_whole():
    choose = random.Random(2)
    for _ in range(300):
        codes = bytes(choose.randrange(12) for _ in range(choose.randrange(1, 60)))
        found = set()
        for size in (1, 7, 60):
            blocks = [codes[place : place + size] for place in range(0, len(codes), size)]
            states = borders([*map(stretch_table, blocks), END_TABLE], NOTHING, ASSISTANT)
            found.add("".join(cheapest_edits(*block)[1] for block in zip(blocks, states, states[1:])) + ENDINGS[states[-2]])
        assert len(found) == 1


def test_empty_table(spark):
    assert repair_report(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
