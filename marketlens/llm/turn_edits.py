"""Cheapest edits that give a conversation a regular order of roles.

A regular conversation may begin with a system turn and then alternates user and
assistant turns, ending with the assistant; an empty one is regular too.  Edits
are (K)eep, (R)erole to user or assistant, (D)elete and (I)nsert an empty turn.

What has been said so far matters only through one of four states: nothing yet, or
a last turn by the system, the user or the assistant.  So the costs of some turns
form a table from four states to four, and tables of long stretches are combined
like those of single turns.  ``borders`` finds the path by divide and conquer
(Hirschberg's method): costs from the start and costs to the end meet in the
middle, the best crossing there is fixed, and both halves are solved alike.  Only
four costs are kept at a time, never a row of them per turn.

Of equally cheap edits, those whose letters come first in ASCII order are chosen.
Ranks that travel with the costs decide this: up to any turn, no two different
edit lists are each other's beginning, so their order never changes later.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

NOTHING, SYSTEM, USER, ASSISTANT = STATES = range(4)
FOLLOWING = (USER, USER, ASSISTANT, USER)
"""The state after an inserted or reroled turn."""
FITS = {("s", NOTHING): SYSTEM, ("u", NOTHING): USER, ("u", SYSTEM): USER, ("u", ASSISTANT): USER, ("a", USER): ASSISTANT}

CHANGE_COST = 3
"""Of a rerole, an insertion and of keeping a turn that breaks off."""
DELETE_COST = 4
NEVER = 1 << 60

WHOLE, BROKEN_OFF, UNUSABLE = range(3)
"""Conditions of a turn; an unusable one must be deleted."""
INITIALS = "sua?"

Table = tuple[tuple[tuple[int, int], ...], ...]
"""Per state before and after: the cost, and the rank among edits from the same state before."""


def turn_code(initial: int, condition: int) -> int:
    """One number for what matters of a turn: its place in ``INITIALS`` and its condition."""
    return 3 * initial + condition


def _turn_edits(code: int) -> list[list[tuple[int, str] | None]]:
    """The cheapest edits of one turn, with insertions before it, per pair of states."""
    initial, condition = INITIALS[code // 3], code % 3
    best: list[list[tuple[int, str] | None]] = [[None] * 4 for _ in STATES]
    for begin in STATES:
        state = begin
        for inserted in range(3):
            options = [("D", DELETE_COST, state)]
            if condition != UNUSABLE:
                more = CHANGE_COST if condition == BROKEN_OFF else 0
                options.append(("R", CHANGE_COST + more, FOLLOWING[state]))
                if (initial, state) in FITS:
                    options.append(("K", more, FITS[initial, state]))
            for letter, cost, after in options:
                option = (cost + CHANGE_COST * inserted, "I" * inserted + letter)
                best[begin][after] = min(best[begin][after] or option, option)
            state = FOLLOWING[state]
    return best


EDITS = [_turn_edits(code) for code in range(12)]
_LETTERS = sorted({edit[1] for table in EDITS for row in table for edit in row if edit})
TURN_TABLES: list[Table] = [
    tuple(tuple((edit[0], _LETTERS.index(edit[1])) if edit else (NEVER, 0) for edit in row) for row in table) for table in EDITS]
ENDINGS = ("", "II", "I", "")
"""Insertions that complete a conversation, per state."""
END_TABLE: Table = tuple(
    tuple((CHANGE_COST * len(ENDINGS[state]) if after == ASSISTANT else NEVER, 0) for after in STATES) for state in STATES)


def _forward(reached, table: Table) -> tuple[tuple[int, int], ...]:
    """Costs and ranks after a table, from those before it, less the least cost."""
    best = [min((cost + table[state][after][0], rank, table[state][after][1]) for state, (cost, rank) in enumerate(reached))
            for after in STATES]
    order = sorted(STATES, key=lambda after: best[after][1:])
    least = min(cost for cost, _, _ in best)
    return least, tuple((cost - least if cost < NEVER else NEVER, order.index(after)) for after, (cost, _, _) in enumerate(best))


def _backward(left: tuple[int, ...], table: Table) -> tuple[int, ...]:
    """Costs to the end from before a table, given those after it, less the least one."""
    costs = [min(cost + after for (cost, _), after in zip(row, left)) for row in table]
    return tuple(cost - min(costs) if cost < NEVER else NEVER for cost in costs)


@lru_cache(maxsize=1 << 16)
def _forward_turn(reached, code: int):
    return _forward(reached, TURN_TABLES[code])


@lru_cache(maxsize=1 << 16)
def _backward_turn(left, code: int):
    return _backward(left, TURN_TABLES[code])


def _start(state: int):
    return tuple((0 if other == state else NEVER, other) for other in STATES)


def stretch_table(codes: bytes) -> Table:
    """The table of several turns in a row."""
    rows = []
    for begin in STATES:
        total, reached = 0, _start(begin)
        for code in codes:
            least, reached = _forward_turn(reached, code)
            total += least
        rows.append(tuple((cost + total if cost < NEVER else NEVER, rank) for cost, rank in reached))
    return tuple(rows)


def borders(steps: Sequence[int | Table], begin: int, end: int) -> list[int]:
    """States before, between and after the steps, which are turn codes or tables, on the
    cheapest path from ``begin`` to ``end``."""
    states = [begin, *[-1] * (len(steps) - 1), end]
    open_parts = [(0, len(steps))]
    while open_parts:
        first, last = open_parts.pop()
        if last - first < 2:
            continue
        middle = (first + last) // 2
        reached = _start(states[first])
        for step in steps[first:middle]:
            reached = (_forward_turn if isinstance(step, int) else _forward)(reached, step)[1]
        left = tuple(0 if state == states[last] else NEVER for state in STATES)
        for step in reversed(steps[middle:last]):
            left = (_backward_turn if isinstance(step, int) else _backward)(left, step)
        states[middle] = min(STATES, key=lambda state: (reached[state][0] + left[state], reached[state][1]))
        open_parts += [(first, middle), (middle, last)]
    return states


@lru_cache(maxsize=1 << 16)
def _short_edits(codes: bytes, begin: int, end: int) -> tuple[int, str]:
    states = borders(codes, begin, end) if codes else [begin]
    edits = [EDITS[code][before][after] for code, before, after in zip(codes, states, states[1:])]
    return sum(cost for cost, _ in edits), "".join(letters for _, letters in edits)


def cheapest_edits(codes: bytes, begin: int, end: int) -> tuple[int, str]:
    """The cost and letters of the cheapest edits of some turns between two states."""
    return _short_edits(codes, begin, end) if len(codes) <= 32 else _short_edits.__wrapped__(codes, begin, end)
