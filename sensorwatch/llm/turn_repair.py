"""Repairing the structure of conversations at the lowest cost.

A sound conversation is empty, or an optional system turn and then user and assistant
turns in alternation, ending with the assistant. Turns may be kept, given the other
role, deleted or inserted; blank and repeated ones must be deleted.

What a turn means for the repair is one of nine symbols. The cheapest way to finish
from each state of the conversation makes a vector of costs, and less its smallest
entry only a few such vectors ever occur. For each of them and each block of four
symbols, a table holds the vector before the block and the cost added. So the costs of
a whole conversation take one lookup per block, from the last to the first. Then each
block is expanded again, from its end backward, to trace the edits through it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorwatch.llm.tables import WORD, saved
from sensorwatch.llm.turns import each_row, in_batches, joined_digests

# Edits by their initial, which is also their order where several repairs cost the same.
DELETE, INSERT, KEEP, REROLE = "DIKR"
COST = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
TRUNCATED_COST = 1  # for each turn that breaks off and stays

# States: nothing yet, after a system turn, after a user turn, after an assistant turn.
STATES = range(4)
ADDED = (2, 2, 3, 2)  # the state after an inserted or reroled turn
KEPT = {"s": (1, None, None, None), "u": (2, 2, None, 2), "a": (None, None, 3, None)}
# A symbol is twice the place of the role's initial here, plus one if truncated; the last one must go.
INITIALS = "sua?"
MUST_GO = 2 * len(INITIALS)
SYMBOLS = MUST_GO + 1
BLOCK = 4

Costs = tuple[int, ...]


def _with_inserts(costs: list[float]) -> list[float]:
    for _ in STATES:
        costs = [min(costs[state], COST[INSERT] + costs[ADDED[state]]) for state in STATES]
    return costs


def _choices(state: int, symbol: int, after: Costs) -> dict[str, tuple[float, int]]:
    """Per edit of a turn, the cost from there to the end, and the state it leads to."""
    choices = {DELETE: (COST[DELETE] + after[state], state)}
    if symbol != MUST_GO:
        left = TRUNCATED_COST * (symbol % 2)
        kept = KEPT.get(INITIALS[symbol // 2], (None,) * 4)[state]
        if kept is not None:
            choices[KEEP] = (COST[KEEP] + left + after[kept], kept)
        choices[REROLE] = (COST[REROLE] + left + after[ADDED[state]], ADDED[state])
    return choices


def _before(symbol: int, after: Costs) -> Costs:
    """The costs to the end from before a turn, given those from after it."""
    return tuple(_with_inserts([min(cost for cost, _ in _choices(state, symbol, after).values()) for state in STATES]))


class _Tables:
    """``vectors``: all cost vectors that occur, less their smallest entry, the first
    for the end of a conversation. ``before[length][vector, block]`` and ``added``:
    the vector before a block of that many symbols, and the cost it adds."""

    def __init__(self) -> None:
        self.vectors = [tuple(_with_inserts([0, float("inf"), float("inf"), 0]))]
        number = {self.vectors[0]: 0}
        before, added = [], []
        for vector in self.vectors:  # grows while new vectors turn up
            steps = [_before(symbol, vector) for symbol in range(SYMBOLS)]
            for step in steps:
                level = tuple(cost - min(step) for cost in step)
                if level not in number:
                    number[level] = len(self.vectors)
                    self.vectors.append(level)
            before.append([number[tuple(cost - min(step) for cost in step)] for step in steps])
            added.append([min(step) for step in steps])
        one, cost = np.array(before), np.array(added, np.int64)
        self.before, self.added = [None, one], [None, cost]
        for _ in range(BLOCK - 1):  # one more symbol in front of the block
            rest, paid = self.before[-1], self.added[-1]
            self.before.append(np.concatenate([one[rest, symbol] for symbol in range(SYMBOLS)], axis=1))
            self.added.append(np.concatenate([paid + cost[rest, symbol] for symbol in range(SYMBOLS)], axis=1))


@cache
def _tables() -> _Tables:
    return _Tables()


@cache
def _traced(state: int, block: bytes, vector: int) -> tuple[str, int]:
    """The cheapest edits through a block, the first in order among equals, and the state
    after it, given the number of the cost vector at its end."""
    costs = [_tables().vectors[vector]]
    for symbol in reversed(block):
        costs.append(_before(symbol, costs[-1]))
    costs.reverse()
    edits = ""
    for at, symbol in enumerate(block):
        while True:
            choices = _choices(state, symbol, costs[at + 1]) | {INSERT: (COST[INSERT] + costs[at][ADDED[state]], ADDED[state])}
            edit = min(edit for edit, (cost, _) in choices.items() if cost == costs[at][state])
            edits, state = edits + edit, choices[edit][1]
            if edit != INSERT:
                break
    return edits, state


def cheapest_edits(symbols: bytes) -> tuple[int, str]:
    """The lowest cost of a repair, and its edits in order; among equals the first in ASCII order."""
    tables = _tables()
    blocks = [symbols[start : start + BLOCK] for start in range(0, len(symbols), BLOCK)]
    vector, cost, ends = 0, 0, []
    for block in reversed(blocks):
        ends.append(vector)
        code = 0
        for symbol in block:
            code = code * SYMBOLS + symbol
        cost += int(tables.added[len(block)][vector, code])
        vector = int(tables.before[len(block)][vector, code])
    cost += int(tables.vectors[vector][0])
    state, edits = 0, []
    for block in blocks:
        found, state = _traced(state, block, ends.pop())
        edits.append(found)
    while state not in (0, 3):
        edits.append(INSERT)
        state = ADDED[state]
    return cost, "".join(edits)


REPORT = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_EDITS = pa.schema(
    [("conv_id", pa.int64()), ("place", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())]
    + [(name, pa.int64()) for name in REPORT]
    + [("audit", pa.string())]
)
_LEGAL = {"su", "ua", "au"}


def _report(turns: Iterator[tuple]) -> tuple[bytes, list[int]]:
    """A conversation's symbols, and its gaps, faults and illegal neighbours."""
    symbols, faults, illegal = bytearray(), [0, 0, 0, 0], 0
    first = last = previous = None
    distinct = 0
    for _, _, turn, initial, fault, *_ in turns:
        if turn is not None and turn != last:
            first, last, distinct = turn if first is None else first, turn, distinct + 1
        illegal += previous is not None and previous + initial not in _LEGAL
        previous = initial
        faults[fault] += 1
        place = INITIALS.find(initial) if initial else -1
        symbols.append(MUST_GO if fault in (1, 2) else 2 * (place if place >= 0 else len(INITIALS) - 1) + (fault == 3))
    gaps = last - first + 1 - distinct if distinct else 0
    return bytes(symbols), [gaps, *faults[1:], illegal]


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The edits that repair each conversation, and a report on it.

    ``conv_id, place, edit, role, text``: in order of ``place``, every turn with its
    edit's initial and its new role, inserted turns (with an empty text) among them.
    Those not deleted are the repaired conversation. Before them, at ``place`` 0, stands
    a row without an edit, with the conversation's ``gaps`` (turn numbers missing between
    the smallest and the largest), its turns by fault (``blank``, ``duplicate``,
    ``truncated``), ``illegal`` neighbours, the ``cost`` and all edits as ``audit``.

    Turns come in order of ``turn`` (null first), then role and text. A turn's fault is
    the first of: a text null or without a word, a role and text seen earlier in the
    conversation, an end other than a full stop, exclamation or question mark. A role
    counts by its initial; null or another one is never kept. An empty table gives no
    rows; other columns are left out. A task holds one byte for each turn of a conversation.
    """
    rows = turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
    same = Window.partitionBy("conv_id", "role", F.md5("text")).orderBy("turn")
    rows = rows.withColumn("copy", F.row_number().over(same))
    rows = rows.withColumn("place", F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text", "copy")))
    fault = (
        F.when(~F.coalesce(F.col("text").rlike(WORD), F.lit(False)), 1)
        .when(F.col("copy") > 1, 2)
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), 3)
        .otherwise(0)
    )
    initial = F.coalesce(F.substring("role", 1, 1), F.lit(""))
    # Each conversation is read twice: all its symbols first, then its texts.
    first = F.struct(F.lit(0).alias("pass"), F.lit(None).cast("string").alias("text"))
    passes = F.inline(F.array(first, F.struct(F.lit(1).alias("pass"), "text")))
    read = rows.select("conv_id", "place", "turn", initial.alias("initial"), fault.alias("fault"), "role", passes)
    ordered = read.sortWithinPartitions("conv_id", "pass", "place").select("conv_id", "pass", "turn", "initial", "fault", "role", "text")

    def edited(rows: Iterator[tuple]) -> Iterator[tuple]:
        nothing = (None,) * (len(REPORT) + 1)
        for (conv_id, again), conversation in groupby(rows, itemgetter(0, 1)):
            if not again:
                symbols, report = _report(conversation)
                cost, audit = cheapest_edits(symbols)
                yield conv_id, 0, None, None, None, *report, cost, audit
                continue
            state, place = 0, 0
            for edit in audit:
                place += 1
                role, text = (None, "") if edit == INSERT else next(conversation)[5:]
                if edit in (INSERT, REROLE):
                    role, state = ("assistant" if state == 2 else "user"), ADDED[state]
                elif edit == KEEP:
                    state = KEPT[role[0]][state]
                yield conv_id, place, edit, role, text, *nothing

    columns = ", ".join(["conv_id long, place long, edit string, role string, text string", *(f"{name} long" for name in REPORT), "audit string"])
    return ordered.mapInArrow(lambda batches: in_batches(edited(each_row(batches)), _EDITS), columns)


def repair_digests(turns: DataFrame) -> DataFrame:
    """Each conversation's report, and the digest of its repaired turns."""
    edits = saved(repair_conversations(turns), "turn-edits")
    stays = F.when(F.col("edit") != DELETE, F.concat(F.coalesce("role", F.lit("")), F.lit(":"), "text"))
    repaired = joined_digests(edits.select("conv_id", "place", stays.alias("repaired")), ("repaired",), "\n")
    return edits.where("edit is null").select("conv_id", *REPORT, "audit").join(repaired.select("conv_id", "repaired_sha256"), "conv_id")
