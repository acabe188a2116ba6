"""Choosing events so that each comes at least a cooldown after the last one chosen.

Which events are chosen depends on all choices before, so no window function can tell.
But from any event, the next choice is known: the first event at least a cooldown later.
Time is cut into blocks. Within each block these links are followed from every event that
could be the block's first choice, to the last choice they lead to. Only those few events
are then walked through block by block to find each block's true first choice, from which
the others follow, again in every block at once.
"""

from __future__ import annotations

from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorwatch.operators.pairing import floor_div, micros

BLOCK = timedelta(days=7)


def _links(at: np.ndarray, cooldown: int) -> np.ndarray:
    """For each time the place of the next choice, its own if there is none."""
    following = np.searchsorted(at, at + cooldown)
    return np.where(following < len(at), following, np.arange(len(at)))


def chosen_events(events: DataFrame, keys: list[str], cooldown: timedelta, block: timedelta = BLOCK) -> DataFrame:
    """``keys, at, n``: the chosen events, each with the events from it up to the next choice.

    ``events`` has one row per ``keys`` and time ``at`` (microseconds), with the number
    ``n`` of events at that time. The keys are strings and never null.
    """
    wait, width = micros(cooldown), micros(block)
    if not 0 < wait <= width:
        raise ValueError(f"the cooldown must be above 0 and at most {block}: {cooldown}")
    blocked = events.select(*keys, F.expr(floor_div("at", width)).alias("block"), "at", "n")
    typed = ", ".join(f"{key} string" for key in keys)

    def of_group(table: pa.Table, length: int, **columns: np.ndarray) -> pa.Table:
        return pa.table({**{key: pa.array([table[key][0].as_py()] * length, pa.string()) for key in keys}, **columns})

    def first_choices(table: pa.Table) -> pa.Table:
        """The events that may be a block's first choice, with the last choice that follows from each."""
        at, block = np.sort(table["at"].to_numpy()), table["block"][0].as_py()
        last = _links(at, wait)
        while not np.array_equal(last, last[last]):
            last = last[last]
        # The choice before lies in an earlier block, so the first event a cooldown into this one is free at the latest.
        possible = min(len(at), int(np.searchsorted(at, block * width + wait)) + 1)
        return of_group(table, possible, block=np.full(possible, block), at=at[:possible], last=at[last[:possible]])

    def true_choices(table: pa.Table) -> pa.Table:
        """Each block's first choice, and the last one before it (none: -1 in ``known``)."""
        order = np.lexsort((table["at"].to_numpy(), table["block"].to_numpy()))
        block, at, last = (table[c].to_numpy()[order] for c in ("block", "at", "last"))
        starts = np.flatnonzero(np.diff(block, prepend=block[0] - 1))
        first, before, latest = [], [], None
        for start, end in zip(starts, [*starts[1:], len(at)]):
            free = start if latest is None else start + int(np.searchsorted(at[start:end], latest + wait))
            before.append(latest)
            first.append(int(at[free]) if free < end else None)
            latest = latest if free == end else int(last[free])
        return of_group(table, len(starts), block=block[starts], first=pa.array(first, pa.int64()), before=pa.array(before, pa.int64()))

    def counted(table: pa.Table) -> pa.Table:
        """The choices of a block, and its share of the events held back after each."""
        order = np.argsort(table["at"].to_numpy())
        at, n = table["at"].to_numpy()[order], table["n"].to_numpy()[order]
        first, before = table["first"][0].as_py(), table["before"][0].as_py()
        links, choices = _links(at, wait), []
        place = len(at) if first is None else int(np.searchsorted(at, first))
        while place < len(at):
            choices.append(place)
            place = links[place] if links[place] > place else len(at)
        starts = choices if before is None else [0, *choices] if not choices or choices[0] else choices
        times = at[choices] if len(starts) == len(choices) else np.array([before, *at[choices]])
        return of_group(table, len(starts), at=times.astype(np.int64), n=np.add.reduceat(n, starts))

    candidates = blocked.groupBy(*keys, "block").applyInArrow(first_choices, f"{typed}, block long, at long, last long")
    entries = candidates.groupBy(*keys).applyInArrow(true_choices, f"{typed}, block long, first long, before long")
    found = blocked.join(entries, [*keys, "block"]).groupBy(*keys, "block").applyInArrow(counted, f"{typed}, at long, n long")
    return found.groupBy(*keys, "at").agg(F.sum("n").alias("n"))
