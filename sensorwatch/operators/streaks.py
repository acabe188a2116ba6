"""Gaps and islands: runs of rows whose times lie close together.

Rows of a group, in time order, form one streak while each row follows the
previous one by at most a gap; a longer pause opens a new streak. Each row's
streak is named by its opening time: the latest opening at or before it.

A window over a whole group would put a busy group into one task, so the
time line is cut into blocks (and over-full blocks into slices, see
:func:`sensorwatch.operators.lateness.slice_hot_blocks`). One window inside
each block finds every row's predecessor and the latest opening so far
within the block. Only a block's first row needs the blocks before it, and
a small table with one row per block supplies that: the last time of the
earlier blocks (does the first row open a streak?) and their latest
opening. The rows are shuffled once, by block.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorwatch.operators.lateness import slice_hot_blocks


def _gap_exceeds(later: Column, earlier: Column, gap: timedelta) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) > F.lit(gap // timedelta(microseconds=1))


def mark_streaks(
    df: DataFrame,
    keys: list[str],
    ts: str,
    block: Column,
    max_gap: timedelta,
    max_block_rows: int | None = None,
    column: str = "streak_start",
) -> DataFrame:
    """Add ``column``: the time at which each row's streak opened, within its
    ``keys`` group. A row opens a streak when it is the group's first or
    comes more than ``max_gap`` after the latest earlier time. Rows with a
    null key or time are left out.

    ``block`` cuts each group along ``ts`` (it must not decrease as ``ts``
    grows); with ``max_block_rows``, blocks holding more rows are sliced
    first. Rows at equal times share their streak.
    """
    blocked = df.withColumn("_block", block)
    cond = F.col(ts).isNotNull() & F.col("_block").isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    blocked = blocked.where(cond)
    if max_block_rows is None:
        block_order = ["_block"]
    else:
        blocked = slice_hot_blocks(blocked, [*keys, "_block"], ts, max_block_rows)
        block_order = ["_block", "_slice"]
    block_keys = [*keys, *block_order]

    inside = Window.partitionBy(*block_keys).orderBy(ts)
    prev_in = F.max(ts).over(inside.rowsBetween(Window.unboundedPreceding, -1))
    rows = blocked.withColumn("_prev_in", prev_in)
    # Openings after the block's first row, and the latest of them up to and
    # including each row's time (a range frame, so equal times see each other).
    rows = rows.withColumn(
        "_open_in",
        F.when(F.col("_prev_in").isNotNull() & _gap_exceeds(F.col(ts), F.col("_prev_in"), max_gap), F.col(ts)),
    )
    upto = inside.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("_open_upto", F.max("_open_in").over(upto))

    per_block = rows.groupBy(*block_keys).agg(
        F.min(ts).alias("_first"), F.max(ts).alias("_last"), F.max("_open_in").alias("_last_open_in")
    )
    earlier = Window.partitionBy(*keys).orderBy(*block_order).rowsBetween(Window.unboundedPreceding, -1)
    prev_last = F.max("_last").over(earlier)
    with_prev = per_block.withColumn("_prev_last", prev_last)
    first_opens = F.col("_prev_last").isNull() | _gap_exceeds(F.col("_first"), F.col("_prev_last"), max_gap)
    with_open = with_prev.withColumn("_first_open", F.when(first_opens, F.col("_first")))
    block_open = F.greatest(F.col("_last_open_in"), F.col("_first_open"))
    info = with_open.withColumn("_open_before", F.max(block_open).over(earlier)).select(
        *block_keys, "_first_open", "_open_before"
    )
    # One row per block: small next to the rows, and the rows are already
    # partitioned by block for the join.
    joined = rows.join(info, block_keys, "inner")
    start = F.greatest(F.col("_open_upto"), F.col("_first_open"), F.col("_open_before"))
    return joined.withColumn(column, start).drop(
        *block_order, "_prev_in", "_open_in", "_open_upto", "_first_open", "_open_before"
    )
