"""Running maxima in order, and arrival-order lateness built on them.

:func:`prefix_max` gives each row the largest value among the rows before
it in its group, without holding a whole group in one task; lateness, sensor
silences and alert streaks are built on it.

A partition delivers messages in offset order. A message is late when its
timestamp is more than a delay below the largest timestamp its partition
had delivered before it. That needs the running maximum of timestamps over
offsets, and a single window over a whole partition would put the whole
partition into one task. So offsets are cut into fixed-size blocks: each
block's maximum comes from a grouped aggregate, the maximum before each
block from a window over the (much smaller) table of block maxima, and the
running maximum inside a block from a window over that block alone. No task
holds more than one block of one partition. Time blocks have no fixed size,
so a block with more rows than a limit is cut further into slices of equal
width along the order before any window runs.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARTITION_KEY = ("topic", "partition")
DEFAULT_BLOCK = 1 << 16
# Largest number of rows one window task may hold when blocks are cut by
# time; a denser block is sliced further.
DEFAULT_MAX_BLOCK_ROWS = 1 << 20


def distinct_messages(messages: DataFrame, columns: tuple[str, ...] = ("timestamp",)) -> DataFrame:
    """One row per ``(topic, partition, offset)``. Rows sharing the triple are
    copies; the aggregate collapses them on the map side first, so even a
    message copied very many times costs little shuffle."""
    return messages.groupBy(*PARTITION_KEY, "offset").agg(*[F.first(c).alias(c) for c in columns])


def _all_not_null(columns: list[str]) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def _position(df: DataFrame, order: str) -> Column:
    # The order as a number: microseconds for times, the value otherwise.
    if isinstance(df.schema[order].dataType, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(F.col(order).cast("timestamp"))
    return F.col(order).cast("double")


def slice_hot_blocks(blocked: DataFrame, block_keys: list[str], order: str, max_rows: int) -> DataFrame:
    """Add ``_slice``, which cuts every block of more than ``max_rows`` rows
    into ``ceil(rows / max_rows)`` slices of equal width along ``order``
    (0 for all other rows); ``(_block, _slice)`` still never decreases as
    ``order`` grows.

    Only the over-full blocks are looked up. Each holds more than
    ``max_rows`` rows, so there are at most ``rows / max_rows`` of them: a
    table small enough to broadcast by construction, and the rows are never
    shuffled for the lookup. Rows with equal ``order`` always share a slice,
    so copies of one row cannot be split apart; callers collapse copies
    first where they could pile up.
    """
    position = _position(blocked, order)
    hot = (
        blocked.groupBy(*block_keys)
        .agg(F.count(F.lit(1)).alias("_rows"), F.min(position).alias("_lo"), F.max(position).alias("_hi"))
        .where(F.col("_rows") > F.lit(max_rows))
        .select(
            *block_keys,
            "_lo",
            ((F.col("_hi") - F.col("_lo") + F.lit(1)) / F.ceil(F.col("_rows") / F.lit(max_rows))).alias("_width"),
        )
    )
    looked_up = blocked.join(F.broadcast(hot), block_keys, "left")
    slice_no = F.floor((position - F.col("_lo")) / F.col("_width"))
    return looked_up.withColumn("_slice", F.coalesce(slice_no, F.lit(0)).cast("long")).drop("_lo", "_width")


def prefix_max(
    df: DataFrame,
    keys: list[str],
    order: str,
    block: Column,
    value: str,
    column: str,
    max_block_rows: int | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Add ``column``: the largest ``value`` among the rows before each row,
    within its ``keys`` group, in ``order`` (null for the first row).

    ``block`` cuts each group into consecutive pieces along ``order`` (it
    must not decrease as ``order`` grows): a grouped aggregate gives each
    block's maximum, a window over the block maxima the maximum before each
    block, and a window inside each block the rest. A task holds one block of
    one group, never a whole group. Rows with equal ``order`` count as before
    each other in some order. With ``max_block_rows``, blocks holding more
    rows than that are sliced first (:func:`slice_hot_blocks`), so a burst
    inside one block does not land in one task either; blocks whose size is
    bounded by construction (a fixed span of dense offsets) need no slicing.
    Blocks are dealt out to ``tasks`` tasks (default: as many as Spark finds fit).
    """
    # Rows with a null key or block have no place in any order. Filtering them
    # here, rather than letting the join infer it for one side, keeps both
    # uses of ``blocked`` one plan, so Spark shuffles it once for both.
    blocked = df.withColumn("_block", block)
    blocked = blocked.where(_all_not_null([*keys, "_block"]))
    if max_block_rows is None:
        block_keys = [*keys, "_block"]
        block_order = ["_block"]
    else:
        blocked = slice_hot_blocks(blocked, [*keys, "_block"], order, max_block_rows)
        block_keys = [*keys, "_block", "_slice"]
        block_order = ["_block", "_slice"]
    if tasks:
        blocked = blocked.repartition(tasks, *block_keys)
    block_max = blocked.groupBy(*block_keys).agg(F.max(value).alias("_block_max"))
    if tasks:
        block_max = block_max.repartition(tasks, *keys)
    before = Window.partitionBy(*keys).orderBy(*block_order).rowsBetween(Window.unboundedPreceding, -1)
    prefix = block_max.select(*block_keys, F.max("_block_max").over(before).alias("_before_block"))
    # One row per block of each group, a small fraction of the rows; adaptive
    # execution broadcasts it when its measured shuffle output is small.
    with_prefix = blocked.join(prefix, block_keys, "inner")
    inside = Window.partitionBy(*block_keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return with_prefix.withColumn(
        column, F.greatest(F.col("_before_block"), F.max(value).over(inside))
    ).drop(*block_order, "_before_block")


def earlier_max_timestamp(
    messages: DataFrame, block: int = DEFAULT_BLOCK, column: str = "earlier_max"
) -> DataFrame:
    """Add ``column``: the largest ``timestamp`` of the messages at smaller
    offsets in the same partition (null for the first). Input rows are
    distinct per ``(topic, partition, offset)``."""
    return prefix_max(
        messages, list(PARTITION_KEY), "offset", F.expr(f"`offset` div {block}"), "timestamp", column
    )


def late_messages(
    messages: DataFrame, delay: timedelta = timedelta(seconds=15), block: int = DEFAULT_BLOCK
) -> DataFrame:
    """Distinct messages whose timestamp is more than ``delay`` below the
    largest earlier timestamp of their partition: ``topic, partition, offset,
    timestamp, lag_seconds``."""
    distinct = distinct_messages(messages.select(*PARTITION_KEY, "offset", "timestamp"))
    marked = earlier_max_timestamp(distinct, block)
    lag_micros = F.unix_micros("earlier_max") - F.unix_micros("timestamp")
    delay_micros = delay // timedelta(microseconds=1)
    return marked.where(lag_micros > F.lit(delay_micros)).select(
        *PARTITION_KEY, "offset", "timestamp", (lag_micros / F.lit(1_000_000.0)).alias("lag_seconds")
    )
