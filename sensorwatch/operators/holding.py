"""The first of all stretches of time that hold at a moment.

Comparing each moment with each stretch of its group would take time with their product.
Instead time is cut into cells of about a second, and these are joined in pairs, pairs
of pairs and so on. A stretch is made of a few such cells, large ones in its middle, and a
moment lies in one cell of each size. So both meet by equal keys, and the stretches of
a cell are reduced to the first one before they are shuffled. Only the
seconds in which a stretch begins or ends are compared moment by moment.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorwatch.operators.pairing import micros

CELL_BITS = 20


def _cell(level: int, number: Column) -> Column:
    return F.struct(F.lit(level).alias("level"), number.alias("cell"))


def _covering(begin: Column, end: Column, levels: int) -> Column:
    """The fewest cells that make up the smallest cells from ``begin`` to before ``end``."""
    found = []
    for level in range(levels):
        first, last = F.shiftright(begin + F.lit((1 << level) - 1), level), F.shiftright(end, level) - 1
        found.append(F.when((first <= last) & (first.bitwiseAND(1) == 1), _cell(level, first)))
        found.append(F.when((first <= last) & (last.bitwiseAND(1) == 0), _cell(level, last)))
    return F.array_compact(F.array(*found))


def first_holding(moments: DataFrame, stretches: DataFrame, key: str, rank: str, longest: timedelta) -> DataFrame:
    """``key, at, rank``: for each moment the smallest ``rank`` of the stretches that hold then.

    ``moments`` have ``key`` and ``at``, stretches ``key``, ``from_micros``, ``until_micros``
    (excluded) and ``rank``; times are microseconds. No stretch may be longer than
    ``longest``. Moments at which none holds, and rows without a key, are left out.
    """
    levels = (micros(longest) >> CELL_BITS).bit_length()
    moments = moments.select(key, "at").where(F.col(key).isNotNull()).distinct()
    own = F.shiftright("at", CELL_BITS)
    begin, end = F.shiftright(F.col("from_micros") + ((1 << CELL_BITS) - 1), CELL_BITS), F.shiftright("until_micros", CELL_BITS)

    cells = stretches.select(key, rank, F.inline(_covering(begin, end, levels)))
    best = cells.groupBy(key, "level", "cell").agg(F.min(rank).alias(rank))
    probes = moments.select(key, "at", F.inline(F.array(*[_cell(level, F.shiftright(own, level)) for level in range(levels)])))
    inside = probes.join(best, [key, "level", "cell"]).select(key, "at", rank)

    edges = F.explode(F.array_distinct(F.array(F.shiftright("from_micros", CELL_BITS), end))).alias("cell")
    ends = stretches.select(key, rank, "from_micros", "until_micros", edges)
    at_edges = moments.withColumn("cell", own).join(ends, [key, "cell"]).where("from_micros <= at AND at < until_micros")
    return inside.unionByName(at_edges.select(key, "at", rank)).groupBy(key, "at").agg(F.min(rank).alias(rank))
