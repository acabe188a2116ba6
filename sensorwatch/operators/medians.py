"""Exact medians from counts per value."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def counted_median(counts: DataFrame, keys: list[str], value: str, n: str, column: str) -> DataFrame:
    """``keys, column``: the median of each group's values, the mean of the two
    middle ones where their number is even.

    ``counts`` has one row per group and value, with its number of occurrences
    ``n``. Only these rows are shuffled and sorted, so a group with very many
    readings costs no more than its distinct values.
    """
    group = Window.partitionBy(*keys)
    ranked = counts.select(*keys, value, F.sum(n).over(group.orderBy(value)).alias("_upto"), F.col(n).alias("_n"), F.sum(n).over(group).alias("_all"))

    def at(rank: str):
        return F.max(F.when(F.expr(f"_upto - _n < {rank} AND {rank} <= _upto"), F.col(value)))

    middle = at("(_all + 1) div 2").cast("double") + at("_all div 2 + 1")
    return ranked.groupBy(*keys).agg((middle / 2).alias(column))
