"""Joins against small dimension tables, with a checked broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Broadcast a dimension only when its measured size is below this.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def measured_bytes(df: DataFrame) -> int:
    """An upper-bound estimate of a DataFrame's in-memory size: its row count
    times a fixed cost per column, plus the bytes of its strings and binaries.
    Runs one aggregate job over ``df``."""
    lengths = [
        F.coalesce(F.sum(F.octet_length(F.col(f.name))), F.lit(0))
        for f in df.schema.fields
        if isinstance(f.dataType, (T.StringType, T.BinaryType))
    ]
    total = F.lit(0).cast("long")
    for length in lengths:
        total = total + length
    row = df.agg(F.count(F.lit(1)).alias("rows"), total.alias("text")).first()
    return int(row["rows"]) * (16 + 8 * len(df.columns)) + int(row["text"])


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | list[str],
    how: str = "left",
    max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Join a large fact table to a dimension table.

    The dimension is measured first (one small job) and broadcast only if it
    fits ``max_broadcast_bytes``; then the facts are never shuffled, so a hot
    key cannot pile up in one task. A larger dimension takes a shuffled join,
    where adaptive execution splits skewed partitions of the fact side.
    """
    if measured_bytes(dimension) <= max_broadcast_bytes:
        dimension = F.broadcast(dimension)
    return facts.join(dimension, on, how)
