"""Reading conversations turn by turn.

A conversation's turns follow each other in one task, sorted by Spark, which
spills what doesn't fit. Tasks read them as a stream, so a long conversation
takes time but not memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sensorwatch.sources.messages import read_table

BATCH_ROWS = 10_000
BATCH_CHARS = 1 << 24


def conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "conversations")


def turn_order(df: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` with each conversation in one partition,
    sorted by turn (null first), then role and text."""
    turns = df.select("conv_id", "turn", "role", "text")
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")


def each_row(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def in_batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows in batches of bounded size, long texts included."""
    waiting, chars = [], 0

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*waiting), schema.types)], schema=schema)

    for row in rows:
        waiting.append(row)
        chars += sum(len(value) for value in row if isinstance(value, str))
        if len(waiting) >= BATCH_ROWS or chars >= BATCH_CHARS:
            yield batch()
            waiting, chars = [], 0
    if waiting:
        yield batch()


def joined_digests(pieces: DataFrame, texts: tuple[str, ...], separator: str = "") -> DataFrame:
    """Per ``conv_id``, for each of the columns ``texts``, how many values it has
    (``n_<name>``), and ``<name>_chars`` and ``<name>_sha256`` of them joined in order
    of ``place``. Nulls are left out."""
    names = ["conv_id", *(column for name in texts for column in (f"n_{name}", f"{name}_chars", f"{name}_sha256"))]
    schema = pa.schema(list(zip(names, [pa.int64(), *[pa.int64(), pa.int64(), pa.string()] * len(texts)])))

    def digested(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, conversation in groupby(rows, itemgetter(0)):
            found = [[0, 0, hashlib.sha256()] for _ in texts]
            for row in conversation:
                for sums, value in zip(found, row[2:]):
                    if value is not None:
                        piece = separator + value if sums[0] else value
                        sums[0] += 1
                        sums[1] += len(piece)
                        sums[2].update(piece.encode())
            yield conv_id, *(part for n, chars, sha in found for part in (n, chars, sha.hexdigest()))

    ordered = pieces.select("conv_id", "place", *texts).repartition("conv_id").sortWithinPartitions("conv_id", "place")
    columns = ", ".join(f"{name} {'string' if name.endswith('sha256') else 'long'}" for name in names)
    return ordered.mapInArrow(lambda batches: in_batches(digested(each_row(batches)), schema), columns)
