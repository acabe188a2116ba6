"""Token ids in a compact binary form.

Ids are packed by Simple-8b: each 64-bit word starts with a 4-bit selector,
which says how many ids of which width fill the other 60 bits. A value too wide
for that is escaped: a word of selector 15, then the value as a word of its own.

A stored table has one row per block. A block holds whole documents in
ascending order of id; their ids and lengths give each document's place in the
block, and ``part`` and ``first`` the block's place in the table. All words of
a block with one selector are unpacked in one step.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorwatch.llm.tables import documents, text_key
from sensorwatch.llm.word_bpe import encoder, tokenizer_json
from sensorwatch.operators.joins import join_dimension
from sensorwatch.session import new_work_dir

# Selector: how many ids a word holds; each gets 60 // count bits.
COUNTS = (60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
ESCAPE = 15
BLOCK_IDS = 1 << 16
END = 1
_BLOCK = "part int, first long, doc_ids array<long>, lengths array<long>, words binary"


def pack(ids: np.ndarray) -> np.ndarray:
    """The words of a one-dimensional array of ids from 0 to 2**64 - 1."""
    ids = np.ascontiguousarray(ids, np.uint64)
    n = len(ids)
    best = np.full(n, ESCAPE)  # the densest selector for the ids from each place on
    for selector in range(len(COUNTS) - 1, -1, -1):
        count = COUNTS[selector]
        if count <= n:
            too_wide = np.zeros(n + 1, np.int32)
            np.cumsum(ids >= np.uint64(1 << 60 // count), out=too_wide[1:])
            best[: n - count + 1][too_wide[count:] == too_wide[:-count]] = selector
    steps = np.array([*COUNTS, 1, 1])[best].tolist()
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at += steps[at]
    starts = np.array(starts, np.int64)
    chosen = best[starts]
    places = np.cumsum(1 + (chosen == ESCAPE)) - 1 - (chosen == ESCAPE)
    words = np.zeros(int((1 + (chosen == ESCAPE)).sum()), np.uint64)
    words[places] = chosen.astype(np.uint64) << np.uint64(60)
    for selector in np.unique(chosen).tolist():
        rows = chosen == selector
        if selector == ESCAPE:
            words[places[rows] + 1] = ids[starts[rows]]
            continue
        count = COUNTS[selector]
        shifts = (np.arange(count) * (60 // count)).astype(np.uint64)
        words[places[rows]] |= np.bitwise_or.reduce(ids[starts[rows][:, None] + np.arange(count)] << shifts, axis=1)
    return words


def unpack(words: np.ndarray) -> np.ndarray:
    """The ids that :func:`pack` put into the words."""
    words = np.asarray(words, np.uint64)
    selectors = (words >> np.uint64(60)).astype(np.int64)
    raw = np.zeros(len(words), bool)
    escaped = np.flatnonzero(selectors == ESCAPE)
    last = -2
    for at in escaped.tolist():  # an escaped value may itself look like an escape
        if at != last + 1 or not raw[last + 1 : last + 2].any():
            raw[at + 1] = True
            last = at
    counts = np.array([*COUNTS, 0, 0])[selectors]
    counts[raw] = 1
    ends = np.cumsum(counts)
    ids = np.empty(int(ends[-1]) if len(ends) else 0, np.uint64)
    ids[(ends - 1)[raw]] = words[raw]
    for selector in np.unique(selectors[~raw]).tolist():
        if selector == ESCAPE:
            continue
        rows, count = (selectors == selector) & ~raw, COUNTS[selector]
        width = 60 // count
        values = words[rows][:, None] >> (np.arange(count) * width).astype(np.uint64) & np.uint64((1 << width) - 1)
        ids[(ends - counts)[rows][:, None] + np.arange(count)] = values
    return ids


def write_packed(docs: DataFrame, tokenizer: str, path: str, end: int = END) -> None:
    """Write the ids of every document, each followed by ``end``, in ascending
    order of ``doc_id``, null ids first and rows of one id in a fixed order.

    A null or empty text has the end id alone. Other columns are left out.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, first = TaskContext.get().partitionId(), 0
        for batch in batches:
            if not batch.num_rows:
                continue
            for row, ids, lengths in encoder(tokenizer).encode(batch.column(1)):
                ends = np.cumsum(lengths + 1)
                everything = np.full(ends[-1], end, np.uint64)
                inside = np.ones(ends[-1], bool)
                inside[ends - 1] = False
                everything[inside] = ids
                starts = ends - lengths - 1
                cuts = [*np.flatnonzero(np.diff(starts // BLOCK_IDS, prepend=-1)).tolist(), len(starts)]
                rows = [
                    (
                        part,
                        first + int(starts[a]),
                        batch.column(0)[row + a : row + b].to_pylist(),
                        (lengths[a:b] + 1).tolist(),
                        pack(everything[starts[a] : ends[b - 1]]).tobytes(),
                    )
                    for a, b in zip(cuts, cuts[1:])
                ]
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names=names)
                first += int(ends[-1])

    kinds = (pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary())
    names = [field.split()[0] for field in _BLOCK.split(", ")]
    order = (F.col("doc_id"), text_key())
    ordered = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.mapInArrow(blocks, _BLOCK).write.parquet(path)


def read_packed(spark: SparkSession, path: str, value: Callable[[np.ndarray], object], kind: str) -> DataFrame:
    """``doc_id, start, n_tokens, value``: each document of a packed table, the
    ids before it, how many it has, and ``value`` of its ids, of SQL type ``kind``."""
    blocks = spark.read.schema(_BLOCK).parquet(path)
    sizes = blocks.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("size"))
    earlier = Window.partitionBy(F.lit(0)).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    placed = join_dimension(blocks, before, "part", "inner")

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ends = np.cumsum(row["lengths"])
                values = map(value, np.split(unpack(np.frombuffer(row["words"], np.uint64)), ends[:-1]))
                starts = row["start"] + ends - row["lengths"]
                columns = [pa.array(row["doc_ids"], pa.int64()), pa.array(starts), pa.array(row["lengths"], pa.int64()), pa.array(values)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "n_tokens", "value"])

    start = (F.col("before") + F.col("first")).alias("start")
    return placed.select(start, "doc_ids", "lengths", "words").mapInArrow(each, f"doc_id long, start long, n_tokens long, value {kind}")


def ids_crc32(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4").tobytes())


def document_id_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's place and checksum in a packed table of the corpus, read back from its files."""
    path = new_work_dir(spark, "packed-ids")
    write_packed(documents(spark, data_dir), tokenizer_json(spark, tokenizer_dir), path)
    return read_packed(spark, path, ids_crc32, "long").withColumnRenamed("value", "ids_crc32")
