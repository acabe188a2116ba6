"""Exact nearest-vector search that prunes a block at a time.

Vectors are cut into blocks by ranges of their id. A block keeps the largest
and smallest value of each dimension (a term of the inner product), which
together bound the score that any of its vectors can reach for a query. A
query visits blocks in descending order of that bound, scores them through
their stored vectors, and stops when the bound falls below its k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorwatch.llm.tables import saved
from sensorwatch.sources.messages import read_table

BLOCK_ROWS = 512
SPAN_BLOCKS = 16
BATCH_ROWS = 8192
_BLOCK = "part int, block int, ids binary, vectors binary, highest binary, lowest binary"
_HITS = "query_id long, vec_id long, score long"


def whole_vectors(rows: DataFrame, vector: str = "embedding", scale: int = 256) -> DataFrame:
    """``vec_id, v`` with v the components times ``scale``, rounded down.

    Rows with a null id, and vectors that are null or hold a null, NaN or
    infinite component, are left out. An id stands for one vector: a repeated
    id keeps the smallest of its vectors.
    """
    values = F.transform(vector, lambda x: x.cast("double"))
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    ints = F.transform(values, lambda x: F.floor(x * scale).cast("long"))
    return rows.where("vec_id is not null").where(finite).groupBy("vec_id").agg(F.min(ints).alias("v"))


def _matrix(raw: bytes, width: int) -> np.ndarray:
    return np.frombuffer(raw, np.int64).reshape(-1, width)


def blocks_of(vectors: DataFrame, width: int, rows: int) -> DataFrame:
    """Blocks of up to ``rows`` vectors with neighbouring ids; shorter vectors
    are filled up with zeros to ``width``."""
    padded = F.slice(F.concat("v", F.array_repeat(F.lit(0).cast("long"), width)), 1, width)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, number = TaskContext.get().partitionId(), 0
        for batch in batches:
            for start in range(0, len(batch), rows):
                piece = batch.iloc[start : start + rows]
                matrix = np.stack(piece["v"].to_numpy()).astype(np.int64)
                row = (part, number, piece["vec_id"].to_numpy(np.int64).tobytes(), matrix.tobytes())
                yield pd.DataFrame([row + (matrix.max(0).tobytes(), matrix.min(0).tobytes())], columns=columns)
                number += 1

    columns = [field.split()[0] for field in _BLOCK.split(", ")]
    ordered = vectors.select("vec_id", padded.alias("v")).repartitionByRange("vec_id").sortWithinPartitions("vec_id")
    return ordered.mapInPandas(cut, _BLOCK)


def best_in_blocks(queries: np.ndarray, query_ids: np.ndarray, blocks: list[dict], k: int) -> tuple[np.ndarray, ...]:
    """The k best (query position, id, score) of each query among the blocks,
    ties to the smaller id, without the query's own vector.

    ``blocks`` hold arrays ``ids, vectors, highest, lowest``. Sums beyond 64
    bits are not supported.
    """
    largest = max(np.abs(queries).max(initial=0), *(np.abs(b["vectors"]).max(initial=0) for b in blocks))
    if float(largest) ** 2 * queries.shape[1] < 2**53:  # doubles hold every sum exactly, and multiply faster
        queries = queries.astype(np.float64)
        blocks = [{name: x if name == "ids" else x.astype(np.float64) for name, x in b.items()} for b in blocks]
    highest, lowest = (np.stack([b[name] for b in blocks]) for name in ("highest", "lowest"))
    bounds = np.maximum(queries, 0) @ highest.T + np.minimum(queries, 0) @ lowest.T
    order = np.argsort(-bounds, axis=1, kind="stable")
    kth = np.full(len(queries), np.iinfo(np.int64).min, dtype=bounds.dtype)
    best = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bounds.dtype)]
    for place in range(len(blocks)):
        chosen = order[:, place]
        alive = bounds[np.arange(len(queries)), chosen] >= kth
        if not alive.any():
            break
        found = [best]
        for number in np.unique(chosen[alive]):
            rows = np.flatnonzero(alive & (chosen == number))
            scores = queries[rows] @ blocks[number]["vectors"].T
            ids = blocks[number]["ids"]
            at, column = np.nonzero((scores >= kth[rows, None]) & (ids[None, :] != query_ids[rows, None]))
            found.append([rows[at], ids[column], scores[at, column]])
        merged = [np.concatenate(parts) for parts in zip(*found)]
        ranked = np.lexsort((merged[1], -merged[2], merged[0]))
        merged = [part[ranked] for part in merged]
        starts = np.searchsorted(merged[0], merged[0])
        best = [part[np.arange(len(ranked)) - starts < k] for part in merged]
        who, first, count = np.unique(best[0], return_index=True, return_counts=True)
        full = count == k
        kth[who[full]] = best[2][first[full] + k - 1]
    return best[0], best[1], best[2].astype(np.int64)


def nearest(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each vector that ``is_query``
    picks, the ``k`` others with the largest inner product.

    ``vectors`` has the columns of :func:`whole_vectors`. Batches of queries
    meet spans of blocks, each pairing in a task of bounded size, and the best
    of each span are merged. An empty table gives an empty result.
    """
    vectors = saved(vectors, "vectors")
    width = vectors.agg(F.max(F.size("v"))).first()[0] or 1
    blocks = saved(blocks_of(vectors, width, BLOCK_ROWS), "vector-blocks")
    queries = saved(blocks_of(vectors.where(is_query), width, BATCH_ROWS), "query-blocks")

    span = F.struct("part", F.floor(F.col("block") / SPAN_BLOCKS).alias("number"))
    spans = blocks.withColumn("span", span)
    batch = F.struct("part", "block")
    all_spans = spans.groupBy().agg(F.collect_set("span").alias("spans"))
    all_batches = queries.groupBy().agg(F.collect_set(batch).alias("batches"))
    left = spans.join(F.broadcast(all_batches)).withColumn("batch", F.explode("batches")).drop("batches")
    right = queries.withColumn("batch", batch).join(F.broadcast(all_spans)).withColumn("span", F.explode("spans")).drop("spans")

    def search(found: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if found.empty or asked.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)
        own = [
            {
                "ids": np.frombuffer(row.ids, np.int64),
                "vectors": _matrix(row.vectors, width),
                "highest": np.frombuffer(row.highest, np.int64),
                "lowest": np.frombuffer(row.lowest, np.int64),
            }
            for row in found.itertuples()
        ]
        ids = np.frombuffer(asked["ids"].iloc[0], np.int64)
        at, vec_ids, scores = best_in_blocks(_matrix(asked["vectors"].iloc[0], width), ids, own, k)
        return pd.DataFrame({"query_id": ids[at], "vec_id": vec_ids, "score": scores})

    keys = ("span", "batch")
    hits = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(search, _HITS)
    ranks = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return hits.withColumn("rank", ranks).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector, among all others."""
    vectors = whole_vectors(read_table(spark, data_dir, "embeddings"))
    return nearest(vectors, F.col("vec_id") % 50 == 0)
