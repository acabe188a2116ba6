"""Byte-level BPE encoding and decoding of whole texts.

A text is split into pre-tokens by a pattern, and each pre-token is encoded on
its own. Long texts are split in overlapping chunks, in parallel. A chunk may
start in the middle of a pre-token, so its first boundaries can be wrong; from
the first boundary in the overlap that it has in common with the chunk before
it, both split the text in the same way, and there they are stitched. The
pieces between stitches are encoded in parallel too.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorwatch.llm.tables import documents, free_name, saved, text_key
from sensorwatch.sources.messages import computed_once

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK = 1 << 15
OVERLAP = 1 << 9

_IDS = T.ArrayType(T.IntegerType())
_SPLIT = regex.compile(PATTERN)


def read_ranks(spark: SparkSession, path: str) -> bytes:
    """A rank file, one token per line, read through Spark."""
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


def boundaries(text: str) -> list[int]:
    """Where pre-tokens start after a letter or digit.

    How white space is split depends on what follows it, so a text is never cut
    right behind it. The chunk's last pre-token may go on in the next chunk;
    its start is right all the same.
    """
    starts = (match.start() for match in _SPLIT.finditer(text))
    return [start for start in starts if start and text[start - 1].isalnum()]


def chunks(docs: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """``row, part, start, piece``: each text in chunks that share ``overlap`` characters."""
    length = F.length("text")
    parts = F.explode(F.sequence(F.lit(0), F.greatest(F.ceil((length - overlap) / chunk) - 1, F.lit(0)).cast("int")))
    cut = docs.select("row", "text", parts.alias("part")).withColumn("start", F.col("part") * chunk)
    piece = F.substring(F.col("text"), F.col("start") + 1, F.lit(chunk + overlap))
    return cut.select("row", "part", "start", piece.alias("piece"))


def stitches(pieces: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """``row, part, begin, end``: the stretch of text that each chunk is to encode.

    Neighbouring chunks are stitched at the first boundary they share. A chunk
    that shares none with the one before it, as inside a pre-token longer than
    the overlap, gets a null ``begin``.
    """

    @F.arrow_udf(T.ArrayType(_IDS))
    def edges(texts: pa.Array, starts: pa.Array) -> pa.Array:
        rows = []
        for text, start in zip(texts.to_pylist(), starts.to_pylist()):
            found = boundaries(text)
            rows.append([[start + x for x in found if x <= overlap], [start + x for x in found if x >= chunk]])
        return pa.array(rows, pa.list_(pa.list_(pa.int32())))

    found = saved(pieces.select("row", "part", edges("piece", "start").alias("edges")), "chunk-edges")
    order = Window.partitionBy("row").orderBy("part")
    shared = F.array_min(F.array_intersect(F.element_at("edges", 1), F.lag(F.element_at("edges", 2)).over(order)))
    begun = found.select("row", "part", F.when(F.col("part") == 0, F.lit(0)).otherwise(shared).alias("begin"))
    return begun.withColumn("end", F.lead("begin").over(order))


def _each(rows: pa.ListArray) -> Iterator[list[int]]:
    """The rows of an array of ids, a list at a time; empty for null."""
    values, offsets = rows.values.to_numpy(), rows.offsets.to_numpy()
    return (values[a:b].tolist() for a, b in zip(offsets, offsets[1:]))


def encode(ranks: bytes, text: Column) -> Column:
    """The token ids of a text column; a null text has none."""

    @F.arrow_udf(_IDS)
    def encoded(texts: pa.Array) -> pa.Array:
        encoder = encoding(ranks)
        rows = [encoder.encode_to_numpy(text.as_py() or "").astype(np.int32) for text in texts]
        ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
        return pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *rows]))

    return encoded(text)


def decode(ranks: bytes, ids: Column) -> Column:
    """The bytes that ids stand for, one after the other; none for null."""

    @F.arrow_udf(T.BinaryType())
    def decoded(rows: pa.Array) -> pa.Array:
        return pa.array(map(encoding(ranks).decode_bytes, _each(rows)), pa.binary())

    return decoded(ids)


def long_texts(docs: DataFrame, ranks: bytes, chunk: int, overlap: int) -> DataFrame:
    """``row, ids`` for texts that are encoded in chunks."""
    pieces = saved(chunks(docs, chunk, overlap).repartition("row", "part"), "text-chunks")
    found = saved(stitches(pieces, chunk, overlap), "stitches")
    unstitched = found.where("begin is null").select("row").distinct()
    stitched = pieces.join(found, ["row", "part"]).join(unstitched, "row", "left_anti")
    rest = F.substring(F.col("piece"), F.col("begin") - F.col("start") + 1, F.coalesce("end", F.lit(1 << 30)) - F.col("begin"))
    encoded = stitched.select("row", "part", encode(ranks, rest).alias("ids"))
    whole = docs.join(unstitched, "row", "left_semi").select("row", F.lit(0).alias("part"), encode(ranks, F.col("text")).alias("ids"))
    ordered = F.array_sort(F.collect_list(F.struct("part", "ids")))
    return encoded.unionByName(whole).groupBy("row").agg(F.flatten(F.transform(ordered, lambda part: part["ids"])).alias("ids"))


def encode_documents(docs: DataFrame, ranks: bytes, into: str = "ids", chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """Documents with the array of token ids of their whole text.

    Texts longer than a chunk go by way of :func:`long_texts`; in them, a
    pre-token longer than the overlap makes the text be encoded in one piece.
    Null and empty texts have no ids; repeated rows get equal ids. An input
    column named ``into`` is replaced.
    """
    is_long = F.coalesce(F.length("text") > chunk + overlap, F.lit(False))
    docs = docs.drop(into)
    short = computed_once(docs.where(~is_long).withColumn(into, encode(ranks, F.col("text"))))
    row = free_name(docs, "row")
    keyed = docs.where(is_long).withColumn(row, text_key())
    texts = keyed.select(F.col(row).alias("row"), "text").dropDuplicates(["row"])
    ids = long_texts(texts, ranks, chunk, overlap).select(F.col("row").alias(row), F.col("ids").alias(into))
    return short.unionByName(keyed.join(ids, row).drop(row))


@F.arrow_udf(T.StringType())
def _ids_digest(rows: pa.Array) -> pa.Array:
    return pa.array(map(_digest, _each(rows)), pa.string())


def _digest(ids: list[int]) -> str:
    return hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()


def digests(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """Per document the number of its ids, their digest, and that of the decoded bytes."""
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _ids_digest("ids").alias("ids_sha256"),
        F.sha2(decode(ranks, F.col("ids")), 256).alias("decoded_sha256"),
    )


def ranks_path(folder: str | None = None) -> str:
    return "file://" + os.path.join(os.path.abspath(folder or os.environ["TOKENIZER_DIR"]), "byte_bpe_multi_50k.tiktoken")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded and decoded again, as digests."""
    ranks = read_ranks(spark, ranks_path(tokenizer_dir))
    return digests(encode_documents(documents(spark, data_dir).select("doc_id", "text"), ranks), ranks)
