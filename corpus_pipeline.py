"""Preparing a corpus: filter, deduplicate, mix and encode a documents table.

Each stage takes the documents the one before it kept. All but the last return
documents again; their tables lie in the cluster's shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorwatch.llm import byte_bpe, line_dedup, mixing, quality, simhash
from sensorwatch.llm.tables import documents, saved


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that pass the quality policy."""
    return quality.keep_good(docs)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that repeat earlier ones; those with no text left go."""
    cleaned = line_dedup.without_repeated_lines(docs)
    left = cleaned.where("n_removed = 0 or length(trim(text)) > 0")
    return left.select(*[F.length("text").cast(kind).alias(c) if c == "n_chars" else c for c, kind in docs.dtypes])


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.one_of_each(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix of sources by weight, documents repeated as often as it takes them."""
    return mixing.mixed(docs)


def encoded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids."""
    ranks = byte_bpe.read_ranks(spark, byte_bpe.ranks_path())
    return byte_bpe.encode_documents(docs, ranks).select("doc_id", "source", "ids")


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", without_repeated_lines),
    ("near duplicates", without_near_duplicates),
    ("source mix", mixed_sources),
    ("token ids", encoded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table of ``sf_dir``."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
