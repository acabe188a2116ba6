"""Helpers the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorwatch.session import new_work_dir
from sensorwatch.sources.messages import read_table

# Words are runs of anything but ASCII white space. Bytes.split() cuts at the same six characters.
WORD = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def saved(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written once to the cluster's shared work folder and read
    back: later steps neither repeat the work nor depend on the executors that did it."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_key(text: str | Column = "text") -> Column:
    """A hash that tells apart rows of different texts, null included."""
    column = F.col(text) if isinstance(text, str) else text
    return F.xxhash64(column, F.octet_length(column))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it."""
    while name.lower() in map(str.lower, df.columns):
        name = f"_{name}"
    return name
