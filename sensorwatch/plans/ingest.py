"""Loading both topics into one history that can be loaded again safely.

The store is one Parquet table with two parts, ``history`` and ``quarantine``. Each load
writes both in one job, and only messages that the store doesn't hold yet. So a load
that is repeated, overlaps an earlier one or failed halfway ends with the same rows.
One load at a time may write to a store.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorwatch.config import HUMIDITY, TEMPERATURE, Sensor
from sensorwatch.functions.payload import checked_payload
from sensorwatch.plans.monitor import DECODED_HUMIDITY_SQL, DECODED_TEMPERATURE_SQL, MESSAGE_TABLES
from sensorwatch.plans.quality import MESSAGE_KEY, QUARANTINE_BAD_MESSAGES_SQL
from sensorwatch.session import new_work_dir
from sensorwatch.sources.messages import path_kind, read_messages

KEY = ["metric", *MESSAGE_KEY]
HISTORY = "metric STRING, topic STRING, partition INT, offset BIGINT, warehouse_id STRING, value INT, ts TIMESTAMP"
STORED = f"{HISTORY}, reason STRING, raw STRING, part STRING"


def checked_messages(messages: DataFrame, sensor: Sensor) -> DataFrame:
    """Messages decoded and validated in one parse, replayed copies removed, with the
    ``part`` of the store that each belongs to."""
    checked = messages.select(F.inline(F.array(checked_payload(sensor))), *MESSAGE_KEY, F.col("timestamp").alias("ts"), F.col("value").alias("body"))
    bad = F.col("reason").isNotNull()
    typed = checked.select(
        F.lit(sensor.column).alias("metric"),
        *MESSAGE_KEY,
        *[F.when(~bad, F.col(name)).alias(column) for name, column in (("key", "warehouse_id"), ("value", "value"), ("ts", "ts"))],
        "reason",
        F.when(bad, F.col("body").cast("string")).alias("raw"),
        F.when(bad, "quarantine").otherwise("history").alias("part"),
    )
    return typed.dropDuplicates(KEY)


def load_messages(temperature_messages: DataFrame, humidity_messages: DataFrame, store: str) -> None:
    """Add the messages that ``store`` doesn't hold yet.

    Only stored messages within the range of the new offsets are compared: Parquet skips
    the files of earlier loads by their offsets.
    """
    spark = temperature_messages.sparkSession
    new = checked_messages(temperature_messages, TEMPERATURE).unionByName(checked_messages(humidity_messages, HUMIDITY))
    if path_kind(spark, store):
        offsets = temperature_messages.select("offset").unionByName(humidity_messages.select("offset"))
        first, last = offsets.agg(F.min("offset"), F.max("offset")).first()
        held = _stored(spark, store).where(F.col("offset").between(first, last)).select(*KEY)
        new = new.join(held, KEY, "left_anti")
    new.write.mode("append").partitionBy("part").parquet(store)


def _stored(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(STORED).parquet(store)


def reading_history(spark: SparkSession, store: str) -> DataFrame:
    """The store's readings: ``metric, topic, partition, offset, warehouse_id, value, ts``."""
    return _stored(spark, store).where("part = 'history'").drop("reason", "raw", "part")


def quarantined_messages(spark: SparkSession, store: str) -> DataFrame:
    """The store's malformed messages: ``topic, partition, offset, reason, raw``."""
    return _stored(spark, store).where("part = 'quarantine'").select(*MESSAGE_KEY, "reason", "raw")


def load_topics(spark: SparkSession, data_dir: str, store: str) -> None:
    """Add the messages of both replay tables to a store."""
    load_messages(*[read_messages(spark, data_dir, MESSAGE_TABLES[sensor.column]) for sensor in (TEMPERATURE, HUMIDITY)], store)


def ingest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both topics loaded into a new store, and its history read back."""
    store = os.path.join(new_work_dir(spark, "ingest"), "messages")
    load_topics(spark, data_dir, store)
    return reading_history(spark, store)


# Reference SQL (DuckDB).

INGEST_READINGS_SQL = f"""
SELECT DISTINCT * FROM (
  SELECT 'temperature' AS metric, topic, "partition", "offset", warehouse_id, temperature AS value, ts FROM ({DECODED_TEMPERATURE_SQL})
  UNION ALL
  SELECT 'humidity', topic, "partition", "offset", warehouse_id, humidity, ts FROM ({DECODED_HUMIDITY_SQL}))
ANTI JOIN ({QUARANTINE_BAD_MESSAGES_SQL}) USING (topic, "partition", "offset")"""
