"""Jobs that write tables of their own, each a function of (spark, data_dir, out_dir)."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

from sensorwatch.config import HUMIDITY, TEMPERATURE
from sensorwatch.plans import monitor, offsets, publish, quality
from sensorwatch.sources.messages import decode_readings, read_messages


def store_readings(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Keep both topics as typed history, ``temperature`` and ``humidity``
    partitioned by day, and their malformed messages as ``quarantine``."""
    quality.quarantine_bad_messages(spark, data_dir).write.parquet(os.path.join(out_dir, "quarantine"))
    for sensor in (TEMPERATURE, HUMIDITY):
        good, _ = quality.split_malformed(read_messages(spark, data_dir, monitor.MESSAGE_TABLES[sensor.column]), sensor)
        monitor.write_readings(decode_readings(good, sensor), os.path.join(out_dir, sensor.column))


def store_published_readings(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Publish every reading as a message into a folder, partitioned by topic."""
    publish.write_messages(publish.published_readings(spark, data_dir), out_dir)


def restart_monitor(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the alerts that a restart owes, then the commits that cover them."""
    offsets.resume_and_commit(spark, data_dir, out_dir)
