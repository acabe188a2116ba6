"""Notifying site staff without repeating every alert."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorwatch.operators.cooldown import chosen_events
from sensorwatch.plans.monitor import combined_alerts
from sensorwatch.session import stored

COOLDOWN = timedelta(hours=1)


def alert_notifications(spark: SparkSession, data_dir: str, cooldown: timedelta = COOLDOWN) -> DataFrame:
    """One row per notification: ``warehouse_id, status, notified_ts, alerts``.

    After a notification, further alerts of the same warehouse and status are held back
    until ``cooldown`` has passed; those held back don't prolong it. ``alerts`` counts
    the alerts it stands for. An alert is dated by its temperature reading.
    """
    alerts = combined_alerts(spark, data_dir, keep=("temperature_ts",))
    times = alerts.groupBy("warehouse_id", "status", F.unix_micros("temperature_ts").alias("at")).agg(F.count(F.lit(1)).alias("n"))
    sent = chosen_events(stored(times, "alert-times"), ["warehouse_id", "status"], cooldown)
    return sent.select("warehouse_id", "status", F.timestamp_micros("at").alias("notified_ts"), F.col("n").alias("alerts"))
