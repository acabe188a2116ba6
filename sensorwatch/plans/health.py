"""Sensor health over time: sensors that went quiet."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorwatch.config import CRITICAL, HUMIDITY, TEMPERATURE
from sensorwatch.operators.lateness import DEFAULT_MAX_BLOCK_ROWS, prefix_max
from sensorwatch.operators.streaks import mark_streaks
from sensorwatch.plans.monitor import (
    DECODED_HUMIDITY_SQL,
    DECODED_TEMPERATURE_SQL,
    MESSAGE_TABLES,
    PAIR_STATUS_CTES_SQL,
    combined_alerts,
    readings,
)
from sensorwatch.session import stored, tasks_for
from sensorwatch.sources.messages import read_messages

DEFAULT_MIN_GAP = timedelta(hours=24)
DEFAULT_BLOCK = timedelta(hours=1)


def sensor_silences(
    spark: SparkSession,
    data_dir: str,
    min_gap: timedelta = DEFAULT_MIN_GAP,
    block: timedelta = DEFAULT_BLOCK,
    max_block_rows: int = DEFAULT_MAX_BLOCK_ROWS,
) -> DataFrame:
    """Stretches longer than ``min_gap`` in which a warehouse's sensor sent
    nothing: ``metric, warehouse_id, silent_from, silent_until,
    gap_seconds``, one row per reading time that ended such a stretch.

    Readings count by their own time (arrival order does not matter), every
    row counts, unreadable measurements included, since a message that
    arrives shows the sensor is alive. Readings of one sensor at the same
    time can end a stretch only once, so they are collapsed to one row first,
    however many copies arrive, in tasks whose number grows with the messages. The
    previous reading's time comes from a blocked running maximum over time
    blocks of ``block``, with blocks over ``max_block_rows`` rows sliced
    further, so neither a busy warehouse nor a burst is ever one task.
    """
    parts = []
    for sensor in (TEMPERATURE, HUMIDITY):
        parts.append(
            readings(spark, data_dir, sensor)
            .where(F.col("warehouse_id").isNotNull() & F.col("ts").isNotNull())
            .select(F.lit(sensor.column).alias("metric"), "warehouse_id", "ts")
        )
    tasks = tasks_for(spark, sum(read_messages(spark, data_dir, name).count() for name in MESSAGE_TABLES.values()))
    times = parts[0].unionByName(parts[1]).repartition(tasks, "metric", "warehouse_id", "ts").distinct()
    times = stored(times, "reading-times")
    block_micros = block // timedelta(microseconds=1)
    time_block = F.expr(f"unix_micros(ts) div {block_micros}")
    with_prev = prefix_max(
        times, ["metric", "warehouse_id"], "ts", time_block, "ts", "silent_from", max_block_rows, tasks
    )
    gap_micros = F.unix_micros("ts") - F.unix_micros("silent_from")
    return with_prev.where(gap_micros > F.lit(min_gap // timedelta(microseconds=1))).select(
        "metric",
        "warehouse_id",
        "silent_from",
        F.col("ts").alias("silent_until"),
        (gap_micros / F.lit(1_000_000.0)).alias("gap_seconds"),
    )


# Reference SQL (DuckDB), for the default 24-hour gap.

SENSOR_SILENCES_SQL = f"""
WITH r AS (
  SELECT 'temperature' AS metric, warehouse_id, ts FROM ({DECODED_TEMPERATURE_SQL})
  UNION ALL
  SELECT 'humidity', warehouse_id, ts FROM ({DECODED_HUMIDITY_SQL})
), g AS (
  SELECT metric, warehouse_id, ts,
         lag(ts) OVER (PARTITION BY metric, warehouse_id ORDER BY ts) AS silent_from
  FROM r WHERE warehouse_id IS NOT NULL
)
SELECT metric, warehouse_id, silent_from, ts AS silent_until,
       (epoch_us(ts) - epoch_us(silent_from)) / 1e6 AS gap_seconds
FROM g WHERE epoch_us(ts) - epoch_us(silent_from) > 86400000000"""


DEFAULT_STREAK_GAP = timedelta(hours=1)


def alert_streaks(
    spark: SparkSession,
    data_dir: str,
    max_gap: timedelta = DEFAULT_STREAK_GAP,
    block: timedelta = DEFAULT_BLOCK,
    max_block_rows: int = DEFAULT_MAX_BLOCK_ROWS,
) -> DataFrame:
    """Runs of alerts per warehouse: consecutive alerts (by the temperature
    reading's time) at most ``max_gap`` apart form one streak, so staff see
    how long an unsafe state lasted. ``warehouse_id, streak_start,
    streak_end, alerts, critical``.

    Gaps and islands without a window over a whole warehouse
    (:func:`sensorwatch.operators.streaks.mark_streaks`): alert times are cut
    into blocks of ``block``, and blocks over ``max_block_rows`` alert times
    are sliced further.
    """
    alerts = combined_alerts(spark, data_dir, keep=("temperature_ts",))
    # One row per warehouse and alert time: several alerts of one time belong
    # to the same streak, and this collapses them before the streak pass.
    times = alerts.groupBy("warehouse_id", F.col("temperature_ts").alias("ts")).agg(
        F.count(F.lit(1)).alias("_alerts"),
        F.count(F.when(F.col("status") == CRITICAL.status, 1)).alias("_critical"),
    )
    time_block = F.expr(f"unix_micros(ts) div {block // timedelta(microseconds=1)}")
    marked = mark_streaks(times, ["warehouse_id"], "ts", time_block, max_gap, max_block_rows)
    return marked.groupBy("warehouse_id", "streak_start").agg(
        F.max("ts").alias("streak_end"),
        F.sum("_alerts").alias("alerts"),
        F.sum("_critical").alias("critical"),
    )


ALERT_STREAKS_SQL = PAIR_STATUS_CTES_SQL + """,
t AS (
  SELECT warehouse_id, temperature_ts AS ts, count(*) AS n,
         count(*) FILTER (WHERE status = 'Bahaya tinggi! Barang berisiko rusak') AS c
  FROM alerts GROUP BY ALL
), g AS (
  SELECT *, lag(ts) OVER (PARTITION BY warehouse_id ORDER BY ts) AS prev FROM t
), s AS (
  SELECT *, max(CASE WHEN prev IS NULL OR epoch_us(ts) - epoch_us(prev) > 3600000000 THEN ts END)
            OVER (PARTITION BY warehouse_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS streak_start
  FROM g
)
SELECT warehouse_id, streak_start, max(ts) AS streak_end, sum(n)::BIGINT AS alerts, sum(c)::BIGINT AS critical
FROM s GROUP BY ALL"""
