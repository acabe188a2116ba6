"""Classification and alerts, as DataFrame transforms.

These are plain projections and filters, so they run in the same stage as
whatever produced their input, batch or stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorwatch.config import DEFAULT, MonitorConfig, Sensor
from sensorwatch.functions import alerts as fx

STATUS_COLUMNS = ("warehouse_id", "temperature", "humidity", "status")
ALERT_COLUMNS = STATUS_COLUMNS + ("header", "message")


def classify(pairs: DataFrame, config: MonitorConfig = DEFAULT) -> DataFrame:
    """Add ``status``: the first rule that holds for the pair's
    temperature and humidity, else the safe status. Null is never high."""
    t, h = config.temperature, config.humidity
    return pairs.withColumn(
        "status",
        fx.status(F.col(t.column), F.col(h.column), config.rules, config.safe_status, t.limit, h.limit),
    )


def only_alerts(statuses: DataFrame, config: MonitorConfig = DEFAULT) -> DataFrame:
    """Drop the pairs with the safe status."""
    return statuses.where(F.col("status") != F.lit(config.safe_status))


def with_header(statuses: DataFrame, config: MonitorConfig = DEFAULT) -> DataFrame:
    """Add the status's alert ``header`` and drop statuses that have none."""
    out = statuses.withColumn("header", fx.header(F.col("status"), config.rules))
    return out.where(F.col("header").isNotNull())


def render(alerts: DataFrame, config: MonitorConfig = DEFAULT) -> DataFrame:
    """Add ``message``, the four-line alert text."""
    t, h = config.temperature, config.humidity
    return alerts.withColumn(
        "message",
        fx.alert_message(
            F.col("header"), F.col("warehouse_id"), F.col(t.column), F.col(h.column), F.col("status"), t, h
        ),
    )


def to_alerts(pairs: DataFrame, config: MonitorConfig = DEFAULT, keep: tuple[str, ...] = ()) -> DataFrame:
    """Pairs in, rendered alerts out: classify, drop safe pairs, add the
    header and message. ``keep`` carries extra pair columns to the end."""
    out = render(with_header(only_alerts(classify(pairs, config), config), config), config)
    return out.select(*ALERT_COLUMNS, *keep)


def high_readings(readings: DataFrame, sensor: Sensor, limit: int | None = None) -> DataFrame:
    """Readings strictly above the sensor's limit (or ``limit``); a missing
    value is never high. A plain filter, so on stored tables it reaches the
    scan when the value is a stored column."""
    return readings.where(fx.above(F.col(sensor.column), sensor.limit if limit is None else limit))


def sensor_alerts(readings: DataFrame, sensor: Sensor) -> DataFrame:
    """Single-sensor alerts: one row per reading strictly above the
    sensor's limit, with ``alert_type, warehouse_id, detail``. Needs no
    partner reading and keeps no state."""
    value = F.col(sensor.column)
    return high_readings(readings, sensor).select(
        F.lit(sensor.alert_type).alias("alert_type"),
        F.col("warehouse_id"),
        fx.sensor_detail(sensor, value).alias("detail"),
    )


def report_lines(alerts: DataFrame) -> DataFrame:
    """One ``value`` per alert: its message and a line feed. Written as text,
    each four-line block is followed by one empty line."""
    return alerts.select(F.concat(F.col("message"), F.lit("\n")).alias("value"))
