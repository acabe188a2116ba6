"""Current conditions per warehouse: latest temperature, latest humidity and
their status.

"Latest" is by reading time, not arrival: the reading with the largest
``ts`` wins, and among readings with the same ``ts`` the largest value, so
a reading that arrives late never replaces a newer one and the result does
not depend on arrival order. That makes it a plain ``max`` over
``(ts, value)`` structs, which Spark aggregates partially on the map side,
and which a streaming aggregation keeps as per-warehouse state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorwatch.config import DEFAULT, HUMIDITY, TEMPERATURE, MonitorConfig
from sensorwatch.functions.alerts import status
from sensorwatch.plans.monitor import DECODED_HUMIDITY_SQL, DECODED_TEMPERATURE_SQL, readings

CONDITION_COLUMNS = ("warehouse_id", "temperature", "temperature_ts", "humidity", "humidity_ts", "status")


def _latest(column: str) -> Column:
    """The ``(ts, value)`` struct of the newest non-null reading of ``column``."""
    c = F.col(column)
    return F.max(F.when(c.isNotNull(), F.struct(F.col("ts").alias("ts"), c.alias("v"))))


def both_sensors(temperatures: DataFrame, humidities: DataFrame) -> DataFrame:
    """Readings of both sensors in one table ``warehouse_id, temperature,
    humidity, ts``, the other sensor's value null."""
    t = temperatures.select("warehouse_id", "temperature", F.lit(None).cast("int").alias("humidity"), "ts")
    h = humidities.select("warehouse_id", F.lit(None).cast("int").alias("temperature"), "humidity", "ts")
    return t.unionByName(h).where(
        F.col("warehouse_id").isNotNull() & (F.col("temperature").isNotNull() | F.col("humidity").isNotNull())
    )


def latest_per_warehouse(readings_df: DataFrame) -> DataFrame:
    """Per warehouse: the newest temperature and humidity structs."""
    return readings_df.groupBy("warehouse_id").agg(
        _latest("temperature").alias("_t"), _latest("humidity").alias("_h")
    )


def conditions(latest: DataFrame, config: MonitorConfig = DEFAULT) -> DataFrame:
    """Flatten the latest structs and classify them."""
    t, h = F.col("_t.v"), F.col("_h.v")
    return latest.select(
        "warehouse_id",
        t.alias("temperature"),
        F.col("_t.ts").alias("temperature_ts"),
        h.alias("humidity"),
        F.col("_h.ts").alias("humidity_ts"),
        status(t, h, config.rules, config.safe_status, config.temperature.limit, config.humidity.limit).alias(
            "status"
        ),
    )


def latest_conditions(spark: SparkSession, data_dir: str, config: MonitorConfig = DEFAULT) -> DataFrame:
    """The current-conditions table over the whole history."""
    both = both_sensors(*(readings(spark, data_dir, sensor) for sensor in (config.temperature, config.humidity)))
    return conditions(latest_per_warehouse(both), config)


# Reference SQL (DuckDB).

LATEST_CONDITIONS_SQL = f"""
WITH t AS (
  SELECT warehouse_id, arg_max(temperature, (ts, temperature)) AS temperature, max(ts) AS temperature_ts
  FROM ({DECODED_TEMPERATURE_SQL}) WHERE warehouse_id IS NOT NULL AND temperature IS NOT NULL GROUP BY 1
), h AS (
  SELECT warehouse_id, arg_max(humidity, (ts, humidity)) AS humidity, max(ts) AS humidity_ts
  FROM ({DECODED_HUMIDITY_SQL}) WHERE warehouse_id IS NOT NULL AND humidity IS NOT NULL GROUP BY 1
)
SELECT coalesce(t.warehouse_id, h.warehouse_id) AS warehouse_id, temperature, temperature_ts, humidity, humidity_ts,
  CASE WHEN temperature > {TEMPERATURE.limit} AND humidity > {HUMIDITY.limit} THEN 'Bahaya tinggi! Barang berisiko rusak'
       WHEN temperature > {TEMPERATURE.limit} THEN 'Suhu tinggi, kelembaban normal'
       WHEN humidity > {HUMIDITY.limit} THEN 'Kelembaban tinggi, suhu aman'
       ELSE 'Aman' END AS status
FROM t FULL OUTER JOIN h ON t.warehouse_id = h.warehouse_id"""
