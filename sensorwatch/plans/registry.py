"""Readings checked against the register of warehouses.

Ids are compared exactly: an id that differs from a registered one in case,
spaces or Unicode is a different id. Readings are first reduced to one row
per id (a partial aggregate on the map side), so the joins with the
register only ever see as many rows as there are distinct ids.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorwatch.config import DEFAULT, HUMIDITY, TEMPERATURE, MonitorConfig
from sensorwatch.operators.joins import join_dimension
from sensorwatch.plans.monitor import (
    DECODED_HUMIDITY_SQL,
    DECODED_TEMPERATURE_SQL,
    PAIR_STATUS_CTES_SQL,
    combined_alerts,
    readings,
)
from sensorwatch.sources.messages import WAREHOUSES, read_table


def _ids_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic and non-null warehouse id: reading count, first and last time."""
    parts = []
    for sensor in (TEMPERATURE, HUMIDITY):
        parts.append(
            readings(spark, data_dir, sensor)
            .where(F.col("warehouse_id").isNotNull())
            .select(F.lit(sensor.topic).alias("topic"), "warehouse_id", "ts")
        )
    both = parts[0].unionByName(parts[1])
    return both.groupBy("topic", "warehouse_id").agg(
        F.count(F.lit(1)).alias("messages"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )


def plain_id(warehouse_id: Column) -> Column:
    """An id without white space and invisible format characters, with every dash
    as ``-`` and A to Z in lower case. Misspelt ids are told by it."""
    visible = F.regexp_replace(warehouse_id, r"[\p{IsWhite_Space}\p{Cf}]", "")
    return F.translate(F.regexp_replace(visible, r"\p{Pd}", "-"), ascii_uppercase, ascii_lowercase)


def repair_warehouse_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids in the messages that aren't registered, with the registered id that each
    stands for and its readings: ``warehouse_id, registered_id, readings``.

    ``registered_id`` is null if no registered id is alike, or more than one: a
    reading is better left out than assigned to the wrong warehouse.
    """
    registered = read_table(spark, data_dir, WAREHOUSES).select("warehouse_id").where("warehouse_id IS NOT NULL").distinct()
    seen = _ids_by_topic(spark, data_dir).groupBy("warehouse_id").agg(F.sum("messages").alias("readings"))
    unknown = seen.join(registered, "warehouse_id", "left_anti").withColumn("plain", plain_id(F.col("warehouse_id")))
    alike = registered.groupBy(plain_id(F.col("warehouse_id")).alias("plain")).agg(F.count(F.lit(1)).alias("n"), F.min("warehouse_id").alias("registered_id"))
    found = unknown.join(alike.where("n = 1"), "plain", "left")
    return found.select("warehouse_id", "registered_id", "readings")


def silent_warehouses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered warehouses that sent no reading on one or both topics, with
    the reading count of each topic."""
    per_id = _ids_by_topic(spark, data_dir).groupBy("warehouse_id").agg(
        F.sum(F.when(F.col("topic") == TEMPERATURE.topic, F.col("messages")).otherwise(0)).alias("_t"),
        F.sum(F.when(F.col("topic") == HUMIDITY.topic, F.col("messages")).otherwise(0)).alias("_h"),
    )
    register = read_table(spark, data_dir, WAREHOUSES).select("warehouse_id", "name")
    joined = register.join(per_id, "warehouse_id", "left")
    out = joined.select(
        "warehouse_id",
        "name",
        F.coalesce(F.col("_t"), F.lit(0)).cast("long").alias("temperature_readings"),
        F.coalesce(F.col("_h"), F.lit(0)).cast("long").alias("humidity_readings"),
    )
    return out.where((F.col("temperature_readings") == 0) | (F.col("humidity_readings") == 0))


def unknown_warehouse_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse ids in the messages that match no registered warehouse, per
    topic, with message counts and the time range they cover."""
    register = read_table(spark, data_dir, WAREHOUSES).select("warehouse_id")
    return _ids_by_topic(spark, data_dir).join(register, "warehouse_id", "left_anti").select(
        "topic", "warehouse_id", "messages", "first_ts", "last_ts"
    )


def enriched_alerts(spark: SparkSession, data_dir: str, config: MonitorConfig = DEFAULT) -> DataFrame:
    """Combined-monitor alerts with the registered name and city of their
    warehouse (null when unregistered), for routing to site staff. No alert is
    lost for lack of a match."""
    alerts = combined_alerts(spark, data_dir, config).drop("message")
    register = read_table(spark, data_dir, WAREHOUSES).select("warehouse_id", "name", "city")
    return join_dimension(alerts, register, "warehouse_id", "left").select(
        "warehouse_id", "temperature", "humidity", "status", "header", "name", "city"
    )


# Reference SQL (DuckDB); see sensorwatch.plans.monitor.

_IDS_SQL = f"""
WITH r AS (
  SELECT 'sensor-suhu-gudang' AS topic, warehouse_id, ts FROM ({DECODED_TEMPERATURE_SQL})
  UNION ALL
  SELECT 'sensor-kelembaban-gudang', warehouse_id, ts FROM ({DECODED_HUMIDITY_SQL})
)"""

SILENT_WAREHOUSES_SQL = _IDS_SQL + """
SELECT w.warehouse_id, w.name,
       (SELECT count(*) FROM r WHERE r.warehouse_id = w.warehouse_id AND topic = 'sensor-suhu-gudang')::BIGINT AS temperature_readings,
       (SELECT count(*) FROM r WHERE r.warehouse_id = w.warehouse_id AND topic = 'sensor-kelembaban-gudang')::BIGINT AS humidity_readings
FROM warehouses w
WHERE temperature_readings = 0 OR humidity_readings = 0"""

UNKNOWN_WAREHOUSE_READINGS_SQL = _IDS_SQL + """
SELECT topic, warehouse_id, count(*)::BIGINT AS messages, min(ts) AS first_ts, max(ts) AS last_ts
FROM r WHERE warehouse_id IS NOT NULL AND warehouse_id NOT IN (SELECT warehouse_id FROM warehouses)
GROUP BY ALL"""

ENRICHED_ALERTS_SQL = PAIR_STATUS_CTES_SQL + """
SELECT a.warehouse_id, temperature, humidity, status, header, w.name, w.city
FROM alerts a LEFT JOIN warehouses w ON a.warehouse_id = w.warehouse_id"""
