"""Batch jobs of the combined monitor over stored message tables.

Each job is a function of ``(spark, data_dir)`` that reads the replay
tables in ``data_dir`` and returns a lazy DataFrame; nothing is collected
to the driver. Jobs that write also take an output folder.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorwatch.config import DEFAULT, HUMIDITY, TEMPERATURE, MonitorConfig, Sensor
from sensorwatch.functions.alerts import utc_day
from sensorwatch.operators.alerts import classify, high_readings, report_lines, to_alerts
from sensorwatch.operators.pairing import pair_readings, unpaired_readings
from sensorwatch.sources.messages import (
    HUMIDITY_MESSAGES,
    TEMPERATURE_MESSAGES,
    decode_readings,
    read_messages,
)

MESSAGE_TABLES = {TEMPERATURE.column: TEMPERATURE_MESSAGES, HUMIDITY.column: HUMIDITY_MESSAGES}


def readings(
    spark: SparkSession, data_dir: str, sensor: Sensor, keep: tuple[str, ...] = (), time: str | None = "timestamp"
) -> DataFrame:
    """Typed readings of one sensor from its replay table."""
    return decode_readings(read_messages(spark, data_dir, MESSAGE_TABLES[sensor.column]), sensor, time, keep)


def decode_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every temperature message as a typed reading: ``warehouse_id,
    temperature, ts``. No row is dropped; unreadable fields are null."""
    return readings(spark, data_dir, TEMPERATURE)


def decode_humidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every humidity message as a typed reading: ``warehouse_id, humidity, ts``."""
    return readings(spark, data_dir, HUMIDITY)


def high_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature readings strictly above the limit (80), as decoded."""
    return high_readings(readings(spark, data_dir, TEMPERATURE), TEMPERATURE)


def high_humidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Humidity readings strictly above the limit (70), as decoded."""
    return high_readings(readings(spark, data_dir, HUMIDITY), HUMIDITY)


def write_readings(readings_df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Keep typed readings as history: Parquet, partitioned by UTC day so that
    time-bounded reads prune whole folders."""
    (
        readings_df.withColumn("day", utc_day(F.col("ts")))
        .write.mode(mode)
        .partitionBy("day")
        .parquet(path)
    )


def stamp_processing_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded temperature readings stamped with the processing time instead
    of the message time, as a monitor does when payloads carry no time."""
    return readings(spark, data_dir, TEMPERATURE, time=None)


def reading_pairs(spark: SparkSession, data_dir: str, tolerance: timedelta = DEFAULT.tolerance) -> DataFrame:
    """Every temperature/humidity pair of one warehouse within ``tolerance``:
    ``warehouse_id, temperature, temperature_ts, humidity, humidity_ts``."""
    return configured_pairs(spark, data_dir, replace(DEFAULT, tolerance=tolerance))


def configured_pairs(spark: SparkSession, data_dir: str, config: MonitorConfig) -> DataFrame:
    """The pairs of a site with its own sensors, tolerance and salts."""
    t, h = config.temperature, config.humidity
    return pair_readings(
        readings(spark, data_dir, t), readings(spark, data_dir, h), config.tolerance, t, h, salts=config.salts
    )


def pair_statuses(
    spark: SparkSession, data_dir: str, config: MonitorConfig = DEFAULT
) -> DataFrame:
    """Every pair with its status, safe pairs included."""
    pairs = configured_pairs(spark, data_dir, config)
    return classify(pairs, config).select("warehouse_id", "temperature", "humidity", "status")


def combined_alerts(
    spark: SparkSession,
    data_dir: str,
    config: MonitorConfig = DEFAULT,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """The combined monitor over stored messages: every unsafe pair with its
    status, header and four-line message. Repeated pairs stay repeated.
    ``keep`` carries pair columns such as ``temperature_ts``."""
    pairs = configured_pairs(spark, data_dir, config)
    return to_alerts(pairs, config, keep)


def combined_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """The combined monitor with its default settings (10 s tolerance)."""
    return combined_alerts(spark, data_dir)


def write_report(alerts: DataFrame, path: str, mode: str = "append") -> None:
    """Write alerts as a UTF-8 text report, one block per alert followed by an
    empty line. Executors write their own files; an empty input adds no file
    content."""
    report_lines(alerts).write.mode(mode).text(path)


def alert_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of the alert report: each alert's message and a line feed.
    Use :func:`write_report` to write them."""
    return report_lines(combined_alerts(spark, data_dir))


def pairs_with_missing_measurement(
    spark: SparkSession, data_dir: str, config: MonitorConfig = DEFAULT
) -> DataFrame:
    """Pairs whose temperature or humidity is missing or unreadable, which can
    hide a critical state, with which one is missing."""
    statuses = pair_statuses(spark, data_dir, config)
    t_null, h_null = F.col("temperature").isNull(), F.col("humidity").isNull()
    missing = F.when(t_null & h_null, "both").when(t_null, "temperature").when(h_null, "humidity")
    return statuses.where(t_null | h_null).withColumn("missing", missing)


def unpaired(
    spark: SparkSession, data_dir: str, tolerance: timedelta = DEFAULT.tolerance
) -> DataFrame:
    """Readings that found no partner within ``tolerance`` and so can raise no
    combined alert: ``metric, warehouse_id, value, ts``."""
    temps = readings(spark, data_dir, TEMPERATURE)
    hums = readings(spark, data_dir, HUMIDITY)
    lone_t = unpaired_readings(temps, hums, tolerance).select(
        F.lit(TEMPERATURE.column).alias("metric"),
        "warehouse_id",
        F.col(TEMPERATURE.column).alias("value"),
        "ts",
    )
    lone_h = unpaired_readings(hums, temps, tolerance).select(
        F.lit(HUMIDITY.column).alias("metric"),
        "warehouse_id",
        F.col(HUMIDITY.column).alias("value"),
        "ts",
    )
    return lone_t.unionByName(lone_h)


# Reference SQL (DuckDB) for the jobs above, over the message tables
# registered as views under their own names. Tests compare each job with it.


def decoded_readings_sql(table: str, sensor: Sensor) -> str:
    # Decodes the payload as the Spark job does: a JSON object only; the key as
    # a JSON string or the text of a JSON number; the measurement only when it
    # is a JSON integer in the signed 32-bit range.
    key, val = f"$.{sensor.key_field}", f"$.{sensor.value_field}"
    return f"""
    SELECT
      CASE json_type(o, '{key}')
        WHEN 'VARCHAR' THEN o ->> '{key}'
        WHEN 'NULL' THEN NULL
        ELSE json_extract(o, '{key}')::VARCHAR END AS warehouse_id,
      CASE WHEN json_type(o, '{val}') IN ('BIGINT', 'UBIGINT')
            AND TRY_CAST(json_extract(o, '{val}') AS HUGEINT) BETWEEN -2147483648 AND 2147483647
           THEN TRY_CAST(json_extract(o, '{val}') AS INTEGER) END AS {sensor.column},
      ts, topic, "partition", "offset"
    FROM (
      SELECT CASE WHEN json_valid(s) AND json_type(s) = 'OBJECT' THEN s END AS o,
             "timestamp" AS ts, topic, "partition", "offset"
      FROM (SELECT try(decode(value)) AS s, * FROM {table})
    )"""


DECODED_TEMPERATURE_SQL = decoded_readings_sql(TEMPERATURE_MESSAGES, TEMPERATURE)
DECODED_HUMIDITY_SQL = decoded_readings_sql(HUMIDITY_MESSAGES, HUMIDITY)

# Statuses and rendered alerts of a ``pairs`` CTE, as further CTEs.
STATUS_ALERT_CTES_SQL = """
statuses AS (
  SELECT *, CASE
      WHEN temperature > 80 AND humidity > 70 THEN 'Bahaya tinggi! Barang berisiko rusak'
      WHEN temperature > 80 THEN 'Suhu tinggi, kelembaban normal'
      WHEN humidity > 70 THEN 'Kelembaban tinggi, suhu aman'
      ELSE 'Aman' END AS status
  FROM pairs
),
alerts AS (
  SELECT *, header || ' Gudang ' || coalesce(warehouse_id, 'None') || ':' || chr(10)
         || '  - Suhu: ' || coalesce(temperature::VARCHAR, 'None') || '°C' || chr(10)
         || '  - Kelembaban: ' || coalesce(humidity::VARCHAR, 'None') || '%' || chr(10)
         || '  - Status: ' || status AS message
  FROM (
    SELECT *, CASE status
        WHEN 'Bahaya tinggi! Barang berisiko rusak' THEN '[PERINGATAN KRITIS]'
        WHEN 'Suhu tinggi, kelembaban normal' THEN '[Peringatan Suhu Tinggi]'
        WHEN 'Kelembaban tinggi, suhu aman' THEN '[Peringatan Kelembaban Tinggi]' END AS header
    FROM statuses WHERE status <> 'Aman'
  )
)"""

# Pairs within 10 seconds, their statuses and the rendered alerts, as CTEs.
PAIR_STATUS_CTES_SQL = f"""
WITH temperature AS ({DECODED_TEMPERATURE_SQL}),
humidity AS ({DECODED_HUMIDITY_SQL}),
pairs AS (
  SELECT t.warehouse_id, t.temperature, t.ts AS temperature_ts, h.humidity, h.ts AS humidity_ts
  FROM temperature t JOIN humidity h
    ON t.warehouse_id = h.warehouse_id
   AND h.ts BETWEEN t.ts - INTERVAL 10 SECOND AND t.ts + INTERVAL 10 SECOND
),{STATUS_ALERT_CTES_SQL}"""

DECODE_TEMPERATURE_SQL = f"SELECT warehouse_id, temperature, ts FROM ({DECODED_TEMPERATURE_SQL})"
DECODE_HUMIDITY_SQL = f"SELECT warehouse_id, humidity, ts FROM ({DECODED_HUMIDITY_SQL})"
READING_PAIRS_SQL = PAIR_STATUS_CTES_SQL + "\nSELECT warehouse_id, temperature, temperature_ts, humidity, humidity_ts FROM pairs"
PAIR_STATUSES_SQL = PAIR_STATUS_CTES_SQL + "\nSELECT warehouse_id, temperature, humidity, status FROM statuses"
COMBINED_ALERTS_SQL = (
    PAIR_STATUS_CTES_SQL + "\nSELECT warehouse_id, temperature, humidity, status, header, message FROM alerts"
)
ALERT_REPORT_SQL = PAIR_STATUS_CTES_SQL + "\nSELECT message || chr(10) AS value FROM alerts"
PAIRS_WITH_MISSING_MEASUREMENT_SQL = PAIR_STATUS_CTES_SQL + """
SELECT warehouse_id, temperature, humidity, status,
       CASE WHEN temperature IS NULL AND humidity IS NULL THEN 'both'
            WHEN temperature IS NULL THEN 'temperature' ELSE 'humidity' END AS missing
FROM statuses WHERE temperature IS NULL OR humidity IS NULL"""
UNPAIRED_SQL = f"""
WITH temperature AS ({DECODED_TEMPERATURE_SQL}),
humidity AS ({DECODED_HUMIDITY_SQL})
SELECT 'temperature' AS metric, warehouse_id, temperature AS value, ts FROM temperature t
WHERE warehouse_id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM humidity h WHERE h.warehouse_id = t.warehouse_id
   AND h.ts BETWEEN t.ts - INTERVAL 10 SECOND AND t.ts + INTERVAL 10 SECOND)
UNION ALL
SELECT 'humidity', warehouse_id, humidity, ts FROM humidity h
WHERE warehouse_id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM temperature t WHERE h.warehouse_id = t.warehouse_id
   AND h.ts BETWEEN t.ts - INTERVAL 10 SECOND AND t.ts + INTERVAL 10 SECOND)"""

TEMPERATURE_ALERTS_SQL = f"""
SELECT '[Peringatan Suhu Tinggi]' AS alert_type, warehouse_id, 'Suhu: ' || temperature || '°C' AS detail
FROM ({DECODED_TEMPERATURE_SQL}) WHERE temperature > 80"""
HUMIDITY_ALERTS_SQL = f"""
SELECT '[Peringatan Kelembaban Tinggi]' AS alert_type, warehouse_id, 'Kelembaban: ' || humidity || '%' AS detail
FROM ({DECODED_HUMIDITY_SQL}) WHERE humidity > 70"""


HIGH_TEMPERATURE_SQL = f"SELECT warehouse_id, temperature, ts FROM ({DECODED_TEMPERATURE_SQL}) WHERE temperature > 80"
HIGH_HUMIDITY_SQL = f"SELECT warehouse_id, humidity, ts FROM ({DECODED_HUMIDITY_SQL}) WHERE humidity > 70"
