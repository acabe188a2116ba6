"""What a live monitor made of the messages it read.

The log of a live monitor tells when it read each message. All messages read at one
time were one micro-batch, and messages without a row were never read. From that log
these jobs replay the monitor exactly: the alerts it raised by its own clock, the
readings it dropped as late, and how its alerts compare with the real ones.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorwatch.config import DEFAULT, HUMIDITY, TEMPERATURE, MonitorConfig, Sensor
from sensorwatch.operators.alerts import classify, to_alerts
from sensorwatch.operators.lateness import DEFAULT_MAX_BLOCK_ROWS, prefix_max
from sensorwatch.operators.pairing import floor_div, micros, pair_readings
from sensorwatch.plans.monitor import MESSAGE_TABLES, STATUS_ALERT_CTES_SQL, decoded_readings_sql, readings
from sensorwatch.session import stored, tasks_for
from sensorwatch.sources.messages import HUMIDITY_MESSAGES, TEMPERATURE_MESSAGES, read_table

MESSAGE_READS = "message_reads"
MESSAGE_KEY = ["topic", "partition", "offset"]


def _tasks(spark: SparkSession, data_dir: str) -> int:
    return tasks_for(spark, read_table(spark, data_dir, MESSAGE_READS).count())


def _read_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """``topic, partition, offset, read_at``, one row per message read."""
    reads = read_table(spark, data_dir, MESSAGE_READS)
    reads = reads.repartition(_tasks(spark, data_dir), *MESSAGE_KEY)
    return reads.groupBy(*MESSAGE_KEY).agg(F.min("read_at").alias("read_at"))


def _one_per_message(spark: SparkSession, data_dir: str, sensor: Sensor) -> DataFrame:
    """Decoded readings with a warehouse, replayed copies removed."""
    found = readings(spark, data_dir, sensor, keep=tuple(MESSAGE_KEY)).where(F.col("warehouse_id").isNotNull())
    return found.repartition(_tasks(spark, data_dir), *MESSAGE_KEY).dropDuplicates(MESSAGE_KEY)


def combined_monitor_processing_time(spark: SparkSession, data_dir: str, config: MonitorConfig = DEFAULT) -> DataFrame:
    """The alerts of a monitor that stamps readings with the time it reads them.

    Readings pair if they were read within the tolerance, whenever they were measured:
    after an outage, all readings of a warehouse that arrive together pair with each
    other. Live, :func:`sensorwatch.streaming.monitors.start_combined_monitor` does this
    with ``time=None``. Every row counts, repeated ones included.
    """
    reads = _read_times(spark, data_dir)
    sides = []
    for sensor in (config.temperature, config.humidity):
        decoded = readings(spark, data_dir, sensor, keep=tuple(MESSAGE_KEY)).where(F.col("warehouse_id").isNotNull())
        sides.append(decoded.join(reads, MESSAGE_KEY).select("warehouse_id", sensor.column, F.col("read_at").alias("ts")))
    return to_alerts(pair_readings(*sides, config.tolerance, config.temperature, config.humidity, salts=config.salts), config)


def watermark_drops(spark: SparkSession, data_dir: str, delay: timedelta = DEFAULT.watermark) -> DataFrame:
    """The readings that a live monitor dropped as too late: ``topic, partition,
    offset, warehouse_id, ts, read_at, watermark``.

    A micro-batch is judged by the watermark that the ones before it left: the latest
    event time of each topic so far, the smaller of the two, in whole milliseconds, less
    ``delay``. A reading at or before it is dropped.
    """
    reads = _read_times(spark, data_dir)
    columns = [*MESSAGE_KEY, "warehouse_id", "ts"]
    temps, hums = (_one_per_message(spark, data_dir, sensor).select(*columns, F.lit(sensor.column).alias("metric")) for sensor in (TEMPERATURE, HUMIDITY))
    tasks = _tasks(spark, data_dir)
    read = stored(temps.unionByName(hums).join(reads, MESSAGE_KEY), "read-messages").repartition(tasks, "read_at")

    latest = [F.max(F.when(F.col("metric") == sensor.column, F.unix_micros("ts"))).alias(sensor.column) for sensor in (TEMPERATURE, HUMIDITY)]
    batches = stored(read.groupBy("read_at").agg(*latest).withColumn("monitor", F.lit(0)), "micro-batches")
    # There is a micro-batch every few seconds, however many messages it holds.
    day = F.expr(floor_div("unix_micros(read_at)", 86_400_000_000))
    for sensor in (TEMPERATURE, HUMIDITY):
        batches = prefix_max(batches, ["monitor"], "read_at", day, sensor.column, f"{sensor.column}_before", DEFAULT_MAX_BLOCK_ROWS)
    before = [F.col(f"{sensor.column}_before") for sensor in (TEMPERATURE, HUMIDITY)]
    watermark = F.timestamp_micros(F.floor(F.least(*before) / 1000) * 1000 - micros(delay))
    judged = batches.where(before[0].isNotNull() & before[1].isNotNull()).select("read_at", watermark.alias("watermark"))
    return read.join(judged, "read_at").where("ts <= watermark").select(*columns, "read_at", "watermark")


def monitor_accuracy(spark: SparkSession, data_dir: str, config: MonitorConfig = DEFAULT) -> DataFrame:
    """Per warehouse, how the alerts of a monitor by its own clock compare with the real
    ones, as pairs of messages: ``real_alerts``, ``raised_alerts``, those in both
    (``caught``), only real (``missed``), only raised (``false_alerts``), and the missed
    ones with a message that was never read (``never_read``)."""
    reads = _read_times(spark, data_dir)
    sides = []
    for sensor in (config.temperature, config.humidity):
        message = F.struct(*MESSAGE_KEY).alias(f"{sensor.column}_message")
        found = _one_per_message(spark, data_dir, sensor).join(reads, MESSAGE_KEY, "left")
        side = found.select("warehouse_id", sensor.column, "ts", message, F.col("read_at").alias(f"{sensor.column}_read_at"))
        sides.append(stored(side, f"{sensor.column}-messages"))

    messages = [f"{sensor.column}_message" for sensor in (config.temperature, config.humidity)]
    unread = F.greatest(*[F.col(f"{sensor.column}_read_at").isNull() for sensor in (config.temperature, config.humidity)])

    def unsafe_pairs(by_clock: bool) -> DataFrame:
        timed = sides
        if by_clock:
            timed = [side.withColumn("ts", F.col(f"{sensor.column}_read_at")).where("ts IS NOT NULL") for side, sensor in zip(sides, (config.temperature, config.humidity))]
        keep = [(f"{sensor.column}_message", f"{sensor.column}_read_at") for sensor in (config.temperature, config.humidity)]
        pairs = classify(pair_readings(*timed, config.tolerance, config.temperature, config.humidity, *keep, salts=config.salts), config)
        marks = (F.lit(int(not by_clock)).alias("real"), F.lit(int(by_clock)).alias("raised"), unread.cast("int").alias("unread"))
        return pairs.where(F.col("status") != config.safe_status).select("warehouse_id", *messages, *marks)

    both = unsafe_pairs(False).unionByName(unsafe_pairs(True)).groupBy("warehouse_id", *messages)
    pairs = both.agg(*[F.max(mark).alias(mark) for mark in ("real", "raised", "unread")])
    counts = {
        "real_alerts": "real = 1",
        "raised_alerts": "raised = 1",
        "caught": "real = 1 AND raised = 1",
        "missed": "real = 1 AND raised = 0",
        "false_alerts": "real = 0 AND raised = 1",
        "never_read": "real = 1 AND raised = 0 AND unread = 1",
    }
    return pairs.groupBy("warehouse_id").agg(*[F.count_if(F.expr(condition)).alias(name) for name, condition in counts.items()])


# Reference SQL (DuckDB).


def _read_readings_sql(table: str, sensor: Sensor) -> str:
    return f"""
    SELECT d.*, r.read_at FROM ({decoded_readings_sql(table, sensor)}) d
    JOIN (SELECT DISTINCT * FROM message_reads) r USING (topic, "partition", "offset")"""


COMBINED_MONITOR_PROCESSING_TIME_SQL = f"""
WITH temperature AS ({_read_readings_sql(TEMPERATURE_MESSAGES, TEMPERATURE)}),
humidity AS ({_read_readings_sql(HUMIDITY_MESSAGES, HUMIDITY)}),
pairs AS (
  SELECT t.warehouse_id, t.temperature, h.humidity FROM temperature t JOIN humidity h
    ON t.warehouse_id = h.warehouse_id
   AND h.read_at BETWEEN t.read_at - INTERVAL 10 SECOND AND t.read_at + INTERVAL 10 SECOND
),{STATUS_ALERT_CTES_SQL}
SELECT warehouse_id, temperature, humidity, status, header, message FROM alerts"""

WATERMARK_DROPS_SQL = f"""
WITH t AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM ({_read_readings_sql(TEMPERATURE_MESSAGES, TEMPERATURE)}) WHERE warehouse_id IS NOT NULL),
h AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM ({_read_readings_sql(HUMIDITY_MESSAGES, HUMIDITY)}) WHERE warehouse_id IS NOT NULL),
r AS (
  SELECT topic, "partition", "offset", warehouse_id, ts, read_at, ts AS t, NULL AS h FROM t
  UNION ALL SELECT topic, "partition", "offset", warehouse_id, ts, read_at, NULL, ts FROM h
),
b AS (
  SELECT read_at, max(max(t)) OVER w AS t, max(max(h)) OVER w AS h FROM r GROUP BY read_at
  WINDOW w AS (ORDER BY read_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT topic, "partition", "offset", warehouse_id, ts, read_at,
       date_trunc('millisecond', least(b.t, b.h)) - INTERVAL 15 SECOND AS watermark
FROM r JOIN b USING (read_at)
WHERE b.t IS NOT NULL AND b.h IS NOT NULL AND ts <= date_trunc('millisecond', least(b.t, b.h)) - INTERVAL 15 SECOND"""
