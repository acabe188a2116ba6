"""Data-quality jobs over the raw messages: replays, malformed payloads and
late arrivals."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorwatch.config import DEFAULT, HUMIDITY, TEMPERATURE, Sensor
from sensorwatch.functions.alerts import utc_day
from sensorwatch.functions.payload import malformed_reason
from sensorwatch.operators.lateness import late_messages
from sensorwatch.plans.monitor import MESSAGE_TABLES
from sensorwatch.sources.messages import (
    HUMIDITY_MESSAGES,
    computed_once,
    MESSAGE_SCHEMA,
    TEMPERATURE_MESSAGES,
    decode_readings,
    read_messages,
)

MESSAGE_KEY = ["topic", "partition", "offset"]


def all_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The messages of both topics in one table."""
    return read_messages(spark, data_dir, TEMPERATURE_MESSAGES).unionByName(
        read_messages(spark, data_dir, HUMIDITY_MESSAGES)
    )


def drop_replayed(messages: DataFrame) -> DataFrame:
    """One row per ``(topic, partition, offset)``. Rows sharing the triple are
    copies read twice by a replay, so any one of them serves. Producer
    retries have new offsets and stay. The aggregate runs on the map side
    first, so a message copied many times does not load one reducer."""
    others = [f.name for f in MESSAGE_SCHEMA.fields if f.name not in MESSAGE_KEY]
    return messages.groupBy(*MESSAGE_KEY).agg(*[F.first(c).alias(c) for c in others]).select(
        *[f.name for f in MESSAGE_SCHEMA.fields]
    )


def replay_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The messages of both topics with replayed copies removed."""
    return drop_replayed(all_messages(spark, data_dir))


def with_malformed_reason(messages: DataFrame, sensor: Sensor) -> DataFrame:
    """Add ``reason``: why the payload is malformed, or null when it is fine."""
    return computed_once(messages.withColumn("reason", malformed_reason(sensor)))


def split_malformed(messages: DataFrame, sensor: Sensor) -> tuple[DataFrame, DataFrame]:
    """``(good, quarantined)``: the messages to decode, and the malformed ones
    as ``topic, partition, offset, reason, raw``, one row per message."""
    checked = with_malformed_reason(messages, sensor)
    good = checked.where(F.col("reason").isNull()).drop("reason")
    bad = (
        checked.where(F.col("reason").isNotNull())
        .select(*MESSAGE_KEY, "reason", F.col("value").cast("string").alias("raw"))
        .dropDuplicates(MESSAGE_KEY)
    )
    return good, bad


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed messages of both topics with the reason (``unparsable`` or
    ``bad_type``) and the payload text."""
    parts = [
        split_malformed(read_messages(spark, data_dir, MESSAGE_TABLES[s.column]), s)[1]
        for s in (TEMPERATURE, HUMIDITY)
    ]
    return parts[0].unionByName(parts[1])


def malformed_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic and UTC day of the message timestamp: distinct messages,
    how many are unparsable or of a bad type, and the malformed share, so a
    fleet of devices sending bad firmware shows up as a jump."""
    parts = []
    for sensor in (TEMPERATURE, HUMIDITY):
        msgs = read_messages(spark, data_dir, MESSAGE_TABLES[sensor.column])
        reason = F.col("reason")
        flags = [(reason == name).cast("int").alias(name) for name in ("unparsable", "bad_type")]
        parts.append(with_malformed_reason(msgs, sensor).select(*MESSAGE_KEY, "timestamp", *flags))
    messages = parts[0].unionByName(parts[1])
    # Replayed copies count once; the aggregate collapses them map-side, by
    # hash, as the flags are numbers.
    distinct = messages.groupBy(*MESSAGE_KEY).agg(*[F.first(c).alias(c) for c in ("timestamp", "unparsable", "bad_type")])
    unparsable, bad_type = (F.coalesce(F.sum(name), F.lit(0)) for name in ("unparsable", "bad_type"))
    return distinct.groupBy("topic", utc_day(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        unparsable.alias("unparsable"),
        bad_type.alias("bad_type"),
        ((unparsable + bad_type) / F.count(F.lit(1))).alias("malformed_share"),
    )


def quarantine_and_decode(
    messages: DataFrame, sensor: Sensor, quarantine_path: str, readings_path: str, mode: str = "append"
) -> None:
    """Validate, write malformed messages to the quarantine table and the
    decoded good ones to the readings table."""
    good, bad = split_malformed(messages, sensor)
    bad.write.mode(mode).parquet(quarantine_path)
    decode_readings(good, sensor).write.mode(mode).parquet(readings_path)


def late_readings(
    spark: SparkSession, data_dir: str, delay: timedelta = DEFAULT.watermark
) -> DataFrame:
    """Messages whose timestamp lies more than ``delay`` behind the largest
    timestamp their partition had already delivered, with that lag."""
    return late_messages(all_messages(spark, data_dir), delay)


# Reference SQL (DuckDB).

REPLAY_DEDUP_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp", "timestampType" FROM (
  SELECT *, row_number() OVER (PARTITION BY topic, "partition", "offset") AS n FROM (
    SELECT * FROM temp_messages UNION ALL SELECT * FROM humidity_messages))
WHERE n = 1"""


def _reasons_sql(table: str, sensor: Sensor) -> str:
    # Every distinct message with its malformed reason (null when fine).
    key, val = f"$.{sensor.key_field}", f"$.{sensor.value_field}"
    return f"""
  SELECT DISTINCT topic, "partition", "offset", "timestamp",
    CASE WHEN s IS NULL OR s = '' THEN NULL
         WHEN o IS NULL THEN 'unparsable'
         WHEN json_type(o, '{key}') NOT IN ('VARCHAR', 'NULL', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
           OR (json_type(o, '{val}') <> 'NULL' AND NOT (json_type(o, '{val}') IN ('BIGINT', 'UBIGINT')
               AND TRY_CAST(json_extract(o, '{val}') AS HUGEINT) BETWEEN -2147483648 AND 2147483647))
         THEN 'bad_type' END AS reason,
    s AS raw
  FROM (
    SELECT *, CASE WHEN json_valid(s) AND json_type(s) = 'OBJECT' THEN s END AS o
    FROM (SELECT try(decode(value)) AS s, * FROM {table}))"""


MESSAGE_REASONS_SQL = f"""
SELECT * FROM ({_reasons_sql(TEMPERATURE_MESSAGES, TEMPERATURE)}
  UNION ALL {_reasons_sql(HUMIDITY_MESSAGES, HUMIDITY)})"""

QUARANTINE_BAD_MESSAGES_SQL = f"""
SELECT topic, "partition", "offset", reason, raw FROM ({MESSAGE_REASONS_SQL})
WHERE reason IS NOT NULL"""

MALFORMED_PER_DAY_SQL = f"""
SELECT topic, CAST("timestamp" AS DATE) AS day, count(*)::BIGINT AS messages,
       count(*) FILTER (WHERE reason = 'unparsable')::BIGINT AS unparsable,
       count(*) FILTER (WHERE reason = 'bad_type')::BIGINT AS bad_type,
       count(reason) / count(*) AS malformed_share
FROM ({MESSAGE_REASONS_SQL}) GROUP BY ALL"""

LATE_READINGS_SQL = """
WITH m AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM (
    SELECT * FROM temp_messages UNION ALL SELECT * FROM humidity_messages)
), w AS (
  SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_max FROM m
)
SELECT topic, "partition", "offset", "timestamp",
       (epoch_us(earlier_max) - epoch_us("timestamp")) / 1e6 AS lag_seconds
FROM w WHERE epoch_us(earlier_max) - epoch_us("timestamp") > 15000000"""
