"""Publish typed readings back as sensor messages, as the devices do."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorwatch.config import HUMIDITY, TEMPERATURE, Sensor
from sensorwatch.plans.monitor import readings


def to_messages(readings_df: DataFrame, sensor: Sensor) -> DataFrame:
    """Messages ``topic, key, value, timestamp`` for readings ``warehouse_id,
    <sensor.column>, ts``: the payload is the JSON object the decoder reads
    (null fields are left out, so an unreadable reading becomes ``{}``), the key is null, the timestamp is the
    reading's time. Decoding the result gives the readings back exactly."""
    # Spark's JSON optimizer rewrites to_json(struct(...)) over fields of a
    # from_json result into a pruned from_json that it assumes never null,
    # which fails on an empty payload. nullif(x, NULL) is x, but hides the
    # field access from that rewrite.
    def opaque(name: str, type_name: str):
        return F.nullif(F.col(name), F.lit(None).cast(type_name))

    payload = F.to_json(
        F.struct(
            opaque("warehouse_id", "string").alias(sensor.key_field),
            opaque(sensor.column, "int").alias(sensor.value_field),
        )
    )
    return readings_df.select(
        F.lit(sensor.topic).alias("topic"),
        F.lit(None).cast("binary").alias("key"),
        payload.cast("binary").alias("value"),
        F.col("ts").alias("timestamp"),
    )


def write_messages(messages: DataFrame, path: str | None = None, bootstrap_servers: str | None = None) -> None:
    """Write messages to their topic on a Kafka cluster, or to a folder of
    Parquet files in the message row shape, partitioned by topic."""
    if bootstrap_servers:
        messages.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).save()
    elif path:
        messages.write.mode("append").partitionBy("topic").parquet(path)
    else:
        raise ValueError("give a folder or Kafka bootstrap servers")


def published_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every decoded temperature and humidity reading as a message on its
    metric's topic."""
    return to_messages(readings(spark, data_dir, TEMPERATURE), TEMPERATURE).unionByName(
        to_messages(readings(spark, data_dir, HUMIDITY), HUMIDITY)
    )
