"""Replays of a live monitor from its read log, on a few made-up messages."""

from __future__ import annotations

import pytest

from sensorwatch.config import HUMIDITY, TEMPERATURE
from sensorwatch.plans import live_reads

# Sensor, offset, second measured, second read (null: never), value.
MESSAGES = [
    (TEMPERATURE, 0, 100, 105, 90),
    (HUMIDITY, 0, 100, 105, 75),
    (TEMPERATURE, 1, 200, 205, 90),
    (HUMIDITY, 1, 203, 230, 75),  # read too long after its partner
    (TEMPERATURE, 2, 150, 230, 90),  # measured long before: read with offset 1, but no real partner
    (HUMIDITY, 2, 85, 205, 75),  # at the watermark of 105's batch: 100 - 15
    (TEMPERATURE, 3, 300, None, 90),
    (HUMIDITY, 3, 301, 305, 75),
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("reads")
    for sensor, name in ((TEMPERATURE, "temp_messages"), (HUMIDITY, "humidity_messages")):
        rows = [(f'{{"gudang_id":"A","{sensor.value_field}":{value}}}'.encode(), sensor.topic, n, at) for s, n, at, _, value in MESSAGES if s is sensor]
        table = spark.createDataFrame(rows + rows[:1], "value binary, topic string, offset long, at long")
        table.selectExpr("CAST(NULL AS BINARY) AS key", "value", "topic", "0 AS partition", "offset", "timestamp_seconds(at) AS timestamp", "0 AS timestampType").write.parquet(
            str(folder / f"{name}.parquet")
        )
    reads = [(sensor.topic, n, read) for sensor, n, _, read, _ in MESSAGES if read is not None]
    reads = spark.createDataFrame(reads + reads[:1], "topic string, offset long, at long")
    reads.selectExpr("topic", "0 AS partition", "offset", "timestamp_seconds(at) AS read_at").write.parquet(str(folder / "message_reads.parquet"))
    return str(folder)


def test_readings_at_or_before_the_watermark_are_dropped(spark, data_dir):
    """Batch 230 is judged by 100 (humidity is behind), and batch 205 by 100 as well."""
    dropped = live_reads.watermark_drops(spark, data_dir).collect()
    assert [(r.topic, r.offset, r.read_at.timestamp() - r.watermark.timestamp()) for r in dropped] == [(HUMIDITY.topic, 2, 120)]


def test_real_and_raised_alerts(spark, data_dir):
    (found,) = live_reads.monitor_accuracy(spark, data_dir).collect()
    # Real: offsets 0, 1 and 3. Raised: 0, temperature 1 with humidity 2, and temperature 2 with humidity 1.
    assert tuple(found) == ("A", 3, 3, 1, 2, 2, 1)
    assert live_reads.combined_monitor_processing_time(spark, data_dir).count() == 6  # repeated rows count
