"""Publishing readings as messages, and decoding them back."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sensorwatch.config import HUMIDITY, TEMPERATURE
from sensorwatch.plans import monitor, publish
from sensorwatch.sources.messages import MESSAGE_SCHEMA, decode_readings


def test_round_trip_on_the_tables(spark, sf001):
    for sensor in (TEMPERATURE, HUMIDITY):
        readings = monitor.readings(spark, sf001, sensor)
        back = decode_readings(publish.to_messages(readings, sensor), sensor)
        assert readings.exceptAll(back).count() == 0 and back.exceptAll(readings).count() == 0


def test_message_shape_and_odd_values(spark):
    # Made-up readings: a padded id, a zero-width space, a sentinel and nulls.
    rows = [(" wh-1 ", 85), ("WH‑2​", -999), (None, 70), ("7", None), (None, None)]
    ts = dt.datetime(2025, 2, 1)
    readings = spark.createDataFrame([(k, v, ts) for k, v in rows], "warehouse_id string, temperature int, ts timestamp")
    msgs = publish.to_messages(readings, TEMPERATURE)
    assert msgs.columns == ["topic", "key", "value", "timestamp"]
    got = msgs.collect()
    assert {r["topic"] for r in got} == {"sensor-suhu-gudang"} and all(r["key"] is None for r in got)
    payloads = [json.loads(bytes(r["value"]).decode("utf-8")) for r in got]
    assert {"suhu": 85, "gudang_id": " wh-1 "} in payloads and {} in payloads
    back = decode_readings(msgs, TEMPERATURE).select("warehouse_id", "temperature")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_write_messages_to_a_folder(spark, sf0001, tmp_path):
    msgs = publish.published_readings(spark, sf0001)
    path = str(tmp_path / "out")
    publish.write_messages(msgs, path)
    back = spark.read.parquet(path)
    assert back.count() == msgs.count()
    assert {r["topic"] for r in back.select("topic").distinct().collect()} == {
        "sensor-suhu-gudang",
        "sensor-kelembaban-gudang",
    }
    assert set(MESSAGE_SCHEMA.fieldNames()) >= set(back.columns) - {"topic"} | {"key", "value", "timestamp"}
    assert back.where(F.col("value").isNull()).count() == 0


def test_starting_offsets_from_commits(spark):
    from sensorwatch.plans.offsets import starting_offsets_json

    commits = spark.createDataFrame(
        [(1, "sensor-suhu-gudang", 0, 10, ts) for ts in [dt.datetime(2025, 1, 1)]]
        + [(2, "sensor-suhu-gudang", 0, 25, dt.datetime(2025, 1, 2)), (3, "sensor-suhu-gudang", 3, 7, dt.datetime(2025, 1, 2))]
        + [(4, "sensor-kelembaban-gudang", 1, 99, dt.datetime(2025, 1, 3))],
        "commit_id long, topic string, partition int, next_offset long, committed_at timestamp",
    )
    assert json.loads(starting_offsets_json(commits, "sensor-suhu-gudang", 5)) == {
        "sensor-suhu-gudang": {"0": 25, "1": -2, "2": -2, "3": 7, "4": -2}
    }


ids = st.none() | st.text(min_size=0, max_size=12)
values = st.none() | st.integers(min_value=-(2**31), max_value=2**31 - 1)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(ids, values), min_size=1, max_size=15))
def test_decoding_undoes_publishing(spark, rows):
    ts = dt.datetime(2025, 3, 1)
    readings = spark.createDataFrame(
        [(k, v, ts) for k, v in rows], "warehouse_id string, humidity int, ts timestamp"
    )
    back = decode_readings(publish.to_messages(readings, HUMIDITY), HUMIDITY).select("warehouse_id", "humidity")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)
