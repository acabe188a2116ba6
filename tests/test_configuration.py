"""Monitors with other settings than the defaults, on messages made up for the test."""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from sensorwatch.config import DEFAULT, HUMIDITY, TEMPERATURE
from sensorwatch.plans import conditions, monitor, offsets
from sensorwatch.sources.messages import decode_readings

START = dt.datetime(2025, 3, 1, 12)
MESSAGE = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
COMMIT = "commit_id long, topic string, partition int, next_offset long, committed_at timestamp"
SITE = replace(
    DEFAULT,
    temperature=replace(TEMPERATURE, key_field="site", value_field="celsius", limit=30),
    humidity=replace(HUMIDITY, key_field="site", value_field="percent", limit=50),
    tolerance=dt.timedelta(seconds=3),
    salts=3,
)


def write_messages(spark, folder, config, readings):
    """``readings``: seconds after the start, temperature and humidity of warehouse A."""
    for sensor, name, place in ((config.temperature, "temp_messages", 1), (config.humidity, "humidity_messages", 2)):
        rows = []
        for offset, reading in enumerate(readings):
            payload = json.dumps({sensor.key_field: "A", sensor.value_field: reading[place]}).encode()
            rows.append((None, payload, sensor.topic, 0, offset, START + dt.timedelta(seconds=reading[0]), 0))
        spark.createDataFrame(rows, MESSAGE).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


@pytest.mark.parametrize("job", [monitor.combined_alerts])
def test_monitors_follow_the_configuration(spark, tmp_path, job):
    write_messages(spark, tmp_path, SITE, [(0, 31, 51), (4, 31, 50), (8, 30, 51), (12, 30, 50)])
    found = {(r.temperature, r.humidity, r.header) for r in job(spark, str(tmp_path), SITE).collect()}
    critical, hot, humid = (rule.header for rule in SITE.rules)
    assert found == {(31, 51, critical), (31, 50, hot), (30, 51, humid)}
    assert job(spark, str(tmp_path)).count() == 0  # the default sensors have other field names


def test_latest_conditions_follow_the_configuration(spark, tmp_path):
    write_messages(spark, tmp_path, SITE, [(0, 20, 20), (60, 31, 51)])
    row = conditions.latest_conditions(spark, str(tmp_path), SITE).first()
    assert (row.temperature, row.humidity, row.status) == (31, 51, SITE.rules[0].status)


def test_restarts_after_a_single_commit_with_id_zero(spark, tmp_path):
    commits = [(0, sensor.topic, 0, 1, START) for sensor in (SITE.temperature,)]
    spark.createDataFrame(commits, COMMIT).write.parquet(f"{tmp_path}/committed_offsets.parquet")
    readings = [(0, 90, 10), (60, 91, 10), (120, 92, 10)]
    for seen in (2, 3):
        write_messages(spark, tmp_path, SITE, readings[:seen])
        offsets.resume_and_commit(spark, str(tmp_path), f"{tmp_path}/out", SITE)
    alerts = spark.read.parquet(f"{tmp_path}/out/alerts").collect()
    assert sorted(r.temperature for r in alerts) == [90, 91, 92]  # humidity was never committed, so 90 is owed too


def test_time_filter_reaches_the_scan(spark, tmp_path):
    write_messages(spark, tmp_path, DEFAULT, [(0, 90, 10)])
    messages = spark.read.parquet(f"{tmp_path}/temp_messages.parquet")
    recent = decode_readings(messages, TEMPERATURE).where(F.col("ts") > F.lit(START))
    plan = recent._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(timestamp" in plan.split("PushedFilters")[1].split("\n")[0]
