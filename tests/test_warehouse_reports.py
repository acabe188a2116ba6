"""Exposure, notifications, suspect readings, forecasts and misspelt ids against plain versions."""

from __future__ import annotations

import datetime as dt
import random
import statistics
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from sensorwatch.config import SENSORS, TEMPERATURE
from sensorwatch.operators.cooldown import chosen_events
from sensorwatch.operators.in_force import conditions_in_force
from sensorwatch.operators.medians import counted_median
from sensorwatch.plans import exposure, monitor, notifications, registry, usual

HOUR = 3_600_000_000


@pytest.mark.parametrize("block", [2, 24])
def test_values_in_force_equal_a_plain_timeline(spark, block):
    """Every minute of two days is looked up in the readings directly."""
    chosen, minute = random.Random(block), 60_000_000
    series = [[(chosen.choice("ab"), chosen.choice([None, 1, 2, 3]), chosen.randrange(2 * 1440) * minute) for _ in range(90)] for _ in SENSORS]
    tables = [
        spark.createDataFrame([*rows, *rows[:5], (None, 1, 0)], "warehouse_id string, value int, at long").select(
            "warehouse_id", F.col("value").alias(sensor.column), F.timestamp_micros("at").alias("ts")
        )
        for rows, sensor in zip(series, SENSORS)
    ]
    got = {}
    for r in conditions_in_force(*tables, block=timedelta(hours=block)).collect():
        for at in range(r.from_micros, r.until_micros, minute):
            assert got.setdefault((r.warehouse_id, at), (r.temperature, r.humidity)) == (r.temperature, r.humidity)

    def value(rows, warehouse, at):
        earlier = [(then, v) for w, v, then in rows if w == warehouse and v is not None and then <= at]
        then, v = max(earlier, default=(-HOUR, None))
        return v if at < then + HOUR else None

    for warehouse in "ab":
        for at in range(0, 50 * HOUR, minute):
            expected = tuple(value(rows, warehouse, at) for rows in series)
            assert got.get((warehouse, at), (None, None)) == expected


def test_unsafe_hours_add_up(spark, odd_dir):
    """A day's hours are at most 24, and those of both kinds at most those of either."""
    rows = exposure.unsafe_hours(spark, odd_dir).collect()
    assert rows and len({(r.warehouse_id, r.day) for r in rows}) == len(rows)
    for r in rows:
        assert 0 <= r.critical_hours <= min(r.hot_hours, r.humid_hours, r.monitored_hours) and max(r.hot_hours, r.humid_hours, r.monitored_hours) <= 24


def plainly_chosen(times: list[int], wait: int) -> Counter:
    found, last = Counter(), None
    for at in sorted(times):
        if last is None or at >= last + wait:
            last = at
        found[last] += 1
    return found


@pytest.mark.parametrize("spread", [30, 2000])
def test_chosen_events_equal_a_plain_loop(spark, spread):
    """Events of three keys, dense and sparse against a cooldown of 10 and blocks of 25."""
    chosen, us = random.Random(spread), timedelta(microseconds=1)
    times = {key: [chosen.randrange(-spread, spread) for _ in range(60)] for key in "abc"}
    counts = [(key, at, n) for key, every in times.items() for at, n in Counter(every).items()]
    table = spark.createDataFrame(counts, "k string, at long, n long")
    got = {(r.k, r.at): r.n for r in chosen_events(table, ["k"], 10 * us, 25 * us).collect()}
    assert got == {(key, at): n for key, every in times.items() for at, n in plainly_chosen(every, 10).items()}
    assert chosen_events(table.limit(0), ["k"], 10 * us, 25 * us).count() == 0


def test_notifications_stand_for_all_alerts(spark, odd_dir):
    times = defaultdict(list)
    for r in monitor.combined_alerts(spark, odd_dir, keep=("temperature_ts",)).collect():
        times[r.warehouse_id, r.status].append(r.temperature_ts)
    got = {(r.warehouse_id, r.status, r.notified_ts): r.alerts for r in notifications.alert_notifications(spark, odd_dir).collect()}
    assert got == {(*key, at): n for key, every in times.items() for at, n in plainly_chosen(every, timedelta(hours=1)).items()}


def test_medians_from_counts(spark):
    chosen = random.Random(1)
    values = {key: [chosen.randrange(-5, 6) for _ in range(size)] for key, size in enumerate((1, 2, 3, 10, 11))}
    rows = [(key, value, n) for key, every in values.items() for value, n in Counter(every).items()]
    got = counted_median(spark.createDataFrame(rows, "k int, v int, n long"), ["k"], "v", "n", "m")
    assert {r.k: r.m for r in got.collect()} == {key: statistics.median(every) for key, every in values.items()}


@pytest.fixture(scope="module")
def filled(spark, odd_dir):
    """Readings with a warehouse and a value, by sensor and warehouse."""
    found = defaultdict(list)
    for sensor in SENSORS:
        for warehouse, value, ts in monitor.readings(spark, odd_dir, sensor).collect():
            if warehouse is not None and value is not None:
                found[sensor.column, warehouse].append((value, ts))
    return found


def test_suspect_readings_equal_the_statistics_module(spark, odd_dir, filled):
    expected = Counter()
    for key, rows in filled.items():
        typical = float(statistics.median(value for value, _ in rows))
        spread = max(1.0, float(statistics.median(abs(value - typical) for value, _ in rows)))
        expected.update((*key, value, ts, typical, spread) for value, ts in rows if abs(value - typical) > 6 * spread)
    assert expected and Counter(map(tuple, usual.suspect_readings(spark, odd_dir).collect())) == expected


def test_forecasts_beat_simple_ones(spark, odd_dir, filled):
    rows = usual.temperature_forecast(spark, odd_dir).collect()
    series = {warehouse: every for (metric, warehouse), every in filled.items() if metric == TEMPERATURE.column}
    latest = max(ts for every in series.values() for _, ts in every)
    cutoff = dt.datetime(latest.year, latest.month, latest.day) - timedelta(days=29)
    before = {warehouse: [r for r in every if r[1] < cutoff] for warehouse, every in series.items()}
    expected = Counter((warehouse, ts, value) for warehouse, every in series.items() if before[warehouse] for value, ts in every if ts >= cutoff)
    assert Counter((r.warehouse_id, r.ts, r.temperature) for r in rows) == expected
    medians = {warehouse: statistics.median(value for value, _ in every) for warehouse, every in before.items() if every}
    hours = defaultdict(list)
    for warehouse, every in before.items():
        for value, ts in every:
            hours[warehouse, ts.hour].append(value)
    simple = [sum(abs(r.temperature - medians[r.warehouse_id]) for r in rows)]
    simple.append(sum(abs(r.temperature - statistics.median(hours.get((r.warehouse_id, r.ts.hour), [medians[r.warehouse_id]]))) for r in rows))
    assert sum(abs(r.temperature - r.forecast) for r in rows) <= 1.05 * min(simple)


def test_misspelt_ids(spark, tmp_path):
    """Made-up messages whose ids differ from registered ones by dashes, spaces, case and invisible characters."""
    ids = ["WH-1", "wh‑1", " W H–1​", "WH_1", "WH-2", "wh-2", "Wh-3", "É-4", "é-4", ""]
    registered = ["WH-1", "WH-2", "wh-3", "WH-3", "É-4"]
    messages = spark.createDataFrame([(f'{{"gudang_id":"{key}","suhu":1}}'.encode(),) for key in ids], "value binary")
    shape = "CAST(NULL AS BINARY) AS key", "value", "'t' AS topic", "0 AS partition", "0L AS offset", "timestamp_micros(0) AS timestamp", "0 AS timestampType"
    for name in ("temp_messages", "humidity_messages"):
        messages.selectExpr(*shape).write.parquet(str(tmp_path / f"{name}.parquet"))
    spark.createDataFrame([(key,) for key in registered], "warehouse_id string").write.parquet(str(tmp_path / "warehouses.parquet"))
    found = {r.warehouse_id: (r.registered_id, r.readings) for r in registry.repair_warehouse_ids(spark, str(tmp_path)).collect()}
    repaired = {ids[1]: "WH-1", ids[2]: "WH-1", "WH_1": None, "wh-2": "WH-2", "Wh-3": None, "é-4": None, "": None}
    assert found == {key: (registered_id, 2) for key, registered_id in repaired.items()}
