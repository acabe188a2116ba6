"""Hot keys and heavily copied messages give exact results."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from sensorwatch.operators.lateness import late_messages, prefix_max
from sensorwatch.operators.pairing import pair_readings
from sensorwatch.plans.conditions import both_sensors, conditions, latest_per_warehouse

EPOCH = dt.datetime(2025, 6, 1)


def test_hot_warehouse_and_copies_pair_exactly(spark):
    # A third of the rows are copies of one reading of one warehouse.
    t_rows = [("HOT", 85, EPOCH)] * 400 + [("HOT", 90, EPOCH + dt.timedelta(seconds=s)) for s in range(0, 400, 2)]
    t_rows += [(f"W{i}", 70, EPOCH + dt.timedelta(seconds=i)) for i in range(200)]
    h_rows = [("HOT", 75, EPOCH + dt.timedelta(seconds=5))] * 300 + [
        ("HOT", 60, EPOCH + dt.timedelta(seconds=s)) for s in range(1, 400, 3)
    ]
    h_rows += [(f"W{i}", 80, EPOCH + dt.timedelta(seconds=i + 10)) for i in range(200)]
    temps = spark.createDataFrame(t_rows, "warehouse_id string, temperature int, ts timestamp")
    hums = spark.createDataFrame(h_rows, "warehouse_id string, humidity int, ts timestamp")
    got = pair_readings(temps, hums).groupBy().count().first()[0]
    tol = dt.timedelta(seconds=10)
    by_key = Counter((k, ts) for k, _, ts in h_rows)
    expected = sum(
        n for k, _, ts in t_rows for (hk, hts), n in by_key.items() if hk == k and abs(hts - ts) <= tol
    )
    assert got == expected and expected > 120_000


def test_copied_message_counts_once_for_lateness(spark):
    rows = [("t", 0, 10, EPOCH + dt.timedelta(seconds=100))] * 2000
    rows += [("t", 0, 11, EPOCH + dt.timedelta(seconds=50)), ("t", 0, 12, EPOCH + dt.timedelta(seconds=90))]
    rows += [("t", 0, 11, EPOCH + dt.timedelta(seconds=50))] * 3
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp")
    got = [(r["offset"], r["lag_seconds"]) for r in late_messages(df, block=4).collect()]
    assert got == [(11, 50.0)]


def test_latest_conditions_with_hot_warehouse(spark):
    temps = spark.createDataFrame(
        [("HOT", 70 + (i % 20), EPOCH + dt.timedelta(seconds=i % 997)) for i in range(20000)],
        "warehouse_id string, temperature int, ts timestamp",
    )
    hums = spark.createDataFrame([("HOT", 75, EPOCH)], "warehouse_id string, humidity int, ts timestamp")
    row = conditions(latest_per_warehouse(both_sensors(temps, hums))).first()
    newest = max(((i % 997), 70 + (i % 20)) for i in range(20000))
    assert row["temperature_ts"] == EPOCH + dt.timedelta(seconds=newest[0])
    assert row["temperature"] == newest[1]
    expected = "Bahaya tinggi! Barang berisiko rusak" if newest[1] > 80 else "Kelembaban tinggi, suhu aman"
    assert row["status"] == expected


def test_burst_in_one_block_is_sliced_exactly(spark):
    # Most rows fall into one hour of one warehouse, some of them at equal
    # times, with a few rows in other hours and another warehouse.
    rows = [("HOT", EPOCH + dt.timedelta(seconds=(i * 7919) % 3000, microseconds=i % 3), i % 50) for i in range(3000)]
    rows += [("HOT", EPOCH + dt.timedelta(hours=h), 100 + h) for h in (-5, 2, 3)]
    rows += [("COLD", EPOCH + dt.timedelta(minutes=m), m) for m in range(0, 300, 17)]
    rows += [("HOT", EPOCH + dt.timedelta(seconds=10), 99)] * 40
    df = spark.createDataFrame(rows, "warehouse_id string, ts timestamp, v int")
    block = F.expr("unix_micros(ts) div 3600000000")
    expected = Counter()
    for key, ts, v in rows:
        before = [bv for bk, bts, bv in rows if bk == key and bts < ts]
        expected[(key, ts, v, max(before) if before else None)] += 1
    for max_rows in (None, 1, 7, 500):
        out = prefix_max(df, ["warehouse_id"], "ts", block, "v", "prev_max", max_rows)
        # Rows at equal times count as before each other in some order, so
        # compare only rows whose time is unique within their warehouse.
        times = Counter((k, ts) for k, ts, _ in rows)
        got = Counter(
            (r["warehouse_id"], r["ts"], r["v"], r["prev_max"])
            for r in out.collect()
            if times[(r["warehouse_id"], r["ts"])] == 1
        )
        want = Counter({k: n for k, n in expected.items() if times[(k[0], k[1])] == 1})
        assert got == want, max_rows
        assert out.count() == len(rows)


def test_tasks_grow_with_the_rows(spark):
    """A task holds about as many rows in a large table as in a small one."""
    from sensorwatch.session import ROWS_PER_TASK, tasks_for

    assert tasks_for(spark, 10) == 1
    for rows in (10**7, 10**9):
        assert rows / tasks_for(spark, rows) <= ROWS_PER_TASK
