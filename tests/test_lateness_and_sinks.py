"""Blocked running maximum against a brute force; report and history sinks;
plan shape checks."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import os
import random

from pyspark.sql import functions as F

from sensorwatch.operators.lateness import late_messages
from sensorwatch.plans import monitor, offsets, quality
from sensorwatch.operators.joins import join_dimension, measured_bytes

EPOCH = dt.datetime(2025, 5, 1)


def test_late_messages_match_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for part in range(3):
        t = 0
        for off in range(200):
            t += rng.randint(0, 10)
            ts = t - (rng.randint(16, 400) if rng.random() < 0.1 else rng.randint(0, 14))
            rows.append(("topic", part, 1000 + off, EPOCH + dt.timedelta(seconds=ts)))
            if rng.random() < 0.05:  # a replayed copy
                rows.append(rows[-1])
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp")
    expected = set()
    distinct = sorted(set(rows), key=lambda r: (r[1], r[2]))
    for part in range(3):
        best = None
        for _, p, off, ts in (r for r in distinct if r[1] == part):
            if best is not None and (best - ts) > dt.timedelta(seconds=15):
                expected.add((p, off, ts, (best - ts).total_seconds()))
            best = ts if best is None else max(best, ts)
    for block in (7, 64, 1 << 16):  # block edges must not change the answer
        got = {
            (r["partition"], r["offset"], r["timestamp"], round(r["lag_seconds"], 6))
            for r in late_messages(df, block=block).collect()
        }
        assert got == {(p, o, t, round(s, 6)) for p, o, t, s in expected}
    assert expected


def test_report_files_hold_exact_blocks(spark, sf0001, tmp_path):
    alerts = monitor.combined_monitor(spark, sf0001)
    path = str(tmp_path / "report")
    monitor.write_report(alerts, path)
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read() for f in os.listdir(path) if f.endswith(".txt"))
    messages = [r["message"] for r in alerts.collect()]
    assert text.count("\n\n") == len(messages) > 0
    assert sorted(b for b in text.split("\n\n") if b) == sorted(messages)
    # An empty input adds no text.
    monitor.write_report(alerts.where(F.lit(False)), path)
    again = "".join(open(os.path.join(path, f), encoding="utf-8").read() for f in os.listdir(path) if f.endswith(".txt"))
    assert again == text


def test_typed_history_round_trips(spark, sf0001, tmp_path):
    readings = monitor.decode_temperature(spark, sf0001)
    path = str(tmp_path / "history")
    monitor.write_readings(readings, path)
    back = spark.read.parquet(path).select("warehouse_id", "temperature", "ts")
    assert back.exceptAll(readings).count() == 0 and readings.exceptAll(back).count() == 0


def test_quarantine_split_partitions_messages(spark, sf0001, tmp_path):
    msgs = quality.all_messages(spark, sf0001).where(F.col("topic") == "sensor-suhu-gudang")
    from sensorwatch.config import TEMPERATURE

    good, bad = quality.split_malformed(msgs, TEMPERATURE)
    assert good.count() + quality.with_malformed_reason(msgs, TEMPERATURE).where("reason IS NOT NULL").count() == msgs.count()
    assert bad.count() > 0


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_consumer_lag_reads_only_offsets(spark, sf0001):
    plan = plan_text(offsets.consumer_lag(spark, sf0001))
    assert plan.count("ReadSchema: struct<topic:string,partition:int,offset:bigint>") == 2


def test_alert_plan_pushes_no_python_and_prunes_columns(spark, sf0001):
    df = monitor.combined_monitor(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for bad in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "NestedLoopJoin"):
        assert bad not in plan
    # The scans read the payload and the time, not keys, offsets or partitions.
    assert "ReadSchema: struct<value:binary,timestamp:timestamp>" in plan


def test_dimension_join_broadcasts_only_small_tables(spark):
    facts = spark.range(100).withColumn("k", F.col("id") % 3)
    dim = spark.createDataFrame([(0, "a"), (1, "b")], "k long, name string")
    assert measured_bytes(dim) > 0
    small = join_dimension(facts, dim, "k", "left", max_broadcast_bytes=1 << 20)
    assert "BroadcastHashJoin" in plan_text(small)
    big = join_dimension(facts, dim, "k", "left", max_broadcast_bytes=1)
    assert small.count() == big.count() == 100


def test_quarantine_and_decode_writes_both_tables(spark, sf0001, tmp_path):
    from sensorwatch.config import TEMPERATURE
    from sensorwatch.sources.messages import read_messages

    msgs = read_messages(spark, sf0001, "temp_messages")
    quarantine, history = str(tmp_path / "quarantine"), str(tmp_path / "readings")
    quality.quarantine_and_decode(msgs, TEMPERATURE, quarantine, history)
    bad = spark.read.parquet(quarantine)
    good = spark.read.parquet(history)
    reasons = {r["reason"] for r in bad.select("reason").distinct().collect()}
    assert reasons == {"unparsable", "bad_type"}
    distinct_bad = bad.count()
    assert distinct_bad == bad.dropDuplicates(["topic", "partition", "offset"]).count()
    # Every message row is either decoded or (one copy of it) quarantined.
    flagged_rows = quality.with_malformed_reason(msgs, TEMPERATURE).where("reason IS NOT NULL").count()
    assert good.count() + flagged_rows == msgs.count()
    assert good.columns == ["warehouse_id", "temperature", "ts"]
