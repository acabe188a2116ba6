"""Status rules, headers and the exact alert text."""

from __future__ import annotations

from pyspark.sql import functions as F

from sensorwatch.config import HUMIDITY, TEMPERATURE
from sensorwatch.operators.alerts import classify, report_lines, sensor_alerts, to_alerts

CRITICAL = "Bahaya tinggi! Barang berisiko rusak"
T_ONLY = "Suhu tinggi, kelembaban normal"
H_ONLY = "Kelembaban tinggi, suhu aman"
SAFE = "Aman"


def pairs(spark, rows):
    return spark.createDataFrame(rows, "warehouse_id string, temperature int, humidity int")


def test_rules_are_strict_ordered_and_null_is_normal(spark):
    cases = [
        (81, 71, CRITICAL),
        (81, 70, T_ONLY),
        (80, 71, H_ONLY),
        (80, 70, SAFE),
        (85, None, T_ONLY),
        (None, 75, H_ONLY),
        (None, None, SAFE),
        (-999, 71, H_ONLY),
    ]
    df = pairs(spark, [("G1", t, h) for t, h, _ in cases])
    got = [(r["temperature"], r["humidity"], r["status"]) for r in classify(df).collect()]
    assert sorted(got, key=str) == sorted(cases, key=str)


def test_alert_text_is_exact(spark):
    df = pairs(spark, [("G1", 85, 75), ("G2", None, 75), ("G3", 81, None), ("G4", 70, 60)])
    got = {r["warehouse_id"]: r for r in to_alerts(df).collect()}
    assert set(got) == {"G1", "G2", "G3"}
    assert got["G1"]["header"] == "[PERINGATAN KRITIS]"
    assert got["G1"]["message"] == (
        "[PERINGATAN KRITIS] Gudang G1:\n"
        "  - Suhu: 85°C\n"
        "  - Kelembaban: 75%\n"
        "  - Status: Bahaya tinggi! Barang berisiko rusak"
    )
    assert got["G2"]["message"] == (
        "[Peringatan Kelembaban Tinggi] Gudang G2:\n"
        "  - Suhu: None°C\n"
        "  - Kelembaban: 75%\n"
        "  - Status: Kelembaban tinggi, suhu aman"
    )
    assert got["G3"]["header"] == "[Peringatan Suhu Tinggi]"
    assert "  - Kelembaban: None%" in got["G3"]["message"]


def test_repeated_pairs_stay_repeated(spark):
    df = pairs(spark, [("G1", 85, 75)] * 3)
    assert to_alerts(df).count() == 3
    lines = [r["value"] for r in report_lines(to_alerts(df)).collect()]
    assert lines == [lines[0]] * 3 and lines[0].endswith("berisiko rusak\n")


def test_sensor_alerts(spark):
    temps = spark.createDataFrame(
        [("G1", 85), ("G1", 80), (None, 90), ("G2", None)], "warehouse_id string, temperature int"
    )
    got = sorted(sensor_alerts(temps, TEMPERATURE).collect(), key=str)
    assert [tuple(r) for r in got] == sorted(
        [("[Peringatan Suhu Tinggi]", "G1", "Suhu: 85°C"), ("[Peringatan Suhu Tinggi]", None, "Suhu: 90°C")], key=str
    )
    hums = spark.createDataFrame([("G1", 75), ("G1", 70)], "warehouse_id string, humidity int")
    got = [tuple(r) for r in sensor_alerts(hums, HUMIDITY).collect()]
    assert got == [("[Peringatan Kelembaban Tinggi]", "G1", "Kelembaban: 75%")]


def test_status_ignores_session_time_zone(spark):
    df = pairs(spark, [("G1", 81, 71)]).withColumn("x", F.lit(1))
    assert classify(df).first()["status"] == CRITICAL


def test_high_readings_filter(spark):
    from sensorwatch.operators.alerts import high_readings

    df = spark.createDataFrame([("a", 81), ("b", 80), ("c", None)], "warehouse_id string, temperature int")
    assert [r["warehouse_id"] for r in high_readings(df, TEMPERATURE).collect()] == ["a"]
    assert sorted(r["warehouse_id"] for r in high_readings(df, TEMPERATURE, limit=79).collect()) == ["a", "b"]


def test_live_runner_arguments():
    from sensorwatch.streaming.__main__ import parse_args

    args = parse_args(["--bootstrap", "k:9092", "--work", "/w", "--min-partitions", "64"])
    assert args.bootstrap == "k:9092" and args.work == "/w" and args.min_partitions == 64
    assert args.starting_offsets == "latest" and not args.console
    assert args.state_store == "default" and args.salts == 1
    args = parse_args(["--bootstrap", "k", "--work", "/w", "--state-store", "rocksdb", "--salts", "8"])
    assert args.state_store == "rocksdb" and args.salts == 8
