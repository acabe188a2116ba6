"""Jobs that write tables, run from the command line and read back."""

from __future__ import annotations

from collections import Counter

from sensorwatch.__main__ import main
from sensorwatch.config import TEMPERATURE
from sensorwatch.plans import monitor, offsets, publish, quality


def same_rows(a, b) -> bool:
    return Counter(a.collect()) == Counter(b.collect())


def test_history_and_quarantine_hold_every_message(spark, sf0001, tmp_path):
    main(["store_readings", sf0001, "--out", str(tmp_path / "out")])
    bad = spark.read.parquet(str(tmp_path / "out" / "quarantine"))
    assert same_rows(bad, quality.quarantine_bad_messages(spark, sf0001))
    kept = spark.read.parquet(str(tmp_path / "out" / "temperature")).select("warehouse_id", "temperature", "ts")
    every = monitor.readings(spark, sf0001, TEMPERATURE)
    assert kept.exceptAll(every).count() == 0
    readable = "warehouse_id is not null and temperature is not null"
    assert same_rows(kept.where(readable), every.where(readable))


def test_published_messages_are_kept(spark, sf0001, tmp_path):
    main(["store_published_readings", sf0001, "--out", str(tmp_path / "out")])
    published = publish.published_readings(spark, sf0001)
    assert same_rows(spark.read.parquet(str(tmp_path / "out")).select(*published.columns), published)


def test_second_restart_owes_nothing(spark, sf0001, tmp_path):
    out = str(tmp_path / "out")
    main(["restart_monitor", sf0001, "--out", out])
    owed = offsets.resume_alerts(spark, sf0001)
    columns = owed.columns
    assert same_rows(spark.read.parquet(f"{out}/alerts").select(*columns), owed)
    main(["restart_monitor", sf0001, "--out", out])
    assert same_rows(spark.read.parquet(f"{out}/alerts").select(*columns), owed)


def test_report_comes_from_the_written_alerts(spark, sf0001, tmp_path):
    main(["combined_monitor", sf0001, "--out", str(tmp_path / "alerts"), "--report", str(tmp_path / "report")])
    expected = monitor.report_lines(spark.read.parquet(str(tmp_path / "alerts"))).collect()
    text = "".join(path.read_text() for path in (tmp_path / "report").glob("part-*"))
    assert len(expected) > 0 and sorted(text.splitlines()) == sorted(line for row in expected for line in (row[0] + "\n").splitlines())
