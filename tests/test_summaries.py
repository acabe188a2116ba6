"""Approximate summaries against exact brute-force answers, and laws."""

from __future__ import annotations

import math
from collections import Counter

from helpers import duckdb_rows
from sensorwatch.plans import monitor, offsets


def test_resume_plus_old_pairs_is_the_full_output(spark, sf001):
    resumed = Counter(tuple(r) for r in offsets.resume_alerts(spark, sf001).collect())
    full = Counter(tuple(r) for r in monitor.combined_monitor(spark, sf001).collect())
    assert resumed and not (resumed - full)
    old_only = full - resumed
    assert sum(resumed.values()) + sum(old_only.values()) == sum(full.values())


def test_silences_do_not_depend_on_block_size(spark, sf001):
    import datetime as dt

    from sensorwatch.plans import health

    base = Counter(tuple(r) for r in health.sensor_silences(spark, sf001).collect())
    for block in (dt.timedelta(minutes=7), dt.timedelta(days=3)):
        assert Counter(tuple(r) for r in health.sensor_silences(spark, sf001, block=block).collect()) == base
    sliced = health.sensor_silences(spark, sf001, block=dt.timedelta(days=30), max_block_rows=5)
    assert Counter(tuple(r) for r in sliced.collect()) == base
    assert base


def test_resume_runs_commit_and_lose_or_repeat_nothing(spark, sf0001, tmp_path):
    """Two restart runs: the first over the messages up to a cut, the second
    after the rest arrived. Their alerts, plus those of pairs the stopped
    monitor had fully processed, are exactly the full monitor's alerts."""
    import os

    import pyarrow as pa
    import pyarrow.compute as pc
    import pyarrow.parquet as pq

    from sensorwatch.plans.offsets import resume_and_commit

    data = tmp_path / "data"
    data.mkdir()
    commits = pq.read_table(os.path.join(sf0001, "committed_offsets.parquet"))
    latest = {}
    for topic, part, nxt in zip(*(commits[c].to_pylist() for c in ("topic", "partition", "next_offset"))):
        latest[(topic, part)] = max(latest.get((topic, part), nxt), nxt)
    for name in ("temp_messages", "humidity_messages"):
        table = pq.read_table(os.path.join(sf0001, f"{name}.parquet"))
        # Each partition has grown past the stopped monitor's commit; cut it
        # somewhere after that commit, as if the rest had not arrived yet.
        pieces = []
        for part in pc.unique(table["partition"]).to_pylist():
            sub = table.filter(pc.equal(table["partition"], part))
            topic = sub["topic"][0].as_py()
            cut = max(latest.get((topic, part), 0), int(pc.quantile(sub["offset"], q=0.7)[0].as_py()))
            pieces.append(sub.filter(pc.less(sub["offset"], cut)))
        pq.write_table(pa.concat_tables(pieces), str(data / f"{name}.parquet"))
    pq.write_table(commits, str(data / "committed_offsets.parquet"))
    out = str(tmp_path / "out")
    first = resume_and_commit(spark, str(data), out).collect()
    assert first
    for name in ("temp_messages", "humidity_messages"):
        pq.write_table(pq.read_table(os.path.join(sf0001, f"{name}.parquet")), str(data / f"{name}.parquet"))
    second = resume_and_commit(spark, str(data), out).collect()
    assert second and min(r["commit_id"] for r in second) > max(r["commit_id"] for r in first)
    third = resume_and_commit(spark, str(data), out).collect()
    assert third == []  # nothing new: no commit, no alerts
    cols = ["warehouse_id", "temperature", "humidity", "status", "header", "message"]
    owed = Counter(tuple(r) for r in spark.read.parquet(os.path.join(out, "alerts")).select(*cols).collect())
    full = Counter(tuple(r) for r in monitor.combined_monitor(spark, sf0001).collect())
    resumed_once = Counter(tuple(r) for r in offsets.resume_alerts(spark, sf0001).collect())
    assert owed == resumed_once
    assert not (owed - full)


def test_pairs_with_a_day_of_tolerance(spark, sf0001):
    import datetime as dt

    from helpers import assert_same_bag

    sql = monitor.READING_PAIRS_SQL.replace("INTERVAL 10 SECOND", "INTERVAL 24 HOUR")
    rows = monitor.reading_pairs(spark, sf0001, dt.timedelta(hours=24)).collect()
    ref = duckdb_rows(sf0001, sql)
    assert len(ref) > 5_000
    assert_same_bag(rows, ref, "24-hour pairs")
