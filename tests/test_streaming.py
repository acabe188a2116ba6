"""Streaming monitors: late data, restarts, and stream-equals-batch."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

from sensorwatch.config import HUMIDITY, TEMPERATURE
from sensorwatch.operators.alerts import to_alerts
from sensorwatch.operators.pairing import pair_readings
from sensorwatch.sources.messages import decode_readings

EPOCH = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
ARROW_SCHEMA = pa.schema(
    [
        ("key", pa.binary()),
        ("value", pa.binary()),
        ("topic", pa.string()),
        ("partition", pa.int32()),
        ("offset", pa.int64()),
        ("timestamp", pa.timestamp("us", tz="UTC")),
        ("timestampType", pa.int32()),
    ]
)
_offsets = Counter()


def write_batch(folder: str, sensor, rows, seq: int) -> None:
    """One Parquet file of made-up sensor messages: (warehouse, value, seconds)."""
    os.makedirs(folder, exist_ok=True)
    data = []
    for key, value, secs in rows:
        _offsets[sensor.topic] += 1
        payload = json.dumps({sensor.key_field: key, sensor.value_field: value}).encode()
        data.append((None, payload, sensor.topic, 0, _offsets[sensor.topic], EPOCH + dt.timedelta(seconds=secs), 0))
    table = pa.Table.from_pylist([dict(zip(ARROW_SCHEMA.names, r)) for r in data], schema=ARROW_SCHEMA)
    path = os.path.join(folder, f"part-{seq:04d}.parquet")
    pq.write_table(table, path)
    stamp = 1_700_000_000 + seq * 10
    os.utime(path, (stamp, stamp))


def test_monitor_backfill_reports_a_subset_and_all_first_piece_pairs(spark, sf001):
    """The combined monitor run as a backfill in four pieces never adds or
    repeats an alert, and reports every alert whose two readings both
    arrived in the first piece, before any watermark existed."""
    from sensorwatch.plans.monitor import combined_alerts
    from sensorwatch.streaming import backfill

    got = Counter(tuple(r) for r in backfill.combined_monitor_backfill(spark, sf001).collect())
    batch = Counter(tuple(r) for r in combined_alerts(spark, sf001).collect())
    assert got and not (got - batch)

    sides = []
    for name, sensor in (("temp_messages", TEMPERATURE), ("humidity_messages", HUMIDITY)):
        pieces = backfill.arrival_pieces(spark.read.parquet(os.path.join(sf001, f"{name}.parquet")), 4)
        sides.append(decode_readings(pieces.where("piece = 0"), sensor))
    early = Counter(tuple(r) for r in to_alerts(pair_readings(sides[0], sides[1])).collect())
    assert early and not (early - got)


def test_arrival_pieces_edge_cases(spark):
    import pytest

    from sensorwatch.streaming import backfill

    rows = [("t", 0, 5), ("t", 0, 5), ("t", 0, 6), ("t", 0, 9), ("t", 1, 100), ("h", 0, 0), ("h", 0, 3)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long")
    got = sorted(tuple(r) for r in backfill.arrival_pieces(df, 2).collect())
    # Offsets 5..9 split at 7.5; a one-message partition is piece 0; copies share a piece.
    assert got == sorted(
        [("t", 0, 5, 0), ("t", 0, 5, 0), ("t", 0, 6, 0), ("t", 0, 9, 1), ("t", 1, 100, 0), ("h", 0, 0, 0), ("h", 0, 3, 1)]
    )
    assert {r["piece"] for r in backfill.arrival_pieces(df, 1).collect()} == {0}
    with pytest.raises(ValueError):
        backfill.arrival_pieces(df, 0)
