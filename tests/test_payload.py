"""Decoding and validation of JSON payloads, including malformed ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sensorwatch.config import HUMIDITY, TEMPERATURE
from sensorwatch.functions.payload import malformed_reason
from sensorwatch.sources.messages import decode_readings

# (payload, warehouse_id, temperature, malformed reason); made-up messages.
CASES = [
    ('{"gudang_id":"G1","suhu":85}', "G1", 85, None),
    ('{"gudang_id":"G1","suhu":85,"x":1}', "G1", 85, None),
    ('{"suhu":85,"gudang_id":"G1"}', "G1", 85, None),
    ('{"gudang_id":"G1"}', "G1", None, None),
    ('{"gudang_id":"G1","suhu":null}', "G1", None, None),
    ('{"gudang_id":"G1","SUHU":85}', "G1", None, None),
    ('{"suhu":85}', None, 85, None),
    ('{"gudang_id":null,"suhu":85}', None, 85, None),
    ('{"gudang_id":7,"suhu":85}', "7", 85, None),
    ('{"gudang_id":"G1","suhu":-999}', "G1", -999, None),
    ('{"gudang_id":" g1\\u2011x\\u200b ","suhu":1}', " g1‑x​ ", 1, None),
    ('{"gudang_id":"G1","suhu":-2147483648}', "G1", -2147483648, None),
    ('{"gudang_id":"G1","suhu":"85"}', "G1", None, "bad_type"),
    ('{"gudang_id":"G1","suhu":85.5}', "G1", None, "bad_type"),
    ('{"gudang_id":"G1","suhu":85.0}', "G1", None, "bad_type"),
    ('{"gudang_id":"G1","suhu":3000000000}', "G1", None, "bad_type"),
    ('{"gudang_id":"G1","suhu":2147483648}', "G1", None, "bad_type"),
    ('{"gudang_id":true,"suhu":85}', "true", 85, "bad_type"),
    ('{"gudang_id":{"a":1},"suhu":85}', '{"a":1}', 85, "bad_type"),
    ('{"gudang_id":"true","suhu":85}', "true", 85, None),
    ('{"gudang_id":"G1","suhu":', None, None, "unparsable"),
    ('[{"gudang_id":"G1","suhu":85}]', None, None, "unparsable"),
    ('{"gudang_id":"G1","suhu":85} xyz', None, None, "unparsable"),
    ('{"gudang_id":"G1","suhu":85}{"gudang_id":"G2"}', None, None, "unparsable"),
    ('{"gudang_id":"G1","suhu":85}}', None, None, "unparsable"),
    ('{"gudang_id":"G1","suhu":85},"x":1', None, None, "unparsable"),
    ('null,"body":{"gudang_id":"G1","suhu":85}', None, None, "unparsable"),
    ('{"gudang_id":"G1","suhu":85},{"gudang_id":"G2","suhu":86}', None, None, "unparsable"),
    ('{"gudang_id":"G1","suhu":85}],"framed":[{"_mark":"1"},{"gudang_id":"G2","suhu":85}', None, None, "unparsable"),
    ('{"gudang_id":"G1","suhu":85,"_mark":[1]}', "G1", 85, None),
    ("{'gudang_id':'G1','suhu':85}", None, None, "unparsable"),
    ("oops", None, None, "unparsable"),
    ("null", None, None, "unparsable"),
    ("\x00\x00\x00", None, None, "unparsable"),
    ("<t>85</t>", None, None, "unparsable"),
    ("{}", None, None, None),
    ("", None, None, None),
    (None, None, None, None),
]


@pytest.fixture(scope="module")
def messages(spark):
    rows = [(i, None if p is None else p.encode("utf-8")) for i, (p, *_rest) in enumerate(CASES)]
    return spark.createDataFrame(rows, "id int, value binary").withColumn("timestamp", F.current_timestamp())


def test_decode_keeps_every_row_and_types_fields(messages):
    got = {
        r["id"]: (r["warehouse_id"], r["temperature"])
        for r in decode_readings(messages, TEMPERATURE, keep=("id",)).collect()
    }
    assert len(got) == len(CASES)
    for i, (payload, key, value, _) in enumerate(CASES):
        assert got[i] == (key, value), payload


def test_malformed_reason(messages):
    got = {r["id"]: r["reason"] for r in messages.select("id", malformed_reason(TEMPERATURE).alias("reason")).collect()}
    for i, (payload, _, _, reason) in enumerate(CASES):
        assert got[i] == reason, payload


def test_humidity_uses_its_own_field(spark):
    df = spark.createDataFrame(
        [(b'{"gudang_id":"G2","kelembaban":75}',), (b'{"gudang_id":"G2","suhu":75}',), (b'{"gudang_id":"G2","KELEMBABAN":75}',)],
        "value binary",
    ).withColumn("timestamp", F.current_timestamp())
    got = [r["humidity"] for r in decode_readings(df, HUMIDITY).collect()]
    assert sorted(got, key=lambda v: (v is None, v)) == [75, None, None]


def test_processing_time_is_one_value_per_batch(spark, messages):
    import datetime as dt

    before = dt.datetime.now()
    rows = decode_readings(messages, TEMPERATURE, time=None).collect()
    after = dt.datetime.now()
    stamps = {r["ts"] for r in rows}
    assert len(stamps) == 1
    (stamp,) = stamps
    assert before - dt.timedelta(seconds=1) <= stamp <= after + dt.timedelta(seconds=1)


def test_generated_payloads_agree_with_reference_sql(spark, tmp_path):
    """Spark's decoding and validation against DuckDB's reference SQL on
    generated payloads: random fields, value types, truncation and padding."""
    import json
    import random

    import pyarrow as pa
    import pyarrow.parquet as pq

    from helpers import assert_same_bag, duckdb_rows
    from sensorwatch.plans import monitor, quality

    rng = random.Random(11)
    value_kinds = [
        lambda: rng.randint(-1000, 1000),
        lambda: rng.choice([2**31 - 1, -(2**31), 2**31, 3_000_000_000, -(2**40)]),
        lambda: round(rng.uniform(-100, 100), 2),
        lambda: str(rng.randint(0, 99)),
        lambda: rng.choice(["WH-1", " wh-2", "WH‑3​", "", 'a"b', "back\\slash"]),
        lambda: rng.choice([True, False]),
        lambda: None,
        lambda: {"a": 1},
        lambda: [1, 2],
    ]
    payloads = []
    for _ in range(400):
        obj = {k: rng.choice(value_kinds)() for k in rng.sample(["gudang_id", "suhu", "SUHU", "note"], rng.randint(0, 4))}
        text = json.dumps(obj, ensure_ascii=rng.random() < 0.5)
        roll = rng.random()
        if roll < 0.1:
            text = text[: rng.randint(0, len(text))]
        elif roll < 0.15:
            text = " " + text + "\n"
        elif roll < 0.2:
            text = json.dumps([obj])
        payloads.append(text.encode("utf-8"))
    table = pa.table(
        {
            "key": pa.array([None] * len(payloads), pa.binary()),
            "value": pa.array(payloads, pa.binary()),
            "topic": ["sensor-suhu-gudang"] * len(payloads),
            "partition": pa.array([0] * len(payloads), pa.int32()),
            "offset": pa.array(range(len(payloads)), pa.int64()),
            "timestamp": pa.array([0] * len(payloads), pa.timestamp("us", tz="UTC")),
            "timestampType": pa.array([0] * len(payloads), pa.int32()),
        }
    )
    folder = tmp_path / "data"
    folder.mkdir()
    pq.write_table(table, str(folder / "temp_messages.parquet"))
    pq.write_table(table.slice(0, 0), str(folder / "humidity_messages.parquet"))
    data = str(folder)
    assert_same_bag(
        monitor.decode_temperature(spark, data).collect(), duckdb_rows(data, monitor.DECODE_TEMPERATURE_SQL), "decode"
    )
    assert_same_bag(
        quality.quarantine_bad_messages(spark, data).collect(),
        duckdb_rows(data, quality.QUARANTINE_BAD_MESSAGES_SQL),
        "quarantine",
    )
