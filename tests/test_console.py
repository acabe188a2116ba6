"""The console sink prints every new alert in full (run in its own process,
since the sink writes to the JVM's standard output)."""

from __future__ import annotations

import json
import os
import subprocess
import sys
import textwrap

SCRIPT = textwrap.dedent(
    """
    import sys, tempfile
    sys.path.insert(0, {root!r})
    from sensorwatch.config import TEMPERATURE
    from sensorwatch.session import build_session
    from sensorwatch.sources import read_message_folder_stream
    from sensorwatch.streaming.monitors import start_sensor_monitor
    spark = build_session("local[2]", **{{"spark.sql.shuffle.partitions": "2"}})
    spark.sparkContext.setLogLevel("ERROR")
    q = start_sensor_monitor(read_message_folder_stream(spark, {folder!r}), TEMPERATURE,
                             checkpoint=tempfile.mkdtemp(), available_now=True)
    q.awaitTermination(120)
    spark.stop()
    """
)


def test_sensor_monitor_prints_untruncated(tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq

    folder = tmp_path / "msgs"
    folder.mkdir()
    long_id = "WH-" + "X" * 40  # made-up warehouse id, longer than the console's default cell width
    rows = [
        {"key": None, "value": json.dumps({"gudang_id": long_id, "suhu": 85}).encode(), "topic": "t",
         "partition": 0, "offset": 1, "timestamp": 0, "timestampType": 0},
        {"key": None, "value": json.dumps({"gudang_id": "G2", "suhu": 70}).encode(), "topic": "t",
         "partition": 0, "offset": 2, "timestamp": 0, "timestampType": 0},
    ]
    schema = pa.schema([("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()),
                        ("partition", pa.int32()), ("offset", pa.int64()),
                        ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32())])
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), str(folder / "part-0.parquet"))
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    out = subprocess.run(
        [sys.executable, "-c", SCRIPT.format(root=root, folder=str(folder))],
        capture_output=True, text=True, timeout=300,
    )
    assert out.returncode == 0, out.stderr[-2000:]
    assert long_id in out.stdout
    assert "Suhu: 85°C" in out.stdout and "[Peringatan Suhu Tinggi]" in out.stdout
    assert "G2" not in out.stdout
