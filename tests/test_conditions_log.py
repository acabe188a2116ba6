"""The log of current conditions across segments, retries and a compaction that failed."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from sensorwatch.plans.conditions import latest_per_warehouse
from sensorwatch.streaming.conditions_log import ConditionsUpsert, newest_segment, read_current_conditions


def changes(spark, values: dict[str, int], at: int):
    rows = spark.createDataFrame([(key, value, None, at) for key, value in values.items()], "warehouse_id string, temperature int, humidity int, at long")
    return latest_per_warehouse(rows.withColumn("ts", F.timestamp_seconds("at")))


def test_reading_stays_cheap_and_a_failed_compaction_loses_nothing(spark, tmp_path):
    path, chosen, expected = str(tmp_path), random.Random(3), {}
    upsert = ConditionsUpsert(path, segment_batches=4)

    def current() -> dict[str, int]:
        return {r.warehouse_id: r.temperature for r in read_current_conditions(spark, path).collect()}

    for batch_id in range(14):
        values = {key: chosen.randrange(100) for key in chosen.sample("abcdefgh", 2)}
        if batch_id == 8:
            # What a writer leaves that stopped while it wrote the new segment's first table.
            os.makedirs(os.path.join(path, "from=8", "batch_id=7", "_temporary"))
            assert newest_segment(spark, path) == 4 and current() == expected
        upsert(changes(spark, values, batch_id), batch_id)
        if batch_id % 5 == 3:
            upsert(changes(spark, values, batch_id), batch_id)  # the batch runs again
        expected |= values
        if batch_id in (3, 4, 8, 13):
            assert current() == expected
    folders = {os.path.dirname(name) for name in read_current_conditions(spark, path).inputFiles()}
    assert newest_segment(spark, path) == 12 and len(folders) == 3


def test_a_retry_of_a_segments_first_batch(spark, tmp_path):
    upsert = ConditionsUpsert(str(tmp_path), segment_batches=1)
    for batch_id, value in enumerate((1, 2, 2, 3)):
        upsert(changes(spark, {"a": value, f"only {batch_id}": value}, batch_id), min(batch_id, 2))
    rows = {r.warehouse_id: r.temperature for r in read_current_conditions(spark, str(tmp_path)).collect()}
    assert rows == {"a": 3, "only 0": 1, "only 1": 2, "only 3": 3}
