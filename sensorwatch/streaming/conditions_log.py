"""The current-conditions table, kept as a log that a stream upserts into.

Each micro-batch adds a folder with the warehouses it changed, and a warehouse's
newest row counts. The log is cut into segments of a fixed number of batches. A segment
begins with the whole table as the one before left it, so a reader needs the newest segment only:

    from=0/batch_id=0 ... from=0/batch_id=99
    from=100/batch_id=99 (the table after batch 99), from=100/batch_id=100 ...

A segment is read once its first table is complete. Until then, and if writing it
fails, readers stay with the one before, which nothing changes any more. Older
segments are never read again and may be deleted by whoever owns the folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorwatch.config import DEFAULT, MonitorConfig
from sensorwatch.plans.conditions import conditions
from sensorwatch.streaming.sinks import subfolders, written

SEGMENT_BATCHES = 100


def _batch_folder(path: str, segment: int, batch_id: int) -> str:
    return os.path.join(path, f"from={segment}", f"batch_id={batch_id}")


def newest_segment(spark: SparkSession, path: str) -> int | None:
    """The first batch id of the newest segment that can be read."""
    starts = sorted(int(name.removeprefix("from=")) for name in subfolders(spark, path) if name.startswith("from="))
    return next((start for start in reversed(starts) if start == starts[0] or written(spark, _batch_folder(path, start, start - 1))), None)


def _newest_rows(spark: SparkSession, path: str, segment: int) -> DataFrame:
    log = spark.read.parquet(os.path.join(path, f"from={segment}"))
    columns = [c for c in log.columns if c != "batch_id"]
    newest = F.max_by(F.struct(*columns), F.col("batch_id"))
    return log.groupBy("warehouse_id").agg(newest.alias("_row")).select("_row.*")


def read_current_conditions(spark: SparkSession, path: str) -> DataFrame:
    """The current-conditions table: each warehouse's row from the latest
    batch that changed it."""
    segment = newest_segment(spark, path)
    if segment is None:
        raise FileNotFoundError(path)
    return _newest_rows(spark, path, segment)


class ConditionsUpsert:
    """``foreachBatch`` handler that upserts current conditions.

    The streaming aggregation emits, per micro-batch, the warehouses whose
    latest reading changed, with their new latest values. A batch that runs again
    after a failure overwrites its own folder. One stream writes to a ``path``.
    """

    def __init__(self, path: str, config: MonitorConfig = DEFAULT, segment_batches: int = SEGMENT_BATCHES):
        self.path = path
        self.config = config
        self.segment_batches = segment_batches

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if not batch.isEmpty():
                segment = self._segment(batch.sparkSession, batch_id)
                conditions(batch, self.config).write.mode("overwrite").parquet(_batch_folder(self.path, segment, batch_id))
        finally:
            batch.unpersist()

    def _segment(self, spark: SparkSession, batch_id: int) -> int:
        """The segment of a batch, begun with the table so far if the last one is full."""
        newest = newest_segment(spark, self.path)
        if newest is None:
            return batch_id
        if batch_id - newest < self.segment_batches:
            return newest
        _newest_rows(spark, self.path, newest).write.mode("overwrite").parquet(_batch_folder(self.path, batch_id, batch_id - 1))
        return batch_id
