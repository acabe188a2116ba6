"""Replaying a stored backlog through a streaming query in arrival order.

Reading a whole backlog as one micro-batch puts all of it into the query's
state at once, and every reading looks on time. A backfill instead cuts each
topic partition's messages, in offset order, into consecutive pieces and
runs the query once per piece from its checkpoint, as a monitor that is
stopped and restarted would see them: each run is one piece's worth of
micro-batch, and readings that arrived late stay late.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sensorwatch.session import new_work_dir
from sensorwatch.sources.messages import (
    HUMIDITY_MESSAGES,
    MESSAGE_SCHEMA,
    TEMPERATURE_MESSAGES,
    read_messages,
)
from sensorwatch.operators.alerts import ALERT_COLUMNS
from sensorwatch.streaming.monitors import (
    _ALERT_SCHEMA,
    read_batches,
    start_combined_monitor,
    start_latest_conditions,
)
from sensorwatch.streaming.conditions_log import read_current_conditions
from sensorwatch.streaming.replay import backlog_stream, write_in_time_order
from sensorwatch.streaming.runner import await_all
from sensorwatch.streaming.sinks import written

PARTITION_KEY = ["topic", "partition"]
STAGED_SCHEMA = T.StructType(MESSAGE_SCHEMA.fields + [T.StructField("piece", T.IntegerType())])


def arrival_pieces(messages: DataFrame, pieces: int) -> DataFrame:
    """Add ``piece`` (0 to ``pieces - 1``): which of ``pieces`` equal runs of
    offsets of its topic partition a message falls in. Copies of a message
    share its piece. The offset range of each partition comes from a grouped
    aggregate with one row per topic partition, which is broadcast: its size
    is bounded by the number of partitions, not by the messages."""
    if pieces < 1:
        raise ValueError(f"pieces must be at least 1: {pieces}")
    extent = messages.groupBy(*PARTITION_KEY).agg(F.min("offset").alias("_lo"), F.max("offset").alias("_hi"))
    marked = messages.join(F.broadcast(extent), PARTITION_KEY, "inner")
    piece = F.floor((F.col("offset") - F.col("_lo")) * F.lit(pieces) / (F.col("_hi") - F.col("_lo") + F.lit(1)))
    return marked.withColumn("piece", piece.cast("int")).drop("_lo", "_hi")


def pieces_of_size(messages: DataFrame, size: int) -> int:
    """Into how many pieces to cut so that each takes at most ``size`` offsets of a partition."""
    extent = messages.groupBy(*PARTITION_KEY).agg((F.max("offset") - F.min("offset") + 1).alias("n"))
    return max(1, -(-(extent.agg(F.max("n")).first()[0] or 0) // size))


def stage_pieces(marked: DataFrame, folder: str) -> None:
    """Write every piece in one job, into one folder per piece, so each
    piece can later be read without scanning the others. Replaces what an
    unfinished earlier attempt left in ``folder``."""
    rows = marked.select(*[f.name for f in MESSAGE_SCHEMA.fields], "piece")
    rows.write.mode("overwrite").partitionBy("piece").parquet(folder)


def release_piece(spark: SparkSession, staged: str, piece: int, folder: str) -> None:
    """Copy one staged piece into its folder under the stream's ``folder``;
    the read prunes to that piece's folder. Replaces an unfinished earlier
    copy, which no run has read yet."""
    rows = spark.read.schema(STAGED_SCHEMA).parquet(staged).where(F.col("piece") == piece)
    write_in_time_order(rows.drop("piece"), os.path.join(folder, f"piece-{piece:05d}"))


def backfill(
    spark: SparkSession,
    temperature_messages: DataFrame,
    humidity_messages: DataFrame,
    work: str,
    pieces: int,
    start: Callable[[DataFrame, DataFrame], StreamingQuery],
    timeout_s: float | None = None,
) -> None:
    """Run ``start(temperature_stream, humidity_stream)`` once per piece of
    both backlogs, in arrival order. ``start`` must start an
    ``availableNow`` query with a fixed checkpoint, so each run resumes
    where the previous one stopped and reads only the new piece. The
    backlogs are read twice in all: once to stage the pieces, once as each
    piece is released.

    Called again with the same ``work`` after a failure, it goes on where
    it stopped: finished stagings and released pieces are kept (a piece is
    released only once, so the stream never sees its rows twice), and each
    run resumes from the query's checkpoint. The backlogs and ``pieces``
    must be the same as before."""
    names = ("temperature", "humidity")
    staged = [os.path.join(work, "staged", name) for name in names]
    folders = [os.path.join(work, "backlog", name) for name in names]
    for messages, folder in zip((temperature_messages, humidity_messages), staged):
        if not written(spark, folder):
            stage_pieces(arrival_pieces(messages, pieces), folder)
    released = [
        all(written(spark, os.path.join(folder, f"piece-{piece:05d}")) for folder in folders)
        for piece in range(pieces)
    ]
    for piece in range(pieces):
        if released[piece] and piece + 1 < pieces and released[piece + 1]:
            # Released by an earlier call; the run of a later released piece
            # reads whatever of it the query has not processed.
            continue
        for source, folder in zip(staged, folders):
            if not written(spark, os.path.join(folder, f"piece-{piece:05d}")):
                release_piece(spark, source, piece, folder)
        await_all([start(backlog_stream(spark, folders[0]), backlog_stream(spark, folders[1]))], timeout_s)


def latest_conditions_backfill(spark: SparkSession, data_dir: str, pieces: int = 4) -> DataFrame:
    """The current-conditions table after replaying both message tables
    through the streaming upsert in ``pieces`` runs, in arrival order: a
    reading that arrives after a newer one of its warehouse must not replace
    it, so the table ends as the latest reading by time decides."""
    work = new_work_dir(spark, "latest_conditions_backfill")
    checkpoint, path = os.path.join(work, "checkpoint"), os.path.join(work, "conditions")

    def start(temps: DataFrame, hums: DataFrame) -> StreamingQuery:
        return start_latest_conditions(temps, hums, checkpoint, path, available_now=True)

    backfill(
        spark,
        read_messages(spark, data_dir, TEMPERATURE_MESSAGES),
        read_messages(spark, data_dir, HUMIDITY_MESSAGES),
        work,
        pieces,
        start,
    )
    return read_current_conditions(spark, path)


def combined_monitor_backfill(spark: SparkSession, data_dir: str, pieces: int = 4) -> DataFrame:
    """The combined monitor's alerts after replaying both message tables in
    ``pieces`` runs, in arrival order. Each run resumes the join state and
    the watermark of the one before, so a pair is reported exactly once,
    and a reading that arrives later than the watermark allows can be
    dropped, as in a monitor that was stopped and restarted; the batch
    monitor (``combined_monitor``) reports every pair regardless."""
    work = new_work_dir(spark, "combined_monitor_backfill")
    checkpoint, alerts = os.path.join(work, "checkpoint"), os.path.join(work, "alerts")

    def start(temps: DataFrame, hums: DataFrame) -> StreamingQuery:
        return start_combined_monitor(temps, hums, checkpoint, alerts_path=alerts, available_now=True)

    backfill(
        spark,
        read_messages(spark, data_dir, TEMPERATURE_MESSAGES),
        read_messages(spark, data_dir, HUMIDITY_MESSAGES),
        work,
        pieces,
        start,
    )
    return read_batches(spark, alerts, _ALERT_SCHEMA).select(*ALERT_COLUMNS)
