"""Offsets of a stopped monitor: how far behind it is, and what a restart owes.

A monitor commits, per topic partition, the first offset it has not yet
processed. The latest commit of a partition is where a restart resumes; a
partition without a commit is read from its first offset.
"""

from __future__ import annotations

import json
import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorwatch.config import DEFAULT, HUMIDITY, TEMPERATURE, MonitorConfig
from sensorwatch.operators.alerts import to_alerts
from sensorwatch.operators.joins import join_dimension
from sensorwatch.operators.pairing import micros, pair_readings
from sensorwatch.plans.monitor import STATUS_ALERT_CTES_SQL, decoded_readings_sql, readings
from sensorwatch.sources.messages import (
    COMMITTED_OFFSETS,
    HUMIDITY_MESSAGES,
    TEMPERATURE_MESSAGES,
    read_messages,
    read_table,
)

PARTITION_KEY = ["topic", "partition"]


def resume_offsets(commits: DataFrame) -> DataFrame:
    """The latest commit of each partition: ``topic, partition,
    committed_offset``. One row per committed partition."""
    return commits.groupBy(*PARTITION_KEY).agg(F.max("next_offset").alias("committed_offset"))


def starting_offsets_json(commits: DataFrame, topic: str, partitions: int) -> str:
    """Kafka's ``startingOffsets`` option for a topic of ``partitions``
    partitions: the resume offset of each, or -2, the earliest offset, for one
    never committed. The option has to name them all."""
    rows = resume_offsets(commits.where(F.col("topic") == topic)).collect()
    committed = {r["partition"]: int(r["committed_offset"]) for r in rows}
    return json.dumps({topic: {str(n): committed.get(n, -2) for n in range(partitions)}})


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition with messages: its first offset, end offset (last
    plus one), latest committed offset and the lag between end and commit
    (or end and first, when never committed). Payloads are not read."""
    parts = [
        read_messages(spark, data_dir, name).select("topic", "partition", "offset")
        for name in (TEMPERATURE_MESSAGES, HUMIDITY_MESSAGES)
    ]
    extent = parts[0].unionByName(parts[1]).groupBy(*PARTITION_KEY).agg(
        F.min("offset").alias("first_offset"), (F.max("offset") + 1).alias("end_offset")
    )
    committed = resume_offsets(read_table(spark, data_dir, COMMITTED_OFFSETS))
    joined = extent.join(committed, PARTITION_KEY, "left")
    lag = F.col("end_offset") - F.coalesce(F.col("committed_offset"), F.col("first_offset"))
    return joined.select(*PARTITION_KEY, "first_offset", "end_offset", "committed_offset", lag.alias("lag"))


def _flag_new(readings_df: DataFrame, bounds: DataFrame, flag: str) -> DataFrame:
    """Mark each reading new (at or after its partition's resume offset, or
    in a partition never committed) or old. When ``bounds`` has an
    ``end_offset``, readings at or past it are left out: they belong to a
    later run."""
    joined = join_dimension(readings_df, bounds, PARTITION_KEY, "left")
    if "end_offset" in bounds.columns:
        joined = joined.where(F.col("offset") < F.col("end_offset")).drop("end_offset")
    is_new = F.col("committed_offset").isNull() | (F.col("offset") >= F.col("committed_offset"))
    return joined.withColumn(flag, is_new).drop("committed_offset", *PARTITION_KEY, "offset")


def _near_new(spark: SparkSession, data_dir: str, bounds: DataFrame, tolerance: int) -> Column:
    """Whether ``ts`` is at most ``tolerance`` microseconds outside the time
    span of the new messages. Payloads are not read for this."""
    parts = [
        read_messages(spark, data_dir, name).select(*PARTITION_KEY, "offset", "timestamp")
        for name in (TEMPERATURE_MESSAGES, HUMIDITY_MESSAGES)
    ]
    new = _flag_new(parts[0].unionByName(parts[1]), bounds, "_new").where("_new")
    time = F.unix_micros("timestamp")
    first, last = new.agg(F.min(time) - tolerance, F.max(time) + tolerance).first()
    return F.col("ts").between(*[F.timestamp_micros(F.lit(end).cast("long")) for end in (first, last)])


def owed_alerts(
    spark: SparkSession, data_dir: str, bounds: DataFrame, config: MonitorConfig = DEFAULT
) -> DataFrame:
    """Alerts of the pairs that hold at least one new reading, new meaning at
    or after the ``committed_offset`` of its partition in ``bounds`` (one row
    per partition). Old readings still serve as partners, if their time lies
    near enough to that of new ones; the scan skips the rest of the history."""
    keep = ("topic", "partition", "offset")
    near_new = _near_new(spark, data_dir, bounds, micros(config.tolerance))
    temps = _flag_new(readings(spark, data_dir, config.temperature, keep).where(near_new), bounds, "_new_t")
    hums = _flag_new(readings(spark, data_dir, config.humidity, keep).where(near_new), bounds, "_new_h")
    pairs = pair_readings(
        temps, hums, config.tolerance, config.temperature, config.humidity, ("_new_t",), ("_new_h",), config.salts
    )
    return to_alerts(pairs.where(F.col("_new_t") | F.col("_new_h")), config)


def resume_alerts(spark: SparkSession, data_dir: str, config: MonitorConfig = DEFAULT) -> DataFrame:
    """The alerts a restarted combined monitor still owes: those whose pair
    holds at least one reading at or after its partition's latest committed
    offset. Old readings still serve as partners of new ones, so these plus
    the alerts of two old readings are exactly the full monitor's alerts."""
    return owed_alerts(spark, data_dir, resume_offsets(read_table(spark, data_dir, COMMITTED_OFFSETS)), config)


COMMIT_SCHEMA = "commit_id BIGINT, topic STRING, partition INT, next_offset BIGINT, committed_at TIMESTAMP"


def _commit_log(spark: SparkSession, data_dir: str, commits_path: str) -> DataFrame:
    """The stopped monitor's commits and those of our own earlier runs."""
    log = read_table(spark, data_dir, COMMITTED_OFFSETS).select(*[c.split()[0] for c in COMMIT_SCHEMA.split(", ")])
    try:
        ours = spark.read.schema(COMMIT_SCHEMA).parquet(commits_path)
        ours.limit(1).collect()
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        return log
    return log.unionByName(ours)


def resume_and_commit(
    spark: SparkSession, data_dir: str, out_dir: str, config: MonitorConfig = DEFAULT
) -> DataFrame:
    """One restart run of the combined monitor over the message tables.

    Resumes every partition at its latest commit (the stopped monitor's or
    an earlier run's), writes the alerts owed up to a snapshot of the current
    end offsets to ``<out_dir>/alerts/commit_id=<id>``, then appends one
    commit per advanced partition to ``<out_dir>/commits``. The alerts are
    written before the commits, under the id the commits will get: a run
    that dies in between is redone with the same id and overwrites its own
    alerts, so a further restart neither loses nor repeats an alert.
    Returns the commits written. Brings one row per partition to the driver.
    """
    commits_path = os.path.join(out_dir, "commits")
    log = _commit_log(spark, data_dir, commits_path)
    resume = resume_offsets(log)
    parts = [
        read_messages(spark, data_dir, name).select("topic", "partition", "offset")
        for name in (TEMPERATURE_MESSAGES, HUMIDITY_MESSAGES)
    ]
    # A fixed snapshot of where each partition ends now; messages that land
    # later belong to the next run.
    ends_rows = parts[0].unionByName(parts[1]).groupBy(*PARTITION_KEY).agg(
        (F.max("offset") + 1).alias("end_offset")
    ).collect()
    ends = spark.createDataFrame(ends_rows, "topic STRING, partition INT, end_offset BIGINT")
    bounds = ends.join(resume, PARTITION_KEY, "left")
    last_id = log.agg(F.max("commit_id")).first()[0]
    next_id = 0 if last_id is None else last_id + 1
    owed_alerts(spark, data_dir, bounds, config).write.mode("overwrite").parquet(
        os.path.join(out_dir, "alerts", f"commit_id={next_id}")
    )
    advanced = bounds.where(F.col("committed_offset").isNull() | (F.col("end_offset") > F.col("committed_offset")))
    order = Window.orderBy("topic", "partition")  # one row per partition
    new_commits = advanced.select(
        (F.lit(next_id) + F.row_number().over(order) - 1).cast("long").alias("commit_id"),
        "topic",
        "partition",
        F.col("end_offset").alias("next_offset"),
        F.current_timestamp().alias("committed_at"),
    )
    new_commits.write.mode("append").parquet(commits_path)
    return spark.read.schema(COMMIT_SCHEMA).parquet(commits_path).where(F.col("commit_id") >= next_id)


# Reference SQL (DuckDB); see sensorwatch.plans.monitor.

CONSUMER_LAG_SQL = """
WITH m AS (
  SELECT topic, "partition", "offset" FROM temp_messages
  UNION ALL SELECT topic, "partition", "offset" FROM humidity_messages
), e AS (
  SELECT topic, "partition", min("offset") AS first_offset, max("offset") + 1 AS end_offset FROM m GROUP BY ALL
), c AS (
  SELECT topic, "partition", max(next_offset) AS committed_offset FROM committed_offsets GROUP BY ALL
)
SELECT e.topic, e."partition", first_offset, end_offset, committed_offset,
       end_offset - coalesce(committed_offset, first_offset) AS lag
FROM e LEFT JOIN c USING (topic, "partition")"""

RESUME_ALERTS_SQL = f"""
WITH c AS (
  SELECT topic, "partition", max(next_offset) AS committed_offset FROM committed_offsets GROUP BY ALL
),
temperature AS (
  SELECT d.*, c.committed_offset IS NULL OR d."offset" >= c.committed_offset AS is_new
  FROM ({decoded_readings_sql(TEMPERATURE_MESSAGES, TEMPERATURE)}) d LEFT JOIN c USING (topic, "partition")
),
humidity AS (
  SELECT d.*, c.committed_offset IS NULL OR d."offset" >= c.committed_offset AS is_new
  FROM ({decoded_readings_sql(HUMIDITY_MESSAGES, HUMIDITY)}) d LEFT JOIN c USING (topic, "partition")
),
pairs AS (
  SELECT t.warehouse_id, t.temperature, t.ts AS temperature_ts, h.humidity, h.ts AS humidity_ts
  FROM temperature t JOIN humidity h
    ON t.warehouse_id = h.warehouse_id
   AND h.ts BETWEEN t.ts - INTERVAL 10 SECOND AND t.ts + INTERVAL 10 SECOND
  WHERE t.is_new OR h.is_new
),{STATUS_ALERT_CTES_SQL}
SELECT warehouse_id, temperature, humidity, status, header, message FROM alerts"""
