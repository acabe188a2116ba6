"""Session settings and the shared work folder.

Jobs that stream or cut lineage need a folder that every executor and the
driver can reach. On a cluster that is the folder the cluster names in
``spark.checkpoint.dir``; only a local session may fall back to a fresh
temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
ROWS_PER_TASK = 1 << 18


def build_session(master: str | None = None, app_name: str = "sensorwatch", **conf: str) -> SparkSession:
    """A session with the settings the jobs expect: UTC times, adaptive query
    execution with skew-join splitting, and no web UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
    }
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the session's checkpoint folder if
    one was set in code). When neither is set, a local session gets a new
    temporary folder, made its checkpoint folder so that later jobs reuse it;
    a cluster session raises, since a folder on the driver's disk is not
    visible to executors.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_DIR_CONF) or sc.getCheckpointDir()
    if root:
        return root
    if not (sc.master or "").startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_DIR_CONF} to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="sensorwatch-"))
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the checkpoint root for one run of a job."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def tasks_for(spark: SparkSession, rows: int) -> int:
    """How many tasks to deal ``rows`` out to, so that none holds many more than ``ROWS_PER_TASK``.

    Messages take a tenth of their memory in files and shuffles, so Spark, which goes by
    those bytes, gives a task more of them the more there are.
    """
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")) if rows > ROWS_PER_TASK else 1, -(-rows // ROWS_PER_TASK))


def stored(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written once under the checkpoint root and read back, so that
    later steps neither repeat the work nor depend on the executors that did it."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
