"""Message sources and decoding.

Messages have the row shape of Spark's Kafka source. They come from a live
topic, from replay files in that shape (batch or stream), or from any
DataFrame with a binary ``value`` and a ``timestamp``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorwatch.config import Sensor
from sensorwatch.functions.payload import parse_payload

# Row shape of a message as Spark's Kafka source delivers it.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Names of the replay tables of the two topics and of the registers.
TEMPERATURE_MESSAGES = "temp_messages"
HUMIDITY_MESSAGES = "humidity_messages"
WAREHOUSES = "warehouses"
COMMITTED_OFFSETS = "committed_offsets"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A stored table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_messages(spark: SparkSession, data_dir: str, name: str, spread: bool = False) -> DataFrame:
    """A replay table of one topic, as a batch DataFrame of messages. Jobs
    that parse payloads pass ``spread`` (see :func:`spread_scan`)."""
    messages = spark.read.schema(MESSAGE_SCHEMA).parquet(table_path(data_dir, name))
    return spread_scan(messages) if spread else messages


def spread_scan(df: DataFrame) -> DataFrame:
    """Give a scan at least one partition per core.

    Payload parsing is CPU-bound and runs where the scan runs. A table
    stored as a few large row groups is read by a few tasks only, so it is
    dealt out round-robin to all cores first. A large table already has
    more splits than cores and is left as it is, without a shuffle.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without an RDD view (Spark Connect) plan scans on the server.
        return df
    return df if splits >= cores else df.repartition(cores)


def path_kind(spark: SparkSession, path: str) -> str | None:
    """``folder``, ``file`` or null if nothing is there, in whatever store the path lies."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not store.exists(hadoop_path):
        return None
    return "folder" if store.getFileStatus(hadoop_path).isDirectory() else "file"


def read_message_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """A replay table of one topic as a stream.

    The table is a folder of Parquet files, or one file, which is picked out
    of ``data_dir`` by name since a file stream reads a directory. New files
    that match are picked up as they land; a table that doesn't exist raises
    an error. A replay of a few large files is read by a few tasks;
    ``partitions`` deals each micro-batch out to that many tasks before the
    payloads are parsed. (A Kafka source does the same with its
    ``minPartitions`` option.)
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(data_dir, name)
    kind = path_kind(spark, path)
    if kind is None:
        raise FileNotFoundError(path)
    if kind == "folder":
        stream = reader.parquet(path)
    else:
        stream = reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
    return stream.repartition(partitions) if partitions else stream


def read_message_folder_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Every Parquet file of a folder of messages as a stream."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def read_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "latest",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Subscribe to a Kafka topic as a stream.

    ``starting_offsets`` is ``latest``, ``earliest`` or Kafka's JSON form
    with an offset per partition (see :func:`sensorwatch.plans.offsets.starting_offsets_json`).
    Needs the ``spark-sql-kafka-0-10`` package for the running Spark version.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    for key, val in (options or {}).items():
        reader = reader.option(key, val)
    return reader.load()


def decode_readings(
    messages: DataFrame,
    sensor: Sensor,
    time: Column | str | None = "timestamp",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Typed readings ``warehouse_id, <sensor.column>, ts`` from messages.

    One row per message, none dropped. The payload is parsed with the
    declared schema (see :func:`sensorwatch.functions.payload.parse_payload`).
    ``time`` is the event time: the message timestamp by default, any column
    expression, or ``None`` for the processing time of the batch. ``keep``
    carries message columns through, such as ``topic``, ``partition`` and
    ``offset``.
    """
    payload = parse_payload(sensor)
    if time is None:
        ts = F.current_timestamp()
    elif isinstance(time, str):
        ts = F.col(time)
    else:
        ts = time
    parsed = messages.select(payload.alias("_payload"), ts.cast("timestamp").alias("ts"), *keep)
    fields = F.struct(
        F.col("_payload").getField(sensor.key_field).alias("warehouse_id"),
        F.col("_payload").getField(sensor.value_field).alias(sensor.column),
    )
    # Only parsed fields go through a generator (see computed_once), so a time filter reaches the scan.
    return parsed.select(F.inline(F.array(fields)), "ts", *keep)


def computed_once(df: DataFrame) -> DataFrame:
    """The same rows, handed out through a one-row generator.

    The optimizer pushes a filter below the projection that computes the
    columns it tests, copying their expressions into it, down to the scan
    and past any repartition. For an expensive expression such as parsing a
    payload, that evaluates it twice, the first time where the scan is. A
    filter cannot be pushed below a generator, so behind this each column is
    computed once, where the projection runs.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
