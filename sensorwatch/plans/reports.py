"""What each device reported: a temperature and a humidity that belong together."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorwatch.config import DEFAULT, SENSORS
from sensorwatch.operators.matching import matched_pairs
from sensorwatch.operators.pairing import pair_readings
from sensorwatch.plans.monitor import readings
from sensorwatch.session import stored

MESSAGE = ("topic", "partition", "offset")
COLUMNS = ("warehouse_id", "temperature", "temperature_ts", "humidity", "humidity_ts")


def device_reports(spark: SparkSession, data_dir: str, tolerance: timedelta = DEFAULT.tolerance) -> DataFrame:
    """Readings of both sensors matched one to one, the nearest in time first.

    Every reading with a warehouse appears once: in a row with its partner of the same
    warehouse, at most ``tolerance`` away, or alone with the other sensor's columns
    null. Pairs equally far apart go by the temperature's time, then by the messages' topics,
    partitions and offsets. Copies of a message count once.
    """
    tables, ids = [], []
    # Offsets differ most, so rows sorted by them first are soon told apart.
    message = MESSAGE[::-1]
    for sensor in SENSORS:
        own = [f"{sensor.column}_{name}" for name in message]
        once = readings(spark, data_dir, sensor, MESSAGE).where("warehouse_id IS NOT NULL").dropDuplicates([*message])
        tables.append(stored(once.withColumnsRenamed(dict(zip(message, own))), f"{sensor.column}-readings"))
        ids.append(own)
    pairs = pair_readings(*tables, tolerance, keep_left=ids[0], keep_right=ids[1], bucket="bucket")
    apart = F.abs(F.unix_micros("temperature_ts") - F.unix_micros("humidity_ts"))
    order = ["apart", "temperature_ts", *ids[0][::-1], *ids[1][::-1]]
    matches = matched_pairs(pairs.withColumn("apart", apart), ids[0], [*ids[1], "bucket", "warehouse_id"], order)
    found = matches.select(*COLUMNS)
    for table, own, sensor in zip(tables, ids, SENSORS):
        alone = table.join(matches.select(*own), own, "left_anti").withColumnRenamed("ts", f"{sensor.column}_ts")
        found = found.unionByName(alone.drop(*own), allowMissingColumns=True)
    return found
