"""Where to move goods from a warehouse that turns critical."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorwatch.config import HUMIDITY, TEMPERATURE
from sensorwatch.functions.alerts import above
from sensorwatch.operators.holding import first_holding
from sensorwatch.operators.in_force import BLOCK, conditions_in_force, unbroken
from sensorwatch.operators.joins import join_dimension
from sensorwatch.plans.exposure import HOLD
from sensorwatch.plans.monitor import readings
from sensorwatch.session import stored
from sensorwatch.sources.messages import WAREHOUSES, read_table


def relocation_targets(spark: SparkSession, data_dir: str, hold: timedelta = HOLD) -> DataFrame:
    """Each critical stretch of a registered warehouse, with the largest warehouse of its
    city that is safe as it begins: ``warehouse_id, critical_from, critical_until, target_id``.

    A warehouse is critical while both values are above their limits, and safe while
    both are known and neither is; a reading counts until the next one of its sensor, at
    most for ``hold``. A warehouse of unknown size comes last, and of equal ones the first
    id is named. ``target_id`` is null if the city is unknown or has no safe warehouse.
    """
    register = read_table(spark, data_dir, WAREHOUSES).select("warehouse_id", "city", "capacity_m2")
    hot, humid = above(F.col("temperature"), TEMPERATURE.limit), above(F.col("humidity"), HUMIDITY.limit)
    known = F.col("temperature").isNotNull() & F.col("humidity").isNotNull()
    spans = conditions_in_force(readings(spark, data_dir, TEMPERATURE), readings(spark, data_dir, HUMIDITY), hold)
    told = spans.where(known & (hot == humid)).select("warehouse_id", "from_micros", "until_micros", hot.alias("critical"))
    told = stored(join_dimension(told, register, "warehouse_id", "inner"), "critical-and-safe")

    critical = join_dimension(unbroken(told.where("critical")), register.drop("capacity_m2"), "warehouse_id", "inner")
    largest = F.struct(F.col("capacity_m2").isNull().alias("unknown"), (-F.col("capacity_m2").cast("long")).alias("size"), "warehouse_id")
    safe = told.where("NOT critical").select("city", "from_micros", "until_micros", largest.alias("target"))
    targets = first_holding(critical.select("city", F.col("from_micros").alias("at")), safe, "city", "target", BLOCK)
    return critical.withColumnRenamed("from_micros", "at").join(targets, ["city", "at"], "left").select(
        "warehouse_id",
        F.timestamp_micros("at").alias("critical_from"),
        F.timestamp_micros("until_micros").alias("critical_until"),
        F.col("target.warehouse_id").alias("target_id"),
    )
