"""How long goods were exposed to heat and damp."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorwatch.config import HUMIDITY, TEMPERATURE
from sensorwatch.functions.alerts import above, utc_day
from sensorwatch.operators.in_force import conditions_in_force
from sensorwatch.plans.monitor import readings

HOLD = timedelta(hours=1)


def _hours(condition: Column) -> Column:
    return F.coalesce(F.sum(F.when(condition, F.col("until_micros") - F.col("from_micros"))), F.lit(0)) / 3_600_000_000


def unsafe_hours(spark: SparkSession, data_dir: str, hold: timedelta = HOLD) -> DataFrame:
    """Per warehouse and UTC day, the hours for which both values are known
    (``monitored_hours``), temperature or humidity is above its limit, and both are.

    A reading counts until the next one of its sensor, but no longer than ``hold``: a
    silent sensor says nothing about the goods.
    """
    spans = conditions_in_force(readings(spark, data_dir, TEMPERATURE), readings(spark, data_dir, HUMIDITY), hold)
    hot, humid = above(F.col("temperature"), TEMPERATURE.limit), above(F.col("humidity"), HUMIDITY.limit)
    day = utc_day(F.timestamp_micros("from_micros")).alias("day")
    return spans.groupBy("warehouse_id", day).agg(
        _hours(F.col("temperature").isNotNull() & F.col("humidity").isNotNull()).alias("monitored_hours"),
        _hours(hot).alias("hot_hours"),
        _hours(humid).alias("humid_hours"),
        _hours(hot & humid).alias("critical_hours"),
    )
