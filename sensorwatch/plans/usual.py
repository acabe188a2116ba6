"""What is usual for each warehouse: readings far outside it, and forecasts from it."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorwatch.config import HUMIDITY, TEMPERATURE
from sensorwatch.operators.joins import join_dimension
from sensorwatch.operators.medians import counted_median
from sensorwatch.plans.monitor import readings
from sensorwatch.session import stored

MAX_SPREADS = 6
MIN_SPREAD = 1.0
FORECAST_DAYS = 30
# A warehouse's own median of an hour counts as much as the one all warehouses suggest at this many readings.
EVEN_READINGS = 20


def _filled(spark: SparkSession, data_dir: str, sensor) -> DataFrame:
    found = readings(spark, data_dir, sensor).where(F.col("warehouse_id").isNotNull() & F.col(sensor.column).isNotNull())
    return found.select(F.lit(sensor.column).alias("metric"), "warehouse_id", F.col(sensor.column).alias("value"), "ts")


def suspect_readings(spark: SparkSession, data_dir: str, max_spreads: float = MAX_SPREADS) -> DataFrame:
    """Readings more than ``max_spreads`` spreads from what is typical of their sensor:
    ``metric, warehouse_id, value, ts, typical, spread``.

    ``typical`` is the median of all values of a warehouse's sensor, and ``spread`` the
    median of their distances from it, at least 1. Wrong values hardly move either.
    Both come from counts per value, and only the readings with a suspect value are
    picked out of the rest, which are decoded once and never shuffled.
    """
    every = stored(_filled(spark, data_dir, TEMPERATURE).unionByName(_filled(spark, data_dir, HUMIDITY)), "filled-readings")
    sensor = ["metric", "warehouse_id"]
    counts = stored(every.groupBy(*sensor, "value").agg(F.count(F.lit(1)).alias("n")), "value-counts")
    placed = counts.join(counted_median(counts, sensor, "value", "n", "typical"), sensor)
    away = placed.withColumn("away", F.abs(F.col("value") - F.col("typical")))
    distances = away.groupBy(*sensor, "away").agg(F.sum("n").alias("n"))
    spreads = counted_median(distances, sensor, "away", "n", "spread").withColumn("spread", F.greatest("spread", F.lit(MIN_SPREAD)))
    suspect = away.join(spreads, sensor).where(F.col("away") > F.col("spread") * max_spreads)
    found = join_dimension(every, suspect.select(*sensor, "value", "typical", "spread"), [*sensor, "value"], "inner")
    return found.select("metric", "warehouse_id", "value", "ts", "typical", "spread")


def _hour() -> Column:
    return F.pmod(F.floor(F.unix_micros("ts") / 3_600_000_000), F.lit(24)).cast("int")


def usual_temperatures(history: DataFrame) -> DataFrame:
    """``warehouse_id, hour, expected``: the temperature to expect in each warehouse at each UTC hour of the day.

    The course of the day is learned from all warehouses together, as the median
    distance from their own medians. The more readings a warehouse has of an hour, the
    more its own median of that hour counts. Medians keep wrong values out.
    """
    place = ["warehouse_id", "hour"]
    counts = history.groupBy("warehouse_id", _hour().alias("hour"), "temperature").agg(F.count(F.lit(1)).alias("n"))
    whole = counts.groupBy("warehouse_id", "temperature").agg(F.sum("n").alias("n"))
    usual = counted_median(whole, ["warehouse_id"], "temperature", "n", "usual")
    distances = counts.join(usual, "warehouse_id").groupBy("hour", (F.col("temperature") - F.col("usual")).alias("distance")).agg(F.sum("n").alias("n"))
    course = counted_median(distances, ["hour"], "distance", "n", "shift")
    own = counted_median(counts, place, "temperature", "n", "own").join(counts.groupBy(*place).agg(F.sum("n").alias("n")), place)
    hours = usual.select("*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    hours = hours.join(F.broadcast(course), "hour", "left").join(own, place, "left")  # the course has 24 rows at most
    shared = F.col("usual") + F.coalesce("shift", F.lit(0))
    weight = F.col("n") / (F.col("n") + EVEN_READINGS)
    return hours.select(*place, F.coalesce(shared + (F.col("own") - shared) * weight, shared).alias("expected"))


def temperature_forecast(spark: SparkSession, data_dir: str, days: int = FORECAST_DAYS) -> DataFrame:
    """The temperatures of the last ``days`` UTC days beside forecasts learned from all
    earlier ones: ``warehouse_id, ts, temperature, forecast``. Warehouses without
    earlier readings are left out."""
    every = _filled(spark, data_dir, TEMPERATURE).select("warehouse_id", F.col("value").alias("temperature"), "ts")
    day = 86_400_000_000
    latest = every.agg(F.max(F.unix_micros("ts"))).first()[0] or 0
    cutoff = F.timestamp_micros(F.lit((latest // day - days + 1) * day))
    expected = usual_temperatures(every.where(F.col("ts") < cutoff))
    recent = every.where(F.col("ts") >= cutoff).withColumn("hour", _hour())
    found = join_dimension(recent, expected, ["warehouse_id", "hour"], "inner")
    return found.select("warehouse_id", "ts", "temperature", F.col("expected").alias("forecast"))
