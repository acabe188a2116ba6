"""Keyed interval join of two reading tables.

A temperature reading and a humidity reading pair when they come from the
same warehouse and their times lie within a tolerance ``d`` of each other,
both ends inclusive. Every qualifying pair is emitted (many-to-many); this
is not a nearest-match join.

Joining on the warehouse alone would compare every reading of a warehouse
with every other one, and put a busy warehouse into a single task. So the
time line is cut into buckets of width ``2d`` and the bucket becomes part
of the join key: each humidity reading lands in exactly one bucket, and
each temperature reading is copied into the (at most two) buckets its band
``[t - d, t + d]`` touches. A pair then meets in exactly one bucket, the
humidity reading's, so no pair repeats and none is missed. The exact band
is still checked after the equi-join. The same plan runs on streams, where
the band on the two event-time columns also lets Spark evict join state
once the watermark passes.

A batch join leaves a hot warehouse-bucket to adaptive execution, which
splits skewed join partitions. A stream has no such help, and a micro-batch
of a few seconds puts all of a busy warehouse's readings into one bucket.
``salts`` splits each bucket further: every humidity reading takes one salt
from a hash of its own values, and every temperature reading is copied to
all salts, so a pair still meets exactly once.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorwatch.config import HUMIDITY, TEMPERATURE, Sensor

_KEY_L, _KEY_R = "_key_l", "_key_r"
_BUCKET_L, _BUCKET_R = "_bucket_l", "_bucket_r"
_SALT_L, _SALT_R = "_salt_l", "_salt_r"
_MICROS_L = "_micros_l"


def micros(delta: timedelta) -> int:
    """A non-negative duration in whole microseconds."""
    value = delta // timedelta(microseconds=1)
    if value < 0:
        raise ValueError(f"tolerance must not be negative: {delta}")
    return value


def floor_div(expr: str, width: int) -> str:
    # Exact floor division of a BIGINT, correct for negative values too.
    return f"(({expr}) - pmod({expr}, {width})) div {width}"


def _prepare(
    single: DataFrame,
    spread: DataFrame,
    tolerance: timedelta,
    single_ts: str,
    spread_ts: str,
):
    """Add the bucket columns: one bucket per ``single`` row, and every
    bucket touched by the band of a ``spread`` row."""
    d = micros(tolerance)
    if d == 0:
        single = single.withColumn(_BUCKET_R, F.unix_micros(single_ts))
        spread = spread.withColumn(_BUCKET_L, F.unix_micros(spread_ts))
        return single, spread
    width = 2 * d
    single = single.withColumn(_BUCKET_R, F.expr(floor_div(f"unix_micros({single_ts})", width)))
    lo = floor_div(f"{_MICROS_L} - {d}", width)
    hi = floor_div(f"{_MICROS_L} + {d}", width)
    spread = (
        spread.withColumn(_MICROS_L, F.unix_micros(spread_ts))
        .withColumn(_BUCKET_L, F.explode(F.expr(f"sequence({lo}, {hi})")))
        .drop(_MICROS_L)
    )
    return single, spread


def _salt(single: DataFrame, spread: DataFrame, salts: int):
    """Add the salt columns: one salt per ``single`` row, a hash of all its
    columns (so a replayed micro-batch salts alike), and every salt for
    each ``spread`` row."""
    if salts < 1:
        raise ValueError(f"salts must be at least 1: {salts}")
    if salts == 1:
        return single, spread, F.lit(True)
    hashed = F.xxhash64(*[F.col(c) for c in single.columns])
    single = single.withColumn(_SALT_R, F.pmod(hashed, F.lit(salts)))
    spread = spread.withColumn(_SALT_L, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long"))))
    return single, spread, F.col(_SALT_L) == F.col(_SALT_R)


def _band(single_ts: str, spread_ts: str, tolerance: timedelta):
    # Written as two comparisons on the event-time columns (not abs()), so
    # that a streaming join can derive state-eviction bounds from them.
    tol = F.lit(tolerance)
    return (F.col(single_ts) >= F.col(spread_ts) - tol) & (F.col(single_ts) <= F.col(spread_ts) + tol)


def _never_broadcast(readings: DataFrame) -> DataFrame:
    """Readings to be joined by sorting. Spark judges their size by that of the files, in
    which messages take a fraction of the memory that they need once decoded, so it
    would send millions of readings to the driver and to every executor."""
    return readings if readings.isStreaming else readings.hint("merge")


def pair_readings(
    temperatures: DataFrame,
    humidities: DataFrame,
    tolerance: timedelta = timedelta(seconds=10),
    left: Sensor = TEMPERATURE,
    right: Sensor = HUMIDITY,
    keep_left: tuple[str, ...] = (),
    keep_right: tuple[str, ...] = (),
    salts: int = 1,
    bucket: str | None = None,
) -> DataFrame:
    """Every pair of a ``left`` and a ``right`` reading of the same warehouse
    within ``tolerance``.

    Inputs have ``warehouse_id``, the sensor's value column and ``ts``;
    ``keep_left`` / ``keep_right`` name further columns to carry through
    (they must not clash). Output: ``warehouse_id, <left>, <left>_ts,
    <right>, <right>_ts`` and the kept columns. Null keys never pair; null
    measurements do. Works on batch and streaming DataFrames; for streams,
    set a watermark on each ``ts`` first. ``salts`` above 1 spreads each
    warehouse-bucket over that many tasks (and as many state keys), at the
    price of that many copies of each ``left`` reading.

    ``bucket`` (without salts) names a column for the piece of time in which a pair
    met. All pairs of a ``right`` reading share it, and by it and the warehouse a batch
    already has them in one task, so a step that needs them together moves nothing.
    """
    lcol, rcol = left.column, right.column
    lts, rts = f"{lcol}_ts", f"{rcol}_ts"
    lhs = temperatures.where(F.col("warehouse_id").isNotNull()).select(
        F.col("warehouse_id").alias(_KEY_L), F.col(lcol), F.col("ts").alias(lts), *keep_left
    )
    rhs = humidities.where(F.col("warehouse_id").isNotNull()).select(
        F.col("warehouse_id").alias(_KEY_R), F.col(rcol), F.col("ts").alias(rts), *keep_right
    )
    rhs, lhs = _prepare(rhs, lhs, tolerance, rts, lts)
    rhs, lhs, same_salt = _salt(rhs, lhs, salts)
    same_key, same_bucket = F.col(_KEY_L) == F.col(_KEY_R), F.col(_BUCKET_L) == F.col(_BUCKET_R)
    # Rows are sorted by the first key, and warehouse ids that begin alike take long to compare.
    keys = same_bucket & same_key if bucket else same_key & same_bucket
    cond = keys & same_salt & _band(rts, lts, tolerance)
    joined = lhs.join(_never_broadcast(rhs), cond, "inner")
    met = [F.col(_BUCKET_L).alias(bucket)] if bucket else []
    return joined.select(
        F.col(_KEY_L).alias("warehouse_id"), lcol, lts, rcol, rts, *keep_left, *keep_right, *met
    )


def unpaired_readings(
    readings: DataFrame,
    partners: DataFrame,
    tolerance: timedelta = timedelta(seconds=10),
) -> DataFrame:
    """Rows of ``readings`` with a non-null ``warehouse_id`` and no row of
    ``partners`` of the same warehouse within ``tolerance``.

    Both inputs have ``warehouse_id`` and ``ts``. Repeated rows stay
    repeated. ``readings`` takes the one-bucket side of the bucketed join, so
    each of its rows is tested against all of its candidates at once and an
    anti join gives the answer directly.
    """
    single = readings.where(F.col("warehouse_id").isNotNull()).withColumnRenamed("ts", "_ts_r").withColumnRenamed(
        "warehouse_id", _KEY_R
    )
    spread = partners.where(F.col("warehouse_id").isNotNull()).select(
        F.col("warehouse_id").alias(_KEY_L), F.col("ts").alias("_ts_l")
    )
    single, spread = _prepare(single, spread, tolerance, "_ts_r", "_ts_l")
    cond = (
        (F.col(_KEY_R) == F.col(_KEY_L))
        & (F.col(_BUCKET_R) == F.col(_BUCKET_L))
        & _band("_ts_r", "_ts_l", tolerance)
    )
    out = single.join(_never_broadcast(spread), cond, "left_anti").drop(_BUCKET_R)
    return out.withColumnRenamed(_KEY_R, "warehouse_id").withColumnRenamed("_ts_r", "ts")
