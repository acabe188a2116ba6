"""Which values of two series hold at the same time.

A reading is in force from its time until the next one of its series, but no longer
than a hold. Time is cut into blocks, and a reading goes into each block that its hold
touches. A block then has all it needs, so a busy warehouse is spread over its blocks.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorwatch.operators.pairing import floor_div, micros

BLOCK = timedelta(hours=6)


def conditions_in_force(
    temperatures: DataFrame, humidities: DataFrame, hold: timedelta = timedelta(hours=1), block: timedelta = BLOCK
) -> DataFrame:
    """``warehouse_id, from_micros, until_micros, temperature, humidity``: stretches
    in which the same two values are in force, null for one that has none.

    Inputs have ``warehouse_id``, the value's column and ``ts``; rows with a null in any
    of them are left out. Among readings of a series at the same time the largest
    counts, so repeated rows change nothing. Stretches of a warehouse don't overlap, and
    all are cut at multiples of ``block`` since 1970 (UTC).
    """
    width, held = micros(block), micros(hold)
    parts = []
    for readings, own, other in ((temperatures, "temperature", "humidity"), (humidities, "humidity", "temperature")):
        filled = readings.where(F.col("warehouse_id").isNotNull() & F.col(own).isNotNull() & F.col("ts").isNotNull())
        parts.append(filled.select("warehouse_id", F.unix_micros("ts").alias("at"), own, F.lit(None).cast("int").alias(other)))
    touched = F.explode(F.expr(f"sequence({floor_div('at', width)}, {floor_div(f'at + {held - 1}', width)})"))
    # Dealt out by block first, readings are shuffled once for both the grouping and the windows.
    blocked = parts[0].unionByName(parts[1]).withColumn("block", touched).repartition("warehouse_id", "block")
    placed = blocked.groupBy("warehouse_id", "block", "at").agg(*[F.max(c).alias(c) for c in ("temperature", "humidity")])
    order = Window.partitionBy("warehouse_id", "block").orderBy("at")

    def latest(value: str) -> Column:
        return F.last(F.when(F.col(value).isNotNull(), F.struct("at", F.col(value).alias("value"))), ignorenulls=True).over(order)

    block_end = (F.col("block") + 1) * width
    seen = placed.select(
        "warehouse_id",
        F.greatest("at", F.col("block") * width).alias("start"),
        F.least(F.coalesce(F.lead("at").over(order), block_end), block_end).alias("next"),
        latest("temperature").alias("t"),
        latest("humidity").alias("h"),
    )

    def end(reading: str) -> Column:
        return F.greatest("start", F.coalesce(F.least("next", F.col(f"{reading}.at") + held), "start"))

    ends = seen.select("*", end("t").alias("t_end"), end("h").alias("h_end"))
    both = F.least("t_end", "h_end")
    together = F.struct(F.col("start").alias("from_micros"), both.alias("until_micros"), F.col("t.value").alias("temperature"), F.col("h.value").alias("humidity"))
    alone = F.struct(
        both.alias("from_micros"),
        F.greatest("t_end", "h_end").alias("until_micros"),
        F.when(F.col("t_end") > F.col("h_end"), F.col("t.value")).alias("temperature"),
        F.when(F.col("h_end") > F.col("t_end"), F.col("h.value")).alias("humidity"),
    )
    return ends.select("warehouse_id", F.inline(F.array(together, alone))).where("until_micros > from_micros")


def unbroken(stretches: DataFrame, block: timedelta = BLOCK) -> DataFrame:
    """``warehouse_id, from_micros, until_micros``: stretches that touch, joined into one.

    The stretches of a warehouse must not overlap, nor cross a multiple of ``block``. They
    are joined inside each block first. Only those that reach its ends, two at most, can
    go on in the next one, so few rows of a warehouse ever meet in one task.
    """

    def joined(rows: DataFrame, *keys: str) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy("from_micros")
        opens = F.coalesce(F.lag("until_micros").over(order) < F.col("from_micros"), F.lit(True))
        numbered = rows.withColumn("opens", opens.cast("int")).withColumn("number", F.sum("opens").over(order))
        return numbered.groupBy(*keys, "number").agg(F.min("from_micros").alias("from_micros"), F.max("until_micros").alias("until_micros"))

    width = micros(block)
    inside = joined(stretches.withColumn("block", F.expr(floor_div("from_micros", width))), "warehouse_id", "block")
    complete = F.expr(f"pmod(from_micros, {width}) <> 0 AND pmod(until_micros, {width}) <> 0")
    return joined(inside.withColumn("alone", F.when(complete, F.col("from_micros"))), "warehouse_id", "alone").select("warehouse_id", "from_micros", "until_micros")
