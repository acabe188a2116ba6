"""Mixing sources to target weights by weighted fair queueing.

The documents of each source queue up in a shuffled order, twice over if the
source may be repeated. A document's virtual finish time is the number of words
its source has sent up to its end, divided by the source's target. Taken in
order of finish time, all sources reach their targets together, so the mix is
the front of that one queue, cut at the total budget.

Shuffled orders are cut into ranges of the hash they follow, and finish times
into bins. Sums over whole ranges and bins place the cut. Only the documents taken
are sorted by finish time, so that the sources alternate all through the mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorwatch.llm.tables import WORD, documents, free_name, saved
from sensorwatch.operators.joins import join_dimension

RANGES = 1024
REPEATS = 2


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def _queue_place() -> tuple[Column, Column]:
    """A document's queue, and its place in the shuffled order."""
    queue = F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("queue")
    return queue, F.xxhash64("doc_id", F.lit("mix")).alias("place")


def repeating_weights(weights: tuple[float, ...] = (3.0, 1.0, 2.0)) -> Column:
    """Weights dealt in turn to sources in code point order, null last. Source names are few."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return F.element_at(F.array(*map(F.lit, weights)), place % len(weights) + 1)


def source_targets(sizes: DataFrame, weight: Column, budget_share: float) -> DataFrame:
    """``source, source_size, target``: the budget shared out by weight, no
    target above ``REPEATS`` times its source, the excess shared again.

    Sources are filled in order of how early they reach their limit: once the
    level fits a source, it fits all after it.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", weight)
    limit = F.col("source_size") * REPEATS
    everything = Window.partitionBy(F.lit(0))
    by_limit = everything.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    after = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    budget = F.sum("source_size").over(everything) * budget_share
    left = budget - F.coalesce(F.sum("limit").over(before), F.lit(0))
    levelled = sources.withColumn("limit", limit).withColumn("level", left / F.sum("weight").over(after))
    fits = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))
    target = F.least(F.col("limit").cast("double"), F.max(fits).over(everything) * F.col("weight"))
    return levelled.select("source", "source_size", F.coalesce(target, F.col("limit").cast("double")).alias("target"))


def _bin(finish: Column) -> Column:
    """Bins of finish times: even up to 2, then by ratio, so that few are ever needed."""
    late = 2 * RANGES + F.floor(F.log2(finish / 2) * RANGES)
    return F.when(finish < 2, F.floor(finish * RANGES)).otherwise(late)


def _passes(cut: tuple[float, str]) -> list[Column]:
    """Per pass over the source, whether the queue's front reaches the document."""
    finishes = [F.col("sent") / F.col("target"), (F.col("sent") + F.col("source_size")) / F.col("target")]
    return [F.struct(finish, "queue") <= F.struct(F.lit(cut[0]), F.lit(cut[1])) for finish in finishes]


def _cut(queued: DataFrame, budget: float) -> tuple[float, str]:
    """Finish time and source of the last document within the budget."""
    entries = queued.select("queue", "place", "size", F.explode(F.array("sent", F.col("sent") + F.col("source_size"))).alias("sent"), "target")
    entries = entries.withColumn("finish", F.col("sent") / F.col("target")).withColumn("bin", _bin(F.col("finish")))
    bins = entries.groupBy("bin").agg(F.sum("size").alias("size"))
    total = F.sum("size").over(Window.partitionBy(F.lit(0)).orderBy("bin"))
    over = bins.withColumn("total", total).where(F.col("total") > budget).orderBy("bin").first()
    if over is None:
        return float("inf"), ""
    before = over["total"] - over["size"]
    front = Window.partitionBy("bin").orderBy("finish", "queue")
    within = entries.where(F.col("bin") == over["bin"]).withColumn("total", F.sum("size").over(front) + before)
    last = within.where(F.col("total") <= budget).orderBy(F.desc("finish"), F.desc("queue")).first()
    last = last or entries.where(F.col("bin") < over["bin"]).orderBy(F.desc("finish"), F.desc("queue")).first()
    return (last["finish"], last["queue"]) if last else (0.0, "")


def mix(docs: DataFrame, weight: Column | None = None, budget_share: float = 1.5) -> DataFrame:
    """Documents with ``size, source_size, target, taken``.

    ``weight`` is a column over a table with one row per ``source``;
    ``budget_share`` is the size of the mix against all words, at most
    ``REPEATS``. ``taken`` is a document's size times how often the mix takes
    it, from 0 to ``REPEATS``. The order depends only on ids and sizes, so
    reruns agree, and rows that repeat an id and size are taken alike. Null and
    empty texts have size 0 and are never taken. Input columns with the names
    of the four new ones are replaced. Texts are never shuffled.
    """
    return _mix(docs, weight, budget_share)[0]


def _mix(docs: DataFrame, weight: Column | None, budget_share: float) -> tuple[DataFrame, DataFrame]:
    """What :func:`mix` returns, and the queued documents with the words ``sent`` up to their end."""
    queue, place = _queue_place()
    rows = saved(docs.select("doc_id", "source", queue, word_count().alias("size"), place), "document-sizes")
    targets = source_targets(rows, weight if weight is not None else repeating_weights(), budget_share)
    targets = saved(targets.select(queue, "source_size", "target"), "source-targets")

    # Words sent before each range of the shuffled order, then up to each document.
    rows = rows.where("size > 0").withColumn("range", F.shiftright("place", 65 - RANGES.bit_length()))
    earlier = Window.partitionBy("queue").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = rows.groupBy("queue", "range").agg(F.sum("size").alias("sent")).withColumn("earlier", F.sum("sent").over(earlier))
    ranges = saved(ranges.drop("sent").join(targets, "queue"), "queue-ranges")
    order = ("place", "doc_id", "size")
    so_far = F.sum("size").over(Window.partitionBy("queue", "range").orderBy(*order))
    queued = join_dimension(rows.withColumn("so_far", so_far), ranges, ["queue", "range"], "inner")
    queued = saved(queued.withColumn("sent", F.col("so_far") + F.coalesce("earlier", F.lit(0))), "queued-documents")

    budget = targets.agg(F.sum("target")).first()[0] or 0.0
    reached = [F.max(F.when(taken, F.struct(*order))).alias(f"last_{n}") for n, taken in enumerate(_passes(_cut(queued, budget)))]
    fronts = targets.join(queued.groupBy("queue").agg(*reached), "queue", "left")

    own = [name for name in docs.columns if name.lower() not in ("size", "source_size", "target", "taken")]
    mine, key, front = (free_name(docs, name) for name in ("mix", "queue", "front"))
    found = docs.select(*own, word_count().alias("size"), F.struct(queue, place).alias(mine))
    at = F.struct(F.col(f"{mine}.place"), F.col("doc_id"), F.col("size"))
    fronts = fronts.select(F.col("queue").alias(key), F.struct("*").alias(front))
    joined = join_dimension(found.withColumn(key, F.col(f"{mine}.queue")), saved(fronts, "queue-fronts"), key, "left")
    times = sum((F.when(at <= F.col(f"{front}.last_{n}"), 1).otherwise(0) for n in range(REPEATS)), F.lit(0))
    taken = joined.select(
        *own, "size", F.col(f"{front}.source_size").alias("source_size"), F.col(f"{front}.target").alias("target"),
        F.when(F.col("size") > 0, F.col("size") * times).otherwise(0).cast("long").alias("taken"),
    )
    return taken, queued


def mixed(docs: DataFrame, weight: Column | None = None, budget_share: float = 1.5) -> DataFrame:
    """The mix itself, in order of finish time: each document as often as it is taken, with its own columns."""
    taken, queued = _mix(docs.select(F.struct(*docs.columns).alias("own"), "doc_id", "source", "text"), weight, budget_share)
    times = (F.col("taken") / F.col("size")).cast("int").alias("times")
    taken = taken.where("taken > 0").select("own", "size", "source_size", "target", times, *_queue_place())
    sent = saved(queued.groupBy("queue", "place", "size").agg(F.max("sent").alias("sent")), "sent-words")
    placed = join_dimension(taken, sent, ["queue", "place", "size"], "inner")
    copies = placed.select("*", F.posexplode(F.array_repeat(F.lit(0), F.col("times"))).alias("copy", "_"))
    finish = (F.col("sent") + F.col("copy") * F.col("source_size")) / F.col("target")
    return copies.orderBy(finish, "queue", "place", "size").select("own.*")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of one and a half times the corpus takes."""
    return mix(documents(spark, data_dir).select("doc_id", "source", "text")).drop("source", "text")
