"""Near-duplicate documents by SimHash fingerprints.

Documents whose 64-bit fingerprints differ in few bits are linked. To find
the links, the bits are cut into parts and each part gets its own threshold:
if the thresholds sum to ``max_bits - parts + 1``, two fingerprints within
``max_bits`` are within the threshold of at least one part. Which cut and which
thresholds cost least is worked out from the bits of all fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorwatch.llm.components import components
from sensorwatch.llm.tables import documents, free_name, saved, text_key

BITS = 64
SEED = 42
CHUNK = 1 << 16
# A probed key with more fingerprints than this is resolved through shared neighbours.
CROWDED = 1000


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """The fingerprint of a UTF-8 text as a signed 64-bit integer.

    A bit is set if it is set in over half of the hashes of the text's word
    shingles. A text of fewer words is one shingle; one without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    grams = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(gram), SEED) for gram in grams), ">u8")
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), CHUNK):
        part = hashes[start : start + CHUNK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def simhash(text: Column, shingle: int = 3) -> Column:
    """The fingerprint column of a text column; a null text has no words."""

    @F.arrow_udf(T.LongType())
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array((fingerprint(text.as_py() or b"", shingle) for text in texts), pa.int64())

    return hashed(text.cast("binary"))


class Part(NamedTuple):
    bits: tuple[int, ...]
    threshold: int  # -1: never probed


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """How many fingerprints there are, and in how many each pair of bits is set together."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        together = np.zeros((BITS, BITS), np.int64)
        for batch in batches:
            raw = batch.column(0).to_numpy().astype("<i8").view(np.uint8).reshape(-1, 8)
            for start in range(0, len(raw), CHUNK):
                ones = np.unpackbits(raw[start : start + CHUNK], axis=1, bitorder="little").astype(np.float32)
                together += (ones.T @ ones).astype(np.int64)
        a, b = np.divmod(np.arange(BITS * BITS), BITS)
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(together.ravel())], names=["a", "b", "n"])

    counts = prints.select("print").mapInArrow(count, "a long, b long, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))
    together = np.zeros((BITS, BITS))
    for row in counts.collect():  # at most 64 x 64 rows
        together[row["a"], row["b"]] = row["n"]
    return prints.count(), together


def correlated_groups(total: int, together: np.ndarray, parts: int) -> list[tuple[int, ...]]:
    """The bits in ``parts`` groups of nearly equal size, correlated bits together."""
    share = together / max(total, 1)
    p = share.diagonal()
    spread = np.sqrt(np.outer(p * (1 - p), p * (1 - p))) + 1e-9
    related = np.abs(share - np.outer(p, p)) / spread
    free, groups = set(range(BITS)), []
    for number in range(parts):
        size = len(free) // (parts - number)
        group = list(max(combinations(sorted(free), 2), key=lambda pair: related[pair]))
        free -= set(group)
        while len(group) < size:
            group.append(max(sorted(free), key=lambda bit: related[bit, group].mean()))
            free.remove(group[-1])
        groups.append(tuple(sorted(group)))
    return groups


def plan_parts(total: int, together: np.ndarray, max_bits: int) -> list[Part]:
    """The cut and thresholds with the lowest estimated cost.

    The cost of a part is the pairs expected to agree within its threshold,
    taking bits as independent, plus the keys probed for it. For each number
    of parts a dynamic program spreads the thresholds.
    """
    p = together.diagonal() / max(total, 1)
    differ = 2 * p * (1 - p)

    def cost(bits: tuple[int, ...], threshold: int) -> float:
        if threshold < 0:
            return 0.0
        chance = np.array([1.0])
        for bit in bits:
            chance = np.convolve(chance, [1 - differ[bit], differ[bit]])
        keys = sum(comb(len(bits), flips) for flips in range(threshold + 1))
        return chance[: threshold + 1].sum() * total * total / 2 + keys * total

    plans = []
    for count in range(2, max_bits + 2):
        best = {0: (0.0, [])}  # sum of (threshold + 1) so far: cheapest cost and parts
        for bits in correlated_groups(total, together, count):
            longer = {}
            for used, (so_far, parts) in best.items():
                for threshold in range(-1, max_bits + 1 - used):
                    candidate = so_far + cost(bits, threshold), [*parts, Part(bits, threshold)]
                    if candidate[0] < longer.get(used + threshold + 1, (float("inf"),))[0]:
                        longer[used + threshold + 1] = candidate
            best = longer
        plans.append(best[max_bits + 1])
    return min(plans, key=lambda plan: plan[0])[1] if plans else [Part(tuple(range(BITS)), 0)]


def _flipped(value: Column, bits: tuple[int, ...], most: int) -> list[Column]:
    """The value with up to ``most`` of the bits flipped."""
    masks = [sum(1 << bit for bit in chosen) for flips in range(most + 1) for chosen in combinations(bits, flips)]
    return [value.bitwiseXOR(_signed(mask)) for mask in masks]


def _signed(mask: int) -> Column:
    return F.lit(mask - (1 << BITS) if mask >> (BITS - 1) else mask).cast("long")


def _at(part: int, key: Column) -> Column:
    return F.struct(F.lit(part).alias("part"), key.alias("key"))


def links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """``a, b``: ids of fingerprints that differ in at most ``max_bits`` bits,
    enough of them to connect all that are connected.

    ``prints`` has distinct fingerprints ``print`` with an ``id``. Fingerprints
    that meet at a crowded key are not paired with each other. For two bits, they
    are linked through the values one bit away from them, which at most 65
    fingerprints share: two that share one differ in at most two bits, and two
    that differ in at most two bits share one.
    """
    parts = plan_parts(*bit_statistics(prints), max_bits)
    indexed, probes = [], []
    for number, (bits, threshold) in enumerate(parts):
        if threshold >= 0:
            mask = sum(1 << bit for bit in bits)
            value = F.col("print").bitwiseAND(_signed(mask))
            indexed.append(_at(number, value))
            probes.append(F.array(*[_at(number, key) for key in _flipped(value, bits, threshold)]))
    index = prints.select("id", "print", F.explode(F.array(*indexed)).alias("at")).select("id", "print", "at.*")
    probe = prints.select(F.col("id").alias("b"), F.col("print").alias("other"), F.explode(F.concat(*probes)).alias("at")).select("b", "other", "at.*")
    if max_bits == 2:
        sizes = index.groupBy("part", "key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > CROWDED)
        keys = saved(sizes.drop("n"), "crowded-keys")
        # A fingerprint probes for its own key too, so these are all that could meet at a crowded key.
        crowded = saved(probe.join(keys, ["part", "key"], "left_semi").select(F.col("b").alias("id"), F.col("other").alias("print")).distinct(), "crowded-prints")
        index = index.join(keys, ["part", "key"], "left_anti")
    near = F.bit_count(F.col("print").bitwiseXOR(F.col("other"))) <= max_bits
    found = index.join(probe, ["part", "key"]).where(near & (F.col("print") < F.col("other")))
    found = found.select(F.col("id").alias("a"), "b")
    if max_bits == 2:
        around = crowded.select("id", F.explode(F.array(*_flipped(F.col("print"), tuple(range(BITS)), 1))).alias("value"))
        hub = F.min("id").over(Window.partitionBy("value"))
        found = found.unionByName(around.select(hub.alias("a"), F.col("id").alias("b")).where("a <> b"))
    return found


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id, row, print, component``: every document with its fingerprint and
    the smallest id among the documents it is linked to, directly or through others.

    Documents of one fingerprint, such as exact copies and texts without words,
    are one node of the graph, named by their smallest id. A row without an id
    gets the component of its fingerprint, null if no other row has it. ``row``
    is a hash of the id and the text.
    """
    row = F.xxhash64("doc_id", text_key())
    prints = saved(docs.select("doc_id", row.alias("row"), simhash(F.col("text"), shingle).alias("print")), "fingerprints")
    nodes = saved(prints.groupBy("print").agg(F.min("doc_id").alias("id")), "distinct-fingerprints")
    linked = components(links(nodes.where("id is not null"), max_bits))
    named = nodes.join(linked, F.col("id") == F.col("node"), "left")
    named = named.select("print", F.coalesce("component", "id").alias("component"))
    return prints.join(named, "print").select("doc_id", "row", "print", "component")


def one_of_each(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """The documents without their near duplicates: of each group the one with
    the smallest id stays, once if its row is repeated."""
    group = F.struct("component", F.when(F.col("component").isNull(), F.col("print")))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))
    kept = near_duplicates(docs, shingle, max_bits).groupBy(group).agg(first.alias("first"))
    row = free_name(docs, "row")
    keyed = docs.withColumn(row, F.xxhash64("doc_id", text_key()))
    return keyed.join(kept.select(F.col("first.row").alias(row)), row, "left_semi").dropDuplicates([row]).drop(row)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and group of near duplicates."""
    groups = near_duplicates(documents(spark, data_dir))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id"))
