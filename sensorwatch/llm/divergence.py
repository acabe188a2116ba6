"""How far the sources of each language differ in the words they use.

A source's terms in a language are one row of a matrix, and most cells are zero: a
term that a group lacks has the same smoothed share for all such terms. So the rows of
two groups are compared through a quadtree over the matrix, whose quadrants are cut in
two both ways down to single cells. Where both groups have zeros only, the difference
follows from the quadrant's width. The tree is walked for all pairs of groups at once,
and goes on only where one of the two has a term.

Terms are dealt out to tiles, each of which is a matrix of its own for one task.
Shares are whole numbers, so all sums are exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorwatch.llm.tables import documents, saved
from sensorwatch.operators.joins import join_dimension

GROUP = ["lang", "source"]
MIN_DOCUMENTS = 30
SMOOTHING = 5
SCALE = 1_000_000_000
TOP_TERMS = 50
TILE_TERMS = 2048
# Terms counted in a task before they are handed on, and pairs of cells compared at once.
HELD_TERMS = 1 << 19
FRONTIER = 1 << 20

# Everything but ASCII letters and bytes above ASCII separates terms; only A-Z are lower-cased.
_SEPARATED = bytes(byte if byte > 0x7F or chr(byte).isalpha() else 0x20 for byte in range(256)).lower()
_COUNTS = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("n", pa.int64()), ("docs", pa.int64())])


def terms(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text: runs of letters and of characters beyond ASCII."""
    return text.translate(_SEPARATED).split()


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, docs``: occurrences and documents per group and
    term, as far as each task has summed them."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict[tuple[str, str], tuple[Counter, Counter]] = {}

        def flush() -> Iterator[pa.RecordBatch]:
            for (lang, source), (n, in_docs) in groups.items():
                columns = [[lang] * len(n), [source] * len(n), [term.decode() for term in n], list(n.values()), [in_docs[term] for term in n]]
                yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, _COUNTS.types)], schema=_COUNTS)
            groups.clear()

        for batch in batches:
            for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
                n, in_docs = groups.setdefault((lang, source), (Counter(), Counter()))
                found = terms(text)
                n.update(found)
                in_docs.update(set(found))
            if sum(len(n) for n, _ in groups.values()) > HELD_TERMS:
                yield from flush()
        yield from flush()

    text = F.coalesce("text", F.lit("")).cast("binary")
    return docs.select(*GROUP, text.alias("text")).mapInArrow(counted, "lang string, source string, term string, n long, docs long")


def kept_cells(docs: DataFrame, min_documents: int) -> DataFrame:
    """``lang, source, term, n, in_lang, first``: each group's count of the terms its
    language keeps, the language's count, and a mark on one group of each term."""
    dealt = term_counts(docs).repartition("lang", "term").groupBy(*GROUP, "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    term = Window.partitionBy("lang", "term")
    sums = dealt.select("*", F.sum("n").over(term).alias("in_lang"), F.sum("docs").over(term).alias("all_docs"), (F.min("source").over(term) == F.col("source")).alias("first"))
    return sums.where(F.col("all_docs") >= min_documents).drop("docs", "all_docs")


def share(n: str, total: str) -> Column:
    """A term's smoothed share of all occurrences, in billionths, rounded down, plus one."""
    return F.expr(f"1 + CAST({n} + {SMOOTHING} AS DECIMAL(28, 0)) * {SCALE} div CAST({total} + {SMOOTHING} * kept AS DECIMAL(28, 0))")


class Quadtree:
    """Which quadrants of a matrix of groups and terms hold anything.

    ``rows`` and ``columns`` are the cells that do. Level 0 is the whole matrix, and the
    last level, ``depth``, single cells.
    """

    def __init__(self, rows: np.ndarray, columns: np.ndarray, groups: int, terms: int) -> None:
        self.groups = groups
        self.depth = max(groups - 1, terms - 1, 1).bit_length()
        self.levels = []
        for level in range(self.depth + 1):
            shift = self.depth - level
            self.levels.append(np.unique(((rows >> shift) << self.depth) | (columns >> shift)))

    def holds(self, level: int, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        filled, quadrants = self.levels[level], (rows << self.depth) | columns
        if not len(filled):
            return np.zeros(len(rows), bool)
        return filled[np.minimum(np.searchsorted(filled, quadrants), len(filled) - 1)] == quadrants

    def joint_cells(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """``a, b, column`` for each pair of groups, a before b, and column where either has something."""
        whole = np.zeros(1, np.int64)
        waiting = [(0, whole, whole, whole)]
        halves = np.array([(a, b, c) for a in (0, 1) for b in (0, 1) for c in (0, 1)], np.int64)
        while waiting:
            level, a, b, column = waiting.pop()
            if level == self.depth:
                yield a, b, column
                continue
            a, b, column = ((2 * quadrant[:, None] + halves[:, which]).ravel() for which, quadrant in enumerate((a, b, column)))
            level += 1
            last = level == self.depth
            inside = (a < b if last else a <= b) & (b << (self.depth - level) < self.groups)
            a, b, column = a[inside], b[inside], column[inside]
            either = self.holds(level, a, column) | self.holds(level, b, column)
            parts = max(1, int(either.sum()) // FRONTIER)
            waiting += [(level, *part) for part in zip(*(np.array_split(quadrant[either], parts) for quadrant in (a, b, column)))]


def tile_differences(zeros: np.ndarray, rows: np.ndarray, columns: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """The summed difference of each two groups over the terms of a tile, a before b.

    ``zeros`` holds each group's share of a term it lacks. The other cells are given by
    group, term and share.
    """
    groups, terms = len(zeros), int(columns.max()) + 1
    # Terms of the same groups side by side leave larger empty quadrants.
    order = np.lexsort((np.bincount(columns, rows, terms), -np.bincount(columns, minlength=terms)))
    columns = np.argsort(order)[columns]
    codes = rows * terms + columns
    sorting = np.argsort(codes)
    codes, shares = codes[sorting], shares[sorting]

    def value(group: np.ndarray, column: np.ndarray) -> np.ndarray:
        code = group * terms + column
        at = np.minimum(np.searchsorted(codes, code), len(codes) - 1)
        return np.where(codes[at] == code, shares[at], zeros[group])

    # All terms at the price of zeros first, then what the filled cells change.
    difference = terms * np.abs(zeros[:, None] - zeros)
    for a, b, column in Quadtree(rows, columns, groups, terms).joint_cells():
        np.add.at(difference, (a, b), np.abs(value(a, column) - value(b, column)) - np.abs(zeros[a] - zeros[b]))
    return difference


def group_differences(groups: DataFrame, cells: DataFrame) -> DataFrame:
    """``lang, source, item, value``: for each two groups of a language, the summed
    difference of their shares of all terms.

    ``groups`` has ``lang, source, kept, zero``: the terms its language keeps, and its
    share of those it lacks. ``cells`` has ``lang, source, term, kept, share``.
    """
    tiles = F.ceil(F.col("kept") / TILE_TERMS)
    every_tile = F.explode(F.sequence(F.lit(0).cast("long"), tiles - 1)).alias("tile")
    heads = groups.where("kept > 0").select(*GROUP, every_tile, F.lit(None).cast("string").alias("term"), F.col("zero").alias("share"))
    dealt = cells.select(*GROUP, F.pmod(F.xxhash64("term"), tiles).alias("tile"), "term", "share").unionByName(heads)

    def differences(tile: pa.Table) -> pa.Table:
        lacking = tile["term"].is_null()
        heads, filled = tile.filter(lacking), tile.filter(pc.invert(lacking))
        names = heads["source"].combine_chunks()
        a, b = np.triu_indices(len(names), 1)
        value = np.zeros(len(a), np.int64)
        if len(filled):
            rows = pc.index_in(filled["source"], names).to_numpy().astype(np.int64)
            columns = filled["term"].combine_chunks().dictionary_encode().indices.to_numpy().astype(np.int64)
            value = tile_differences(heads["share"].to_numpy(), rows, columns, filled["share"].to_numpy())[a, b]
        return pa.table({"lang": pa.array([tile["lang"][0].as_py()] * len(a), pa.string()), "source": names.take(pa.array(a)), "item": names.take(pa.array(b)), "value": value})

    found = dealt.groupBy("lang", "tile").applyInArrow(differences, "lang string, source string, item string, value long")
    summed = found.groupBy(*GROUP, "item").agg(F.sum("value").alias("value"))
    return summed.unionByName(summed.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank``: what sets each source apart within its language.

    In part ``pair``, ``item`` is each other source of the language, and ``value`` the
    difference of their shares summed over all terms that at least ``min_documents``
    documents of the language hold. In part ``term``, ``item`` is a term that the source
    uses more than its language does, with the difference, down to rank ``top_terms``.
    Larger values rank first, then items in code point order.

    Null texts, languages and sources count as empty, repeated rows as documents of
    their own. A group without terms is compared like any other; where the language keeps
    no term, all values are 0. An empty table gives no rows; other columns are left out.
    Sources are taken to be few: a task holds all those of one language.
    """
    docs = docs.select(*[F.coalesce(name, F.lit("")).alias(name) for name in GROUP], "text")
    cells = saved(kept_cells(docs, min_documents), "group-terms")
    languages = cells.groupBy("lang").agg(F.count_if("first").alias("kept"), F.sum("n").alias("lang_total"))
    totals = cells.groupBy(*GROUP).agg(F.sum("n").alias("total"))
    groups = docs.select(*GROUP).distinct().join(totals, GROUP, "left").join(languages, "lang", "left").na.fill(0, ["kept", "total", "lang_total"])
    zero = F.when(F.col("kept") > 0, share("0", "total")).alias("zero")
    groups = saved(groups.select("*", zero), "document-groups")
    shares = join_dimension(cells, groups, GROUP, "inner").select(*GROUP, "term", "kept", share("n", "total").alias("share"), share("in_lang", "lang_total").alias("usual"))

    others = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").where("source <> item")
    pairs = others.join(group_differences(groups, shares), [*GROUP, "item"], "left").select(*GROUP, F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    ranked = Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item")
    own = shares.where("share > usual").select(*GROUP, F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("share") - F.col("usual")).alias("value"))
    own = own.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top_terms)
    return pairs.withColumn("rank", F.row_number().over(ranked)).unionByName(own)


def document_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """What sets the sources of each language apart."""
    return source_divergence(documents(spark, data_dir))
