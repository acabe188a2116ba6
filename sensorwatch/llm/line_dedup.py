"""Removing lines that repeat across a corpus, exactly or with a few edits.

How many edits two lines may differ by grows with the shorter one's length. Exact
repeats are found by a hash of the line, near ones by segments, in bands of length.

With ``edits`` edits allowed, the start and the end of a line are cut into
``edits + 1`` segments together. The edits are too few to reach all segments of
both lines, so near lines share a segment, moved by no more than the number of segments
between it and its end of the line. Each line takes a few pieces out of each segment,
so placed that for every such move, a piece of one line is a piece of the other.

Many lines can share a piece, such as those of one template or the variants of
one sentence. They are compared with the commonest of them first, and those near
it need no other partner. For one edit, the rest is cut into more segments, of
which lines must share all but one. For more edits, all lines that have the same commonest
one meet once, however many pieces they share, in blocks that many tasks compare. They differ
in few places, so the letters of their first and last parts are counted on their own too.

Most pieces stand in one line alone, so letters are counted only in lines that share one.
These are paired if their lengths and the counts of their letters are close enough: an edit
changes the length by one at most, and the counts by two. So hardly any unrelated lines are
verified, and only hashes and counts are shuffled.
"""

from __future__ import annotations

from functools import reduce
from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorwatch.llm.tables import documents, free_name, saved, text_key
from sensorwatch.operators.joins import join_dimension

# Edits allowed from a length on: about one in 20 characters, so that a line of 80
# may have a word changed. Work grows with their square, so long lines get fewer for their length.
EDITS = {20: 1, 40: 2, 80: 5, 320: 7, 1280: 9}
MIN_CHARS = 20
# Where more distinct lines than this share a key, they are compared with one of
# them first. For one edit, the rest is cut into this many segments, at first and then.
CROWDED = 64
FINER = (16, 256)
# Lines of one crowd that a task compares with all the others.
BLOCK = 1024


# Counted in lines that share a piece, four bits each, 16 to a column.
LETTERS = {"letters": "etaoinsrdhlucmpf", "letters_2": "gwybvk .,xjqz-01"}


def length_bands(edits: int | None, min_chars: int) -> list[tuple[int, int, int]]:
    """Bands of length, each with its start, its end (excluded) and the edits allowed."""
    starts = [min_chars, *(start for n in range(16) if (start := int(20 * 2 ** (n / 2))) > min_chars)]
    allowed = [max((e for length, e in EDITS.items() if length <= start), default=1) if edits is None else edits for start in starts]
    return list(zip(starts, [*starts[1:], 2**31 - 1], allowed))


def offsets(moves: int) -> list[int]:
    """Places of which some two lie ``n`` apart, for each ``n`` up to ``moves``."""
    step = isqrt(moves) + 1
    return [*range(step), *range(2 * step - 1, moves + step, step)]


def _places(edits: int) -> Column:
    """Where a line's pieces lie: ``side`` of the line, segments ``before`` theirs on that side, ``offset`` and the room it needs."""
    sides = ((1, edits // 2), (-1, (edits - 1) // 2))
    found = [(side, before, offset, offsets(before)[-1]) for side, last in sides for before in range(last + 1) for offset in offsets(before)]
    return F.array(*[F.struct(*[F.lit(x).alias(name) for x, name in zip(place, ("side", "before", "offset", "room"))]) for place in found])


def letter_counts(line: Column, letters: str) -> Column:
    """How often each of 16 letters stands in a line, packed into a long.

    Each count takes four bits: 0000, 0001, 0011, 0111, 1111, 1110, 1100, 1000, and again from
    the start. One more or less changes one bit, so two lines' counts differ at least by
    the number of bits in which these longs do.
    """

    def code(letter: str) -> Column:
        count = F.length(line) - F.length(F.replace(line, F.lit(letter), F.lit("")))
        return F.call_function("shiftright", F.lit(0b11110000), 8 - count.bitwiseAND(7)).bitwiseAND(15).cast("long")

    return reduce(Column.bitwiseOR, [F.shiftleft(code(letter), 4 * n) for n, letter in enumerate(letters)])


ABOUT = ("first", "key", "length", *LETTERS)
# Quarters of a band's shortest line in the first part of a line; the others are in the last.
CUTS = (1, 2, 3)
PARTS = tuple([f"part_{cut}_{n}" for n in range(2 * len(LETTERS))] for cut in CUTS)


def _bands_of(length: Column, bands: list[tuple[int, int, int]]) -> Column:
    """``start, edits`` of a line's own band, and of the one below if a line of that band can be near it."""
    return F.array_compact(F.array(*[F.when((length >= start) & (length < end + edits), F.struct(F.lit(start).alias("start"), F.lit(edits).alias("edits"))) for start, end, edits in bands]))


def part_letters(lines: DataFrame) -> DataFrame:
    """``key, start`` and the letter counts of two parts of each line, for each cut.

    The parts do not overlap, so an edit falls into one of them. It changes that part's counts by two
    at most: a letter more or less moves another one across the cut.
    """
    sizes = [F.floor(F.col("start") * n / 4).cast("int") for cut in CUTS for n in (cut, 4 - cut)]
    parts = F.array(*[F.right("line", size) if n % 2 else F.substring("line", F.lit(1), size) for n, size in enumerate(sizes)])
    counts = F.flatten(F.transform(parts, lambda part: F.array(*[letter_counts(part, letters) for letters in LETTERS.values()])))
    names = [name for cut in PARTS for name in cut]
    return lines.select("key", "start", counts.alias("counts")).select("key", "start", *[F.col("counts")[n].alias(name) for n, name in enumerate(names)])


def pieces(lines: DataFrame, bands: list[tuple[int, int, int]]) -> DataFrame:
    """``key, segment``: a hash of each piece of each line and its segment's place.

    A line also belongs to the band below if a line of that band can be near it.
    """
    banded = lines.select("key", "line", F.explode(_bands_of(F.col("length"), bands)).alias("band")).select("key", "line", "band.*")
    size = F.floor(F.col("start") / (F.col("edits") + 1)).cast("int")
    # Only the ends of a line are cut, so they are taken off it once.
    reach = size * (F.floor(F.col("edits") / 2).cast("int") + 1)
    ends = banded.select("key", "start", "edits", size.alias("size"), F.substring("line", F.lit(1), reach).alias("head"), F.right("line", reach).alias("tail"))
    places = reduce(lambda rest, edits: F.when(F.col("edits") == edits, _places(edits)).otherwise(rest), {b[2] for b in bands}, F.array().cast("array<struct<side:int,before:int,offset:int,room:int>>"))
    placed = ends.select("*", F.explode(places).alias("at")).select("*", "at.*", (F.col("at.before") * F.col("size") + F.col("at.offset")).alias("skipped"))
    width = F.col("size") - F.col("room")
    at_tail = F.substring("tail", F.length("tail") - F.col("skipped") - width + 1, width)
    piece = F.when(F.col("side") > 0, F.substring("head", F.col("skipped") + 1, width)).otherwise(at_tail)
    return placed.select("key", F.xxhash64("start", "side", "before", piece).alias("segment"))


def finer_keys(line: Column, segments: int) -> tuple[Column, Column]:
    """Keys a line is indexed under and those it probes for, for one edit: each is made of all segments but one."""
    length = F.length(line).cast("long")

    def keys(shorter: int) -> Column:
        def key(number: Column) -> Column:
            start, end = (F.floor((length - shorter) * n / segments).cast("int") for n in (number, number + 1))
            rest = F.substring(line, end + shorter + 1, F.length(line))
            return F.xxhash64(number, length - shorter, F.substring(line, F.lit(1), start), rest)

        return F.transform(F.sequence(F.lit(0), F.lit(segments - 1)), key)

    return keys(0), F.concat(keys(0), keys(1))


def _lines(docs: DataFrame) -> DataFrame:
    """``doc_id, row, place, line, key`` for the lines that are not blank."""
    lines = docs.select("doc_id", "row", F.posexplode(F.split("text", "\n")).alias("place", "line"))
    return lines.where(F.col("line").rlike(r"\S")).withColumn("key", F.xxhash64("line"))


def _distinct_texts(docs: DataFrame, distinct: DataFrame, min_chars: int) -> DataFrame:
    """``key, line`` of each distinct line long enough for edits. Only lines with copies are shuffled."""
    lines = _lines(docs).where(F.length("line") >= min_chars).select("key", "line")
    copied = distinct.where("n > 1").select("key")
    copies = join_dimension(lines, copied, "key", "inner").groupBy("key").agg(F.min("line").alias("line"))
    return join_dimension(lines, copied, "key", "left_anti").unionByName(copies)


def _allowed(length: Column, bands: list[tuple[int, int, int]]) -> Column:
    """The edits allowed for a line. A pair may have those of its shorter line, the fewer."""
    return reduce(lambda rest, band: F.when(length >= band[0], band[2]).otherwise(rest), bands, F.lit(0))


def _meeting(indexed: DataFrame, probing: DataFrame, bands: list[tuple[int, int, int]], any_order: bool = False, parts: tuple[list[str], ...] = ()) -> DataFrame:
    """``a, b``: the keys of lines that share a segment and may be near, the earlier one first.

    It must be the indexed one, unless ``any_order``. ``parts`` names further columns of letter
    counts; those of each list together differ by two for each edit at most.
    """
    # A few small rows can mean many comparisons, so tasks are not merged by their size.
    tasks = int(indexed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    a, b = (
        lines.repartition(tasks, "segment").select(*[F.col(c).alias(f"{c}_{side}") for c in (*ABOUT, "segment", *sum(parts, []))], _allowed(F.col("length"), bands).alias(f"allowed_{side}"))
        for lines, side in ((indexed, "a"), (probing, "b"))
    )
    allowed = F.least("allowed_a", "allowed_b")
    near = F.abs(F.col("length_a") - F.col("length_b")) <= allowed
    for counts in (LETTERS, *parts):
        near &= reduce(Column.__add__, [F.bit_count(F.col(f"{c}_a").bitwiseXOR(F.col(f"{c}_b"))) for c in counts]) <= 2 * allowed
    earlier = F.col("first_a") < F.col("first_b")
    met = a.join(b, (F.col("segment_a") == F.col("segment_b")) & near & (F.col("key_a") != F.col("key_b") if any_order else earlier))
    return met.select(F.when(earlier, F.col("key_a")).otherwise(F.col("key_b")).alias("a"), F.when(earlier, F.col("key_b")).otherwise(F.col("key_a")).alias("b"))


def _crowd_meeting(lines: DataFrame, crowded: DataFrame, commonest: DataFrame, settled: DataFrame, bands: list[tuple[int, int, int]]) -> DataFrame:
    """Pairs that may be near among lines that share crowded segments, for more than one edit.

    Lines of one template share many segments, which mostly have the same commonest line. So they
    meet by that line, once, and not again in each segment. ``settled`` lines are only indexed.
    Lines with one edit are left out.
    """
    ones = commonest.select("segment", F.col("key").alias("one"))
    met = join_dimension(crowded, ones, "segment", "inner").where(_allowed(F.col("length"), bands) > 1).select("one", "key").distinct()
    met = saved(met, "crowds")
    texts = join_dimension(lines.select(*ABOUT, "line"), met.select("key").distinct(), "key", "inner")
    counted = part_letters(texts.select("key", "line", F.explode(_bands_of(F.col("length"), bands)["start"]).alias("start")))
    crowds = saved(met.join(texts.drop("line"), "key").join(counted, "key"), "crowd-lines")
    left = saved(join_dimension(crowds, settled, "key", "left_anti"), "unsettled-lines")
    blocks = saved(left.groupBy("one", "start").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks")), "crowd-blocks")
    indexed, probing = (join_dimension(some, blocks, ["one", "start"], "inner") for some in (crowds, left))
    indexed = indexed.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    probing = probing.withColumn("block", F.pmod(F.xxhash64("key"), F.col("blocks")))
    dealt = [some.withColumn("segment", F.xxhash64("one", "start", "block")) for some in (indexed, probing)]
    return _meeting(*dealt, bands, parts=PARTS)


def _finer_meeting(lines: DataFrame, keys: DataFrame, bands: list[tuple[int, int, int]]) -> list[DataFrame]:
    """Pairs that may be within one edit, among lines that share crowded segments."""
    met = []
    for segments in FINER:
        lines = join_dimension(lines, keys, "key", "inner")
        index, probes = finer_keys(F.col("line"), segments)
        lines = saved(lines.select(*ABOUT, "line", index.alias("index"), probes.alias("probes")), "crowded-lines")
        indexed, probing = (lines.select(*ABOUT, F.explode(c).alias("segment")) for c in ("index", "probes"))
        lines = lines.select(*ABOUT, "line")
        crowded = saved(indexed.groupBy("segment").count().where(F.col("count") > CROWDED).select("segment"), "crowded-segments")
        if segments == FINER[-1] or crowded.isEmpty():
            return [*met, _meeting(indexed, probing, bands, any_order=True)]
        met.append(_meeting(indexed.join(crowded, "segment", "left_anti"), probing, bands, any_order=True))
        keys = saved(probing.join(crowded, "segment", "left_semi").select("key").distinct(), "crowded-keys")
    return met


def _near(met: DataFrame, lines: DataFrame, bands: list[tuple[int, int, int]]) -> DataFrame:
    """``key``: the later line of each pair that is near enough."""
    a, b = (lines.select(F.col("key").alias(x), F.col("line").alias(f"line_{x}")) for x in "ab")
    allowed = _allowed(F.least(F.length("line_a"), F.length("line_b")), bands)
    distance = F.call_function("levenshtein", F.col("line_a"), F.col("line_b"), allowed)
    pairs = saved(met.distinct(), "line-candidates").join(a, "a").join(b, "b")
    return saved(pairs.where(distance >= 0).select(F.col("b").alias("key")).distinct(), "near-lines")


def near_lines(docs: DataFrame, distinct: DataFrame, edits: int | None, min_chars: int) -> DataFrame:
    """``key``: the lines that an earlier one nearly equals. ``distinct`` has ``key, first, n``."""
    bands = length_bands(edits, min_chars)
    texts = saved(_distinct_texts(docs, distinct, min_chars).select("key", "line", F.length("line").alias("length")), "distinct-texts")
    # Most pieces stand in one line alone and go at once.
    shared = pieces(texts, bands).withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("segment")))
    shared = saved(shared.where("n > 1").withColumnRenamed("n", "sharing"), "shared-segments")
    keys = saved(shared.select("key").distinct(), "sharing-keys")
    counts = [letter_counts(F.col("line"), letters).alias(name) for name, letters in LETTERS.items()]
    found = join_dimension(texts, keys, "key", "inner").join(join_dimension(distinct, keys, "key", "inner"), "key")
    lines = saved(found.select("*", *counts), "sharing-lines")
    shared = join_dimension(shared, lines.select(*ABOUT, "n"), "key", "inner")
    crowded, rest = shared.where(F.col("sharing") > CROWDED), shared.where(F.col("sharing") <= CROWDED)
    if crowded.isEmpty():
        return _near(_meeting(rest, rest, bands), lines, bands)

    commonest = crowded.groupBy("segment").agg(F.min(F.struct(-F.col("n"), *ABOUT)).alias("one"))
    commonest = saved(commonest.select("segment", *[f"one.{c}" for c in ABOUT]), "commonest-lines")
    settled = _near(_meeting(commonest, crowded, bands, any_order=True), lines, bands)

    # Settled lines need no earlier partner any more, but can be one.
    # A line with one edit can also be near one that is a character longer and has more.
    one_edit = (_allowed(F.col("length"), bands) == 1) | (_allowed(F.col("length") - 1, bands) == 1)
    met = [_meeting(rest, join_dimension(rest, settled, "key", "left_anti"), bands), _crowd_meeting(lines, crowded, commonest, settled, bands)]
    finer = saved(crowded.where(one_edit).select("key").distinct(), "crowded-keys")
    if not finer.isEmpty():
        met += _finer_meeting(lines, finer, bands)
    return settled.unionByName(_near(reduce(DataFrame.unionByName, met), lines, bands)).distinct()


def repeated_lines(docs: DataFrame, edits: int | None = None, min_chars: int = MIN_CHARS) -> DataFrame:
    """``key, first, near``: lines to be removed somewhere, by the hash of the line.

    ``first`` is the ``doc_id, place`` of the first line that equals it, and
    ``near`` says that an even earlier line is within the edits allowed.
    """
    where = F.min(F.struct("doc_id", "place"))
    distinct = saved(_lines(docs).groupBy("key").agg(where.alias("first"), F.count(F.lit(1)).alias("n")), "distinct-lines")
    near = near_lines(docs, distinct, edits, min_chars).withColumn("near", F.lit(True))
    marked = distinct.join(near, "key", "left").withColumn("near", F.coalesce("near", F.lit(False)))
    return marked.where("n > 1 or near").select("key", "first", "near")


def without_repeated_lines(docs: DataFrame, edits: int | None = None, min_chars: int = MIN_CHARS) -> DataFrame:
    """Documents without the lines that an earlier line equals or nearly equals,
    and with ``n_lines`` and ``n_removed``.

    Earlier means a smaller ``doc_id`` (null first), then a place further up.
    Nearly means within ``edits`` edits, or those ``EDITS`` allows for the shorter
    line; lines under ``min_chars`` characters must be equal, and blank ones
    always stay. A null text stays null, with no lines; rows that repeat both id
    and text are treated alike. Input columns named like the two counts are replaced.
    """
    own = [name for name in docs.columns if name.lower() not in ("n_lines", "n_removed")]
    row = free_name(docs, "row")
    keyed = docs.select(*own, F.xxhash64("doc_id", text_key()).alias(row))
    narrow = keyed.select("doc_id", "text", F.col(row).alias("row"))
    repeated = saved(repeated_lines(narrow, edits, min_chars), "repeated-lines")
    found = join_dimension(_lines(narrow).select("row", "doc_id", "place", "key"), repeated, "key", "inner")
    extra = found.where(F.col("near") | (F.struct("doc_id", "place") != F.col("first")))
    removed = free_name(docs, "removed")
    places = saved(extra.groupBy("row").agg(F.collect_set("place").alias("places")), "removed-lines")
    marked = join_dimension(keyed, places.select(F.col("row").alias(row), F.col("places").alias(removed)), row, "left")

    def kept(lines: Column) -> Column:
        places = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col(removed))
        return F.array_join(F.transform(places, lambda at: lines[at]), "\n")

    # Bound to a variable, a text is split once and not once per line.
    rest = F.get(F.transform(F.array(F.split("text", "\n")), kept), F.lit(0))
    text = F.when(F.col(removed).isNull(), F.col("text")).otherwise(rest)
    breaks = F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit("")))
    counts = [F.coalesce(breaks + 1, F.lit(0)), F.coalesce(F.size(removed), F.lit(0))]
    return marked.select(*[text.alias(c) if c == "text" else c for c in own], *[n.cast("long").alias(c) for n, c in zip(counts, ("n_lines", "n_removed"))])


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that repeat earlier ones."""
    return without_repeated_lines(documents(spark, data_dir).select("doc_id", "text"))
