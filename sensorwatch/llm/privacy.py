"""Personal data in texts, and the words that give it away.

Addresses, cards and phone numbers are found by their form. A word can reveal
such a value too: a rare project name that turns up beside one e-mail address
in text after text identifies its owner even when the address is blanked out.
How much a word discloses is estimated from the whole corpus, as the share of
its documents in which it stands beside the value, and in bits, as how much
likelier it makes the value. Words over both thresholds are treated as
personal data wherever they occur.
"""

from __future__ import annotations

import hashlib
import re
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from sensorwatch.llm.simhash import near_duplicates
from sensorwatch.llm.tables import documents, free_name, saved, text_key
from sensorwatch.operators.joins import join_dimension

KINDS = ("email", "ip", "card", "phone")
REVEALING = "revealing"
# What a span is generalised to.
LABELS = {"email": "<EMAIL>", "ip": "<IP>", "card": "<CARD>", "phone": "<PHONE>", REVEALING: "<NAME>"}

_LOCAL = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only start where a run of digits starts; saying so keeps long runs linear.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")
_TERM = r"\p{L}{4,}"
REACH = 60  # characters on each side of a value that count as beside it
_PYTHON_TERM = re.compile(r"[^\W\d_]{4,}")


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def emails(text: str) -> list[Span]:
    """Leftmost non-overlapping addresses. Each ``@`` is tried once with the
    characters before it, so the time is linear in the length of the text."""
    spans, free, at = [], 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1)
        free = at + 1
        if start < at and domain:
            free = domain.end()
            spans.append(Span("email", start, free))
        at = text.find("@", free)
    return spans


def luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [2 * v - 9 * (v > 4) for v in values[1::2]]) % 10 == 0


def personal_data(text: str) -> list[Span]:
    """All spans of the four kinds, by kind and position, in code points."""
    spans = emails(text)
    spans += [Span("ip", *m.span()) for m in _IP.finditer(text) if all(_small(part) for part in m[0].split("."))]
    for match in _CARD.finditer(text):
        digits = _NOT_DIGITS.sub("", match[0]) if match.end() - match.start() >= 16 else ""
        if 16 <= len(digits) <= 19 and luhn(digits):
            spans.append(Span("card", *match.span()))
    spans += [Span("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_NOT_DIGITS.sub("", m[0])) <= 15]
    return spans


def _small(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) <= 3 and int(part or 0) <= 255


_SPANS = T.ArrayType(
    T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])
)
_MENTIONS = T.ArrayType(
    T.StructType(
        [
            T.StructField("value", T.LongType()),
            T.StructField("terms", T.ArrayType(T.StringType())),
        ]
    )
)


@F.arrow_udf(_SPANS)
def _found(texts: pa.Array, terms: pa.Array) -> pa.Array:
    rows = []
    for text, revealing in zip(texts, terms):
        text, revealing = text.as_py() or "", set(revealing.as_py() or ())
        spans = personal_data(text)
        if revealing:
            spans += [Span(REVEALING, *m.span()) for m in _PYTHON_TERM.finditer(text) if m[0].lower() in revealing]
        rows.append([span._asdict() for span in spans])
    return pa.array(rows, to_arrow_type(_SPANS))


def words_beside(text: str, start: int, end: int) -> set[str]:
    """The words within reach of a value, without those that the reach cuts."""
    first, last = max(0, start - REACH), min(len(text), end + REACH)
    while 0 < first < start and text[first - 1].isalpha() and text[first].isalpha():
        first += 1
    while end < last < len(text) and text[last - 1].isalpha() and text[last].isalpha():
        last -= 1
    return {*_PYTHON_TERM.findall(text[first:start].lower()), *_PYTHON_TERM.findall(text[end:last].lower())}


@F.arrow_udf(_MENTIONS)
def _contexts(texts: pa.Array) -> pa.Array:
    """The words around each personal value."""
    rows = []
    for text in texts:
        text = text.as_py() or ""
        mentions = []
        for kind, start, end in personal_data(text):
            value = int.from_bytes(hashlib.blake2b(text[start:end].encode(), digest_size=8).digest(), "big", signed=True)
            mentions.append({"value": value, "terms": sorted(words_beside(text, start, end))})
        rows.append(mentions)
    return pa.array(rows, to_arrow_type(_MENTIONS))


def revealing_terms(docs: DataFrame, min_documents: int = 5, min_share: float = 0.5, min_bits: float = 8.0) -> DataFrame:
    """``row, terms``: per document (by row key) the words in it that reveal a value.

    A word is revealing if it stands beside one value in ``min_documents``
    different documents, in ``min_share`` of all documents that hold the word,
    and makes the value ``min_bits`` bits likelier than it is at large. Near
    duplicates count as one document; a signature under different texts doesn't.
    """
    mentions = saved(
        docs.select("row", F.explode(_contexts("text")).alias("m")).select("row", "m.*"), "personal-mentions"
    )
    beside = mentions.select("row", "value", F.explode("terms").alias("term"))
    pairs = beside.groupBy("term", "value").agg(F.count_distinct("row").alias("together")).where(F.col("together") >= min_documents)
    value_rows = mentions.groupBy("value").agg(F.count_distinct("row").alias("value_rows"))
    total = docs.agg(F.count(F.lit(1)).alias("n")).first()["n"]

    def passes(share: Column) -> Column:
        return (share >= min_share) & (F.log2(share * total / F.col("value_rows")) >= min_bits)

    # A word is in at least the documents in which it stands beside any value. Only
    # words that can still pass with so few are looked for in the corpus.
    beside_rows = beside.groupBy("term").agg(F.count_distinct("row").alias("beside_rows"))
    possible = pairs.join(beside_rows, "term").join(value_rows, "value").where(passes(F.col("together") / F.col("beside_rows")))
    candidates = saved(possible.drop("beside_rows"), "revealing-candidates")
    words = docs.select("row", F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(_TERM), F.lit(0)))).alias("term"))
    holding = saved(words.join(candidates.select("term").distinct(), "term", "left_semi"), "revealing-occurrences")
    term_rows = holding.groupBy("term").agg(F.count(F.lit(1)).alias("term_rows"))
    revealing = candidates.join(term_rows, "term").where(passes(F.least(F.col("together") / F.col("term_rows"), F.lit(1.0))))
    revealing = saved(revealing.select("term", "value"), "revealing-words")
    if not revealing.isEmpty():
        standing = saved(join_dimension(beside, revealing, ["term", "value"], "inner").distinct(), "revealing-mentions")
        holders = join_dimension(docs, standing.select("row").distinct(), "row", "inner")
        groups = near_duplicates(holders.select(F.col("row").alias("doc_id"), "text")).select(F.col("doc_id").alias("row"), "component").distinct()
        different = standing.join(groups, "row").groupBy("term", "value").agg(F.count_distinct("component").alias("documents"))
        revealing = different.where(F.col("documents") >= min_documents)
    found = holding.join(revealing.select("term").distinct(), "term", "left_semi")
    return found.groupBy("row").agg(F.collect_set("term").alias("terms"))


def personal_spans(docs: DataFrame, into: str = "spans") -> DataFrame:
    """Documents with an array of ``kind, start, end`` spans, by kind and position.

    Positions are in code points, the end excluded. Null texts count as empty;
    repeated rows get equal spans. An input column named ``into`` is replaced.
    """
    row, words = free_name(docs, "row"), free_name(docs, "revealing")
    keyed = docs.withColumn(row, F.xxhash64("doc_id", text_key()))
    terms = revealing_terms(keyed.select(F.col(row).alias("row"), "text")).select(F.col("row").alias(row), F.col("terms").alias(words))
    marked = join_dimension(keyed, saved(terms, "revealing-by-document"), row, "left")
    return marked.withColumn(into, _found("text", words)).drop(row, words)


@F.arrow_udf(T.StringType())
def _generalised(texts: pa.Array, spans: pa.Array) -> pa.Array:
    out = []
    for text, found in zip(texts, spans):
        text = text.as_py()
        pieces, end = [], 0
        for span in sorted(found.as_py() or (), key=lambda s: (s["start"], -s["end"])):
            if span["start"] >= end:
                pieces += [text[end : span["start"]], LABELS[span["kind"]]]
            end = max(end, span["end"])
        out.append(text if text is None else "".join([*pieces, text[end:]]))
    return pa.array(out, pa.string())


def sanitised(docs: DataFrame) -> DataFrame:
    """Documents whose texts have each personal span replaced by its label."""
    spans = free_name(docs, "spans")
    return personal_spans(docs, spans).withColumn("text", _generalised("text", spans)).drop(spans)


def _listed(spans: str, kinds: tuple[str, ...]):
    chosen = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's personal data: counts by kind and the list of spans."""
    found = personal_spans(documents(spark, data_dir).select("doc_id", "text"))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [F.size(F.array_remove(kinds, kind)) for kind in KINDS]
    counts = [(F.size(kinds) - rest).cast("long").alias(f"n_{kind}") for kind, rest in zip(KINDS, counts)]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(_listed("spans", KINDS), 256).alias("base_sha256"),
        _listed("spans", (*KINDS, REVEALING)).alias("spans"),
    )
