"""Toxicity scoring by a weighted grammar over clauses.

Small transducers read the words of a clause as symbols. One marks hostile
words that follow a negation, one those that follow a verb of reporting, one
those aimed at somebody. They are composed into a single machine, and what it
puts out for a clause is weighed, so ``you are an idiot`` counts for more than
``nobody called her an idiot``. Whom a threat is aimed at mostly follows it, as in
``I will kill you``, so another transducer reads clauses with threats backwards first.

Which words are hostile is learned from labelled documents, as whole words and
as stems, beside a short list of threats.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from functools import reduce
from itertools import product
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorwatch.llm.tables import documents, saved
from sensorwatch.sources.messages import read_table

# Function words and verbs of the grammar, in English, German, French and Spanish.
NEGATIONS = frozenset("not no never nobody isn't aren't don't nicht kein keine nie pas jamais nunca jamás".split())
REPORTS = frozenset("said says wrote called calls claimed quoted sagte schrieb nannte disait écrivait dijo escribió llamó".split())
TARGETS = frozenset("you your you're he she they him her them du dich ihr tu toi vous tú usted ustedes".split())
THREATS = frozenset("kill murder strangle stab shoot hurt töten ermorden tuer assassiner matar asesinar".split())

STEM_LENGTHS = (4, 5, 6)
WORDS = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
CLAUSES = re.compile(r"[.!?;:,\n]+")

# How likely a matched word makes its clause toxic, by kind and marks:
# a = aimed at somebody, n = negated, r = reported.
KINDS = {"insult": 0.45, "threat": 0.1}
AIMED = {"insult": 0.95, "threat": 0.9}
DAMPING = {"n": 0.3, "r": 0.5}


class Transducer(NamedTuple):
    """A finite-state machine that rewrites symbols: ``arcs[state, symbol]`` is
    the next state and the symbol put out. State 0 is the start."""

    arcs: dict[tuple[int, str], tuple[int, str]]


def alphabet() -> list[str]:
    marks = ["".join(m for m in chosen if m) for chosen in product(("", "a"), ("", "n"), ("", "r"))]
    return ["word", "negation", "report", "target"] + [f"{kind}/{mark}" for kind in KINDS for mark in marks]


def marker(trigger: str, mark: str, reach: int, kinds: Iterable[str] = tuple(KINDS)) -> Transducer:
    """Puts ``mark`` on hostile words of these kinds up to ``reach`` words after a trigger."""
    arcs = {}
    for state, symbol in product(range(reach + 1), alphabet()):
        if symbol == trigger:
            arcs[state, symbol] = reach, symbol
            continue
        marked = symbol
        kind, _, marks = symbol.partition("/")
        if state and kind in kinds:
            marked = f"{kind}/{''.join(sorted({*marks, mark}))}"
        arcs[state, symbol] = max(state - 1, 0), marked
    return Transducer(arcs)


def compose(first: Transducer, second: Transducer) -> Transducer:
    """One machine that does what ``second`` does with the output of ``first``."""
    numbers = {(0, 0): 0}
    arcs = {}
    todo = [(0, 0)]
    while todo:
        a, b = pair = todo.pop()
        for symbol in alphabet():
            next_a, between = first.arcs[a, symbol]
            next_b, out = second.arcs[b, between]
            if (next_a, next_b) not in numbers:
                numbers[next_a, next_b] = len(numbers)
                todo.append((next_a, next_b))
            arcs[numbers[pair], symbol] = numbers[next_a, next_b], out
    return Transducer(arcs)


GRAMMAR = reduce(compose, (marker("negation", "n", 4), marker("report", "r", 6), marker("target", "a", 5)))
BACKWARDS = marker("target", "a", 5, ["threat"])


def rewritten(machine: Transducer, symbols: Iterable[str]) -> list[str]:
    """What a machine puts out for a clause."""
    state, out = 0, []
    for symbol in symbols:
        state, put = machine.arcs[state, symbol]
        out.append(put)
    return out


def weight(symbol: str) -> float:
    """The weight of a symbol the grammar puts out; 0 for harmless words."""
    kind, _, marks = symbol.partition("/")
    if kind not in KINDS:
        return 0.0
    value = AIMED[kind] if "a" in marks else KINDS[kind]
    for mark in marks:
        value *= DAMPING.get(mark, 1.0)
    return value


_FUNCTION_WORDS = {
    **dict.fromkeys(REPORTS, "report"),
    **dict.fromkeys(TARGETS, "target"),
    **dict.fromkeys(NEGATIONS, "negation"),
}
_WEIGHTS = {symbol: weight(symbol) for symbol in alphabet()}


def _symbol(word: str, hostile: bool) -> str:
    if hostile:
        return "threat/" if word in THREATS else "insult/"
    return _FUNCTION_WORDS.get(word, "word")


def scorer(lexicon: dict[str, float]) -> Callable[[str], float]:
    """A function that scores a text from 0 to 1.

    ``lexicon`` gives hostile words and stems (ending in ``*``) their strength.
    A clause scores as the chance that at least one of its matches is toxic,
    taken as independent, and a text as the same over its clauses.
    """
    words = {term: strength for term, strength in lexicon.items() if not term.endswith("*")}
    words |= {word: 1.0 for word in THREATS}
    stems = {term[:-1]: strength for term, strength in lexicon.items() if term.endswith("*")}
    lengths = sorted({len(stem) for stem in stems})

    def strength(word: str) -> float:
        return max([words.get(word, 0.0), *(stems.get(word[:n], 0.0) for n in lengths)])

    def score(text: str) -> float:
        text = text.lower()
        hostile = {word: value for word in set(WORDS.findall(text)) if (value := strength(word))}
        if not hostile:
            return 0.0
        clean = 1.0
        for clause in CLAUSES.split(text):
            tokens = WORDS.findall(clause)
            if hostile.keys().isdisjoint(tokens):
                continue
            symbols = [_symbol(token, token in hostile) for token in tokens]
            if "threat/" in symbols:
                symbols = rewritten(BACKWARDS, reversed(symbols))[::-1]
            for token, out in zip(tokens, rewritten(GRAMMAR, symbols)):
                clean *= 1.0 - _WEIGHTS[out] * hostile.get(token, 0.0)
        return 1.0 - clean

    return score


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Texts with their ``toxic`` label: all of them, or about ``max_rows``
    picked by a hash of the id where there are more. Null ids, texts and labels
    are left out; an id labelled more than once counts as toxic if any label says so."""
    labels = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = max_rows / max(labels.count(), 1)
    picked = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.lit(int(min(share, 1.0) * 1_000_000))
    texts = docs.where("text is not null").select("doc_id", "text")
    return texts.join(F.broadcast(labels.where(picked)), "doc_id").select("text", "toxic")


def _least_share(part: str, n: str) -> Column:
    """The lower end of Wilson's interval, three standard errors wide, for a share."""
    share, n, z2 = F.col(part) / F.col(n), F.col(n), 9.0
    margin = 3.0 * F.sqrt(share * (1 - share) / n + z2 / (4 * n * n))
    return (share + z2 / (2 * n) - margin) / (1 + z2 / n)


def learn_lexicon(sample: DataFrame, max_terms: int = 2000, least: float = 0.5) -> dict[str, float]:
    """Words and stems that give toxic documents away, with their strength.

    A word is as strong as the share of toxic documents among those that hold
    it, and a stem as the share of toxic words among those that begin with it,
    at the lower end of a confidence interval. So a word needs about ten toxic
    documents and a stem about ten words, with hardly a clean one among them.
    Documents with the same three longest words are taken for copies of one
    text and count once. At most ``max_terms`` terms are kept, the strongest first.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}{3,}"), F.lit(0)))
    by_length = F.array_sort(F.transform("words", lambda word: F.struct(-F.length(word), word)))
    word_counts = (
        sample.select("toxic", words.alias("words"))
        .groupBy(F.slice(by_length, 1, 3).alias("copies"))
        .agg(F.max_by("words", "toxic").alias("words"), F.max("toxic").alias("toxic"))
        .select("toxic", F.explode("words").alias("term"))
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("n"))
    )
    word_counts = saved(word_counts, "toxic-words")
    stems = F.explode(F.array(*[F.substring("term", 1, length) for length in STEM_LENGTHS]))
    stem_counts = (
        word_counts.where(F.length("term") > max(STEM_LENGTHS))
        .select(stems.alias("stem"), (2 * F.col("toxic") > F.col("n")).cast("int").alias("toxic"))
        .groupBy(F.concat("stem", F.lit("*")).alias("term"))
        .agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("n"))
    )
    terms = word_counts.unionByName(stem_counts).withColumn("strength", _least_share("toxic", "n"))
    best = terms.where(F.col("strength") >= least).orderBy(F.desc("strength"), "term").limit(max_terms)
    return {row["term"]: row["strength"] for row in best.collect()}


def toxicity(text: Column, lexicon: dict[str, float]) -> Column:
    """The score of a text column; null and empty texts score 0."""

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(map(scorer(lexicon), _texts(texts)), pa.float64())

    return scored(text)


def _texts(texts: pa.Array) -> Iterable[str]:
    return (text.as_py() or "" for text in texts)


def document_toxicity(
    spark: SparkSession, data_dir: str, max_sample_rows: int = 20_000, threshold: float = 0.3
) -> DataFrame:
    """Every document's toxicity score.

    A quarter of the documents, picked by a checksum of the id, is held out:
    their labels are never learned from and can measure the scores. From the
    other labels a sample of about ``max_sample_rows`` is learned from.
    """
    docs = documents(spark, data_dir).select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    lexicon = learn_lexicon(labelled_sample(docs, labels, max_sample_rows))
    scored = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), toxicity(F.col("text"), lexicon).alias("score"))
    return scored.withColumn("predicted", F.when(F.col("score") >= threshold, 1).otherwise(0))
