"""A ledger of quality rules.

Every rule is evaluated once per document. The ledger keeps what was measured
and one bit per failed rule, so a policy (a named, versioned choice of rules)
is a bit mask: documents can be judged again under another policy, and the
effect of leaving a rule out counted, without reading a text again.
"""

from __future__ import annotations

from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorwatch.llm.tables import documents, free_name

MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_stutter_words",
)
WINDOW = 5
SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\v\f\r"


class Rule(NamedTuple):
    name: str
    fails: str  # SQL condition over the measurements


class Policy(NamedTuple):
    name: str
    version: int
    rules: tuple[str, ...]


# A rule's bit is its position here: append new rules, never reorder them.
RULES = (
    Rule("too_short", "n_words < 10"),
    Rule("repeated_passages", "100 * n_repeat_words > 20 * n_words"),
    Rule("symbols", "10 * n_symbols > n_words"),
    Rule("repeated_lines", "2 * n_dup_lines > n_lines"),
    Rule("stuttering", "2 * n_stutter_words > n_words"),
)
BASE = Policy("base", 1, ("too_short", "repeated_passages"))
PROSE = Policy("prose", 1, tuple(rule.name for rule in RULES))


def mask(policy: Policy, rules: tuple[Rule, ...] = RULES) -> int:
    names = [rule.name for rule in rules]
    return sum(1 << names.index(name) for name in set(policy.rules))


def measure(text: str) -> tuple[int, ...]:
    """The values of :data:`MEASURES` for one text.

    ``n_repeat_words`` counts the words inside five-word windows that occur
    more than once in the text; ``n_dup_lines`` the lines with a word that
    equal an earlier line; ``n_stutter_words`` the words equal to the one before.
    """
    raw = text.encode()
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    windows = list(zip(*(words[i:] for i in range(WINDOW))))
    repeated = 0
    if len(set(windows)) < len(windows):
        seen, twice = set(), set()
        for window in windows:
            (twice if window in seen else seen).add(window)
        end = 0
        for start, window in enumerate(windows):
            if window in twice:
                repeated += start + WINDOW - max(start, end)
                end = start + WINDOW
    return (
        len(words),
        len(text) - sum(map(text.count, BLANKS)),
        sum(map(text.count, SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
        repeated,
        sum(map(bytes.__eq__, words, words[1:])),
    )


_MEASURED = T.StructType([T.StructField(name, T.LongType()) for name in MEASURES])


@F.arrow_udf(_MEASURED)
def _measured(texts: pa.Array) -> pa.Array:
    columns = zip(*(measure(text.as_py() or "") for text in texts))
    arrays = [pa.array(column, pa.int64()) for column in columns] or [pa.array([], pa.int64())] * len(MEASURES)
    return pa.StructArray.from_arrays(arrays, names=list(MEASURES))


def rule_ledger(docs: DataFrame, text: str = "text", into: str = "ledger", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Documents with a struct column of the measurements and ``failed_rules``.

    A null text counts as empty. Every row is judged by itself, so repeated
    rows get equal ledgers. An input column named ``into`` is replaced; other
    columns stay, whatever their names.
    """
    measured = docs.withColumn(into, _measured(F.col(text)))
    values = {name: f"`{into}`.`{name}`" for name in MEASURES}
    bits = F.lit(0).cast("long")
    for bit, rule in enumerate(rules):
        condition = " ".join(values.get(word, word) for word in rule.fails.split())
        bits = bits.bitwiseOR(F.when(F.expr(condition), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long"))
    return measured.withColumn(into, F.col(into).withField("failed_rules", bits))


def passes(policy: Policy, ledger: str = "ledger", rules: tuple[Rule, ...] = RULES):
    """Whether a document fails none of the policy's rules."""
    return F.col(ledger)["failed_rules"].bitwiseAND(F.lit(mask(policy, rules))) == 0


def ablation(ledgers: DataFrame, policy: Policy, ledger: str = "ledger", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Per rule of the policy: how many documents fail it, and how many would
    be kept if only this rule were left out.

    Ledgers are first counted by their failure bits, at most one row per
    combination of rules, so no document is looked at once per rule.
    """
    failed = F.col(ledger)["failed_rules"].bitwiseAND(F.lit(mask(policy, rules)))
    counts = ledgers.groupBy(failed.alias("failed")).agg(F.count(F.lit(1)).alias("documents"))
    chosen = [(rule.name, 1 << bit) for bit, rule in enumerate(rules) if rule.name in policy.rules]
    rule = F.explode(F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(bit).alias("bit")) for name, bit in chosen]))
    hit = F.col("failed").bitwiseAND(F.col("rule.bit")) != 0
    only = F.col("failed") == F.col("rule.bit")
    return (
        counts.withColumn("rule", rule)
        .groupBy(F.col("rule.rule").alias("rule"))
        .agg(
            F.sum(F.when(hit, F.col("documents")).otherwise(0)).alias("failing"),
            F.sum(F.when(only, F.col("documents")).otherwise(0)).alias("kept_without_rule"),
        )
    )


def keep_good(docs: DataFrame, policy: Policy = PROSE) -> DataFrame:
    """The documents that pass the policy, with their own columns only."""
    column = free_name(docs, "ledger")
    return rule_ledger(docs, into=column).where(passes(policy, column)).drop(column)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's measurements, failed rules and verdicts."""
    judged = rule_ledger(documents(spark, data_dir).select("doc_id", "text"))
    return judged.select(
        "doc_id",
        *[F.col("ledger")[name].alias(name) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        (~passes(BASE)).alias("base_failed"),
        passes(PROSE).alias("kept"),
        F.col("ledger.failed_rules").alias("failed_rules"),
    )
