"""Loads that are repeated or cut into portions leave the same store."""

from __future__ import annotations

from collections import Counter

from helpers import assert_same_bag, duckdb_rows
from sensorwatch.plans import ingest, quality
from sensorwatch.sources.messages import HUMIDITY_MESSAGES, TEMPERATURE_MESSAGES, read_messages


def stored(spark, store) -> tuple[Counter, Counter]:
    return Counter(ingest.reading_history(spark, store).collect()), Counter(ingest.quarantined_messages(spark, store).collect())


def test_portions_and_repeats_equal_one_load(spark, odd_dir, tmp_path):
    once, often = str(tmp_path / "once"), str(tmp_path / "often")
    ingest.load_topics(spark, odd_dir, once)
    tables = [read_messages(spark, odd_dir, name) for name in (TEMPERATURE_MESSAGES, HUMIDITY_MESSAGES)]
    for portion in ("offset % 3 = 0", "offset % 3 < 2", "true", "false"):
        ingest.load_messages(*[table.where(portion) for table in tables], often)
    history, quarantine = stored(spark, once)
    assert stored(spark, often) == (history, quarantine)
    assert_same_bag(history.elements(), duckdb_rows(odd_dir, ingest.INGEST_READINGS_SQL))
    assert_same_bag(quarantine.elements(), duckdb_rows(odd_dir, quality.QUARANTINE_BAD_MESSAGES_SQL))
    messages = quality.all_messages(spark, odd_dir).select(*quality.MESSAGE_KEY).distinct().count()
    assert sum(history.values()) + sum(quarantine.values()) == messages


def test_a_load_that_failed_halfway_is_completed(spark, sf0001, tmp_path):
    """A failed job may leave some of its files; here the second file of a finished load is missing."""
    whole, torn = str(tmp_path / "whole"), tmp_path / "torn"
    ingest.load_topics(spark, sf0001, whole)
    spark.read.parquet(whole).where("offset % 2 = 0").write.partitionBy("part").parquet(str(torn))
    ingest.load_topics(spark, sf0001, str(torn))
    assert stored(spark, str(torn)) == stored(spark, whole)
