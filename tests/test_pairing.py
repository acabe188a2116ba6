"""The bucketed interval join against a brute-force pairing."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sensorwatch.operators.pairing import pair_readings, unpaired_readings

EPOCH = dt.datetime(2025, 1, 1)
SECOND = dt.timedelta(seconds=1)
TEN = dt.timedelta(seconds=10)


def at(seconds: float) -> dt.datetime:
    return EPOCH + dt.timedelta(microseconds=round(seconds * 1_000_000))


def temps(spark, rows):
    return spark.createDataFrame(
        [(k, v, at(s)) for k, v, s in rows], "warehouse_id string, temperature int, ts timestamp"
    )


def hums(spark, rows):
    return spark.createDataFrame([(k, v, at(s)) for k, v, s in rows], "warehouse_id string, humidity int, ts timestamp")


def brute_force(t_rows, h_rows, tol):
    out = Counter()
    for tk, tv, ts in t_rows:
        for hk, hv, hs in h_rows:
            if tk is not None and tk == hk and at(ts) - tol <= at(hs) <= at(ts) + tol:
                out[(tk, tv, at(ts), hv, at(hs))] += 1
    return out


def joined(spark, t_rows, h_rows, tol, salts=1):
    df = pair_readings(temps(spark, t_rows), hums(spark, h_rows), tol, salts=salts)
    assert df.columns == ["warehouse_id", "temperature", "temperature_ts", "humidity", "humidity_ts"]
    return Counter(tuple(r) for r in df.collect())


def test_fixed_cases(spark):
    cases = [
        ([("a", 1, 100)], [("a", 2, 90), ("a", 3, 110)], 2),
        ([("a", 1, 100)], [("a", 2, 89.999999), ("a", 3, 110.000001)], 0),
        ([("a", 1, 100), ("a", 2, 103)], [("a", 3, 101), ("a", 4, 104), ("a", 5, 107)], 6),
        ([("a", 1, 119)], [("a", 2, 121)], 1),
        ([("a", 1, 100), ("a", 1, 100)], [("a", 2, 100)], 2),
        ([("a", 1, 100)], [("b", 2, 100)], 0),
        ([(None, 1, 100)], [(None, 2, 100)], 0),
        ([("a", None, 100)], [("a", None, 95)], 1),
        ([("a", 1, -5)], [("a", 2, 3)], 1),
        ([("A", 1, 100)], [("a", 2, 100), ("a ", 3, 100)], 0),
    ]
    for t_rows, h_rows, n in cases:
        got = joined(spark, t_rows, h_rows, TEN)
        assert sum(got.values()) == n, (t_rows, h_rows)
        assert got == brute_force(t_rows, h_rows, TEN)


def test_salted_hot_bucket_pairs_exactly(spark):
    # One warehouse-bucket holds most rows, with repeated readings on both sides.
    t_rows = [("hot", 60 + i % 30, (i % 19) / 2) for i in range(120)] + [("hot", 85, 3)] * 10 + [("cold", 70, 4)]
    h_rows = [("hot", 60 + i % 25, (i % 23) / 2) for i in range(90)] + [("hot", 75, 3)] * 6 + [("cold", 71, -6)]
    want = brute_force(t_rows, h_rows, TEN)
    for salts in (2, 5, 16):
        assert joined(spark, t_rows, h_rows, TEN, salts=salts) == want


def test_zero_tolerance_pairs_equal_times(spark):
    t_rows = [("a", 1, 5), ("a", 2, 5.000001)]
    h_rows = [("a", 3, 5), ("a", 4, 5)]
    assert joined(spark, t_rows, h_rows, dt.timedelta(0)) == brute_force(t_rows, h_rows, dt.timedelta(0))


keys = st.sampled_from(["a", "b", None])
secs = st.integers(min_value=-40, max_value=80).map(lambda s: s / 2)
rows = st.lists(st.tuples(keys, st.integers(60, 90) | st.none(), secs), max_size=12)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(t_rows=rows, h_rows=rows, tol_s=st.sampled_from([0, 1, 2.5, 10, 30]))
def test_matches_brute_force_and_laws(spark, t_rows, h_rows, tol_s):
    tol = dt.timedelta(seconds=tol_s)
    got = joined(spark, t_rows, h_rows, tol)
    assert got == brute_force(t_rows, h_rows, tol)
    # Salting each warehouse-bucket changes where pairs meet, not which.
    assert joined(spark, t_rows, h_rows, tol, salts=3) == got
    # Swapping the roles of the two tables gives the same pairs.
    swapped = pair_readings(
        hums(spark, h_rows).withColumnRenamed("humidity", "temperature"),
        temps(spark, t_rows).withColumnRenamed("temperature", "humidity"),
        tol,
    )
    back = Counter((k, hv, hts, tv, tts) for k, tv, tts, hv, hts in swapped.collect())
    assert back == got
    # Every reading without a partner is reported once per row.
    lone = Counter(tuple(r) for r in unpaired_readings(temps(spark, t_rows), hums(spark, h_rows), tol).collect())
    expected = Counter(
        (k, v, at(s))
        for k, v, s in t_rows
        if k is not None and not any(k == hk and abs(at(s) - at(hs)) <= tol for hk, _, hs in h_rows)
    )
    assert Counter({(k, v, ts): n for (k, v, ts), n in lone.items()}) == expected


def test_larger_tolerance_keeps_pairs(spark):
    t_rows = [("a", 1, 0), ("a", 2, 7), ("b", 3, 50)]
    h_rows = [("a", 1, 3), ("a", 2, 16), ("b", 3, 61)]
    small, big = joined(spark, t_rows, h_rows, TEN), joined(spark, t_rows, h_rows, 3 * TEN)
    assert not (small - big)


def test_plan_has_no_cartesian_or_nested_loop(spark):
    df = pair_readings(temps(spark, [("a", 1, 0)]), hums(spark, [("a", 2, 1)]), TEN)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_readings_are_never_broadcast(spark):
    """Stored readings look small, but may be too many for the memory of one machine."""
    a, b = temps(spark, [("w", 1, 0), ("w", 2, 60)]), hums(spark, [("w", 3, 5)])
    for joined, rows in ((pair_readings(a, b, TEN), 1), (unpaired_readings(a, b, TEN), 1), (unpaired_readings(b, a, TEN), 0)):
        assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()
        assert joined.count() == rows
