"""Generated inputs for ranks and shares, checked against brute force."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rewardscope.operators.concentration import share_profile
from rewardscope.operators.ranking import global_row_number, nearest_rank_quantiles

# Amounts mix small and huge values, repeats and negatives.
amounts = st.one_of(st.integers(-50, 50), st.integers(0, 10**15), st.sampled_from([7, 7, 7, 10**9]))
groups = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), amounts), min_size=1, max_size=120)
SLOW = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def brute_nakamoto(values, pct=33):
    total = sum(values)
    if total == 0:
        return None
    running = 0
    for k, v in enumerate(sorted(values, reverse=True), 1):
        running += v
        if running * 100 >= total * pct:
            return k
    return None


@SLOW
@given(groups)
def test_generated_nakamoto(spark, many_slices, data):
    rows = [(g, f"e{i}", a) for i, (g, a) in enumerate(data)]
    df = spark.createDataFrame(rows, "g string, e string, a bigint")
    got = {r["g"]: r["nakamoto_coefficient"] for r in share_profile(df, ["g"], "e", "a", (10,), 33).collect()}
    for g in {r[0] for r in rows}:
        assert got[g] == brute_nakamoto([a for gg, _, a in rows if gg == g])


@SLOW
@given(groups)
def test_generated_quantiles(spark, many_slices, data):
    rows = [(g, f"e{i}", a) for i, (g, a) in enumerate(data)]
    df = spark.createDataFrame(rows, "g string, e string, a bigint")
    got = {r["g"]: r for r in nearest_rank_quantiles(df, ["g"], "e", "a", [(1, 4), (1, 2), (3, 4)]).collect()}
    for g in {r[0] for r in rows}:
        values = sorted(a for gg, _, a in rows if gg == g)
        for (num, den), col in (((1, 4), "q1_4"), ((1, 2), "q1_2"), ((3, 4), "q3_4")):
            assert got[g][col] == values[math.ceil(num * len(values) / den) - 1]


@SLOW
@given(st.lists(st.one_of(st.floats(-1e6, 1e6, allow_nan=False), st.sampled_from([0.0, 1.5])), min_size=1, max_size=150))
def test_generated_rank(spark, many_slices, values):
    rows = [(f"k{i:04d}", v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "key string, value double")
    got = {r["key"]: r["rank"] for r in global_row_number(df, "value", "key").collect()}
    want = {k: i + 1 for i, (k, _) in enumerate(sorted(rows, key=lambda kv: (-kv[1], kv[0])))}
    assert got == want
