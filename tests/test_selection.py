"""Ranks, shares and quartiles of groups cut into slices, against brute force."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from rewardscope.operators.concentration import share_profile
from rewardscope.operators.ranking import global_row_number, nearest_rank_quantiles, positions
from rewardscope.plans.rollups import daily_voting_lamports
from rewardscope.sources.tables import read_table

pytestmark = pytest.mark.usefixtures("many_slices")


def brute_nakamoto(amounts, pct=33):
    total = sum(amounts)
    if total == 0:
        return None
    running = 0
    for k, a in enumerate(sorted(amounts, reverse=True), 1):
        running += a
        if running * 100 >= total * pct:
            return k
    return None


def profiles(df, **kw):
    return {r["g"]: r.asDict() for r in share_profile(df, ["g"], "e", "a", **kw).collect()}


def check_profiles(found, rows):
    """Every field of every group, recomputed from ``(group, entity, amount)`` rows."""
    by_group = {}
    for g, _, a in rows:
        by_group.setdefault(g, []).append(a)
    assert found.keys() == by_group.keys()
    for g, amounts in by_group.items():
        top = sorted(amounts, reverse=True)
        want = {"g": g, "entities": len(top), "total": sum(top), "nakamoto_coefficient": brute_nakamoto(top)}
        assert found[g] == want | {f"top_{n}": sum(top[:n]) for n in (10, 50, 100)}


def made_up_groups(spark, seed):
    rng = random.Random(seed)
    rows = []
    # Made-up amounts: spread, heavy ties, near-equal values,
    # negative and zero amounts, a zero-total group and single-row groups.
    for i in range(400):
        rows.append(("spread", f"e{i}", int(10 ** rng.uniform(0, 12))))
    for i in range(300):
        rows.append(("ties", f"e{i}", 5_000 if i % 3 else 7))
    for i in range(500):
        rows.append(("dense", f"e{i}", 10**12 + rng.randrange(0, 10**6)))
    for i in range(50):
        rows.append(("signed", f"e{i}", rng.randrange(-1000, 3000)))
    # Two far values around 200 neighbours that hold the 33% point and the median.
    low = 2**40
    rows += [("cluster", "lo", low), ("cluster", "hi", low + 10**10)]
    rows += [("cluster", f"c{i}", low + 5 * 10**9 + i) for i in range(200)]
    rows += [("zero", "a", 5), ("zero", "b", -5), ("one", "a", 9), ("neg", "a", -3), ("neg", "b", -8)]
    return rows, spark.createDataFrame(rows, "g string, e string, a bigint")


def test_profile_of_groups(spark):
    rows, df = made_up_groups(spark, 1)
    check_profiles(profiles(df), rows)


def test_a_null_group_is_a_group(spark):
    rows = [(None, "a", 5), (None, "b", 4), ("x", "a", 1)]
    check_profiles(profiles(spark.createDataFrame(rows, "g string, e string, a bigint")), rows)


def test_one_group_and_one_large_tie_are_split(spark):
    df = spark.range(4000).select(F.lit("g").alias("g"), F.concat(F.lit("same-start-"), "id").alias("e"), F.lit(7).alias("a"))
    slices = positions(df, ["g"], "a", "e").where(F.col("group_rows") == 4000)
    assert slices.agg(F.count_distinct("position")).first()[0] == 4000
    sizes = df.repartitionByRange("g", F.desc("a"), "e").groupBy(F.spark_partition_id()).count().collect()
    assert max(r["count"] for r in sizes) < 1500


@pytest.mark.parametrize("n,k", [(10, 4), (30, 10), (60, 20), (100, 33)])
def test_equal_rewards(spark, n, k):
    df = spark.createDataFrame([("d", f"v{i}", 10**9) for i in range(n)], "g string, e string, a bigint")
    assert profiles(df)["d"]["nakamoto_coefficient"] == k


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_daily_concentration_on_tables(spark, data, request):
    folder = request.getfixturevalue("sf001") if data == "sf0.01" else request.getfixturevalue("odd")
    daily = daily_voting_lamports(read_table(spark, folder, "block_rewards")).select(
        F.col("reward_date").alias("g"), F.col("pubkey").alias("e"), F.col("lamports").alias("a")
    )
    check_profiles(profiles(daily), [tuple(r) for r in daily.collect()])


def test_quantiles_equal_nearest_rank(spark):
    rows, df = made_up_groups(spark, 2)
    got = {r["g"]: r for r in nearest_rank_quantiles(df, ["g"], "e", "a", [(1, 4), (1, 2), (3, 4)]).collect()}
    for g in {r[0] for r in rows}:
        values = sorted(a for gg, _, a in rows if gg == g)
        for (num, den), col in (((1, 4), "q1_4"), ((1, 2), "q1_2"), ((3, 4), "q3_4")):
            assert got[g][col] == values[math.ceil(num * len(values) / den) - 1], (g, col)


def test_rank_with_ties(spark):
    rng = random.Random(5)
    # Made-up values with ties at 0 and repeats.
    rows = [(f"k{i:04d}", rng.choice([0.0, 0.0, 1.5, -2.0, rng.random() * 100])) for i in range(600)]
    df = spark.createDataFrame(rows, "key string, value double")
    got = {r["key"]: r["rank"] for r in global_row_number(df, "value", "key").collect()}
    want = {k: i + 1 for i, (k, _) in enumerate(sorted(rows, key=lambda kv: (-kv[1], kv[0])))}
    assert got == want
