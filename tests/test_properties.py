"""Laws that hold on any input: ordering of shares, totals that add up,
monotone sweeps, ranks equal to a brute-force ranking, and independence from
row order and partition count."""

from __future__ import annotations

import random

from builders import SOL, blocks, rewards
from pyspark.sql import functions as F

from rewardscope.operators.ranking import global_row_number
from rewardscope.plans import concentration, economics
from rewardscope.sources.tables import read_table


def test_top_shares_are_ordered(spark, sf001):
    for r in concentration.reward_concentration(read_table(spark, sf001, "block_rewards")).collect():
        if r["pct_rewards_top_10"] is not None:
            assert r["pct_rewards_top_10"] <= r["pct_rewards_top_50"] <= r["pct_rewards_top_100"] <= 100.0


def test_bucket_totals_add_up(spark, sf001):
    df = read_table(spark, sf001, "blocks")
    since = df.where(F.col("block_timestamp") >= F.lit("2026-03-01T00:00:00Z").cast("timestamp")).count()
    assert sum(r["total_blocks"] for r in concentration.block_share_buckets(df).collect()) == since


def test_cumulative_shares_never_fall(spark, sf001):
    rows = concentration.block_vs_mev_cumulative(read_table(spark, sf001, "blocks"), read_table(spark, sf001, "jito_mev")).collect()
    for col in ("cum_pct_blocks", "cum_pct_mev"):
        values = [r[col] for r in rows]
        assert values == sorted(values)
        assert values[-1] == 100.0


def test_profitable_count_never_rises_with_cost(spark, sf001):
    t = {n: read_table(spark, sf001, n) for n in ("validator_snapshots", "block_rewards", "blocks", "jito_mev", "sol_prices")}
    rev = economics.validator_revenue(t["validator_snapshots"], t["block_rewards"], t["blocks"], t["jito_mev"])
    rows = sorted(economics.vote_cost_sweep(rev, t["sol_prices"]).collect(), key=lambda r: r["vote_cost"])
    counts = [r["profitable"] for r in rows]
    assert counts == sorted(counts, reverse=True)
    assert all(r["profitable"] + r["underwater"] == r["total"] for r in rows)


def test_rank_equals_brute_force(spark, many_slices):
    rng = random.Random(7)
    # Made-up values with a large tie at 0 and at 1.5, negatives, and repeats.
    values = [0.0] * 300 + [1.5] * 80 + [rng.choice([-2.0, 0.001, 3.0, 1e-9, 250.0, rng.random() * 10]) for _ in range(400)]
    rows = [(f"{rng.choice('ABCDEFGHJKLMNPQRSTUVWXYZabcdefgh')}{i:05d}", v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "key string, value double").repartition(7)
    got = {r["key"]: r["rank"] for r in global_row_number(df, "value", "key").collect()}
    ordered = sorted(rows, key=lambda kv: (-kv[1], kv[0].encode()))
    want = {k: i + 1 for i, (k, _) in enumerate(ordered)}
    assert got == want


def test_results_do_not_depend_on_partitioning(spark):
    rng = random.Random(3)
    # Made-up reward rows.
    rows = [(f"v{rng.randrange(40)}", f"2026-01-0{rng.randrange(1, 6)}", rng.randrange(0, 3 * SOL)) for _ in range(2000)]
    base = rewards(spark, rows)
    a = sorted(tuple(r) for r in concentration.reward_concentration(base.coalesce(1)).collect())
    b = sorted(tuple(r) for r in concentration.reward_concentration(base.repartition(13).orderBy(F.rand(5))).collect())
    assert a == b


def test_leader_nakamoto_against_brute_force(spark):
    rng = random.Random(11)
    rows = [(f"l{rng.randrange(30)}", f"2026-02-0{rng.randrange(1, 4)}") for _ in range(900)]
    out = {r["block_date"].isoformat(): r for r in concentration.daily_block_concentration(blocks(spark, rows)).collect()}
    for day in {d for _, d in rows}:
        counts = sorted((sum(1 for l2, d2 in rows if d2 == day and l2 == l) for l in {l for l, d in rows if d == day}), reverse=True)
        total, running, k = sum(counts), 0, None
        for i, c in enumerate(counts, 1):
            running += c
            if running * 100 >= total * 33:
                k = i
                break
        assert out[day]["nakamoto_coefficient"] == k
        assert out[day]["total_blocks"] == total


def test_days_are_utc_whatever_the_session_time_zone(spark, sf001):
    from rewardscope.plans import extracts, rollups

    def run():
        rewards = read_table(spark, sf001, "block_rewards")
        return (
            sorted(tuple(r) for r in rollups.validator_daily_rewards(rewards).collect()),
            sorted(tuple(r) for r in extracts.flatten_vote_accounts(read_table(spark, sf001, "vote_account_payloads")).collect()),
        )

    utc = run()
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        elsewhere = run()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert elsewhere == utc
