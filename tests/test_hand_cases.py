"""Hand-computed cases for every label boundary and documented decision."""

from __future__ import annotations

import datetime as dt

import pytest
from builders import SOL, blocks, fees, mev, prices, rewards, snapshots
from pyspark.sql import functions as F

from rewardscope.plans import concentration, economics, extracts, rollups, staging
from rewardscope.plans.economics import vote_cost_sweep

D = dt.date.fromisoformat


def one(df):
    rows = df.collect()
    assert len(rows) == 1, rows
    return rows[0]


def by(df, key):
    return {r[key]: r for r in df.collect()}


def test_only_exact_voting_type_with_a_key_is_staged(spark):
    df = rewards(spark, [("a", "2026-01-01", 1), ("a", "2026-01-01", 2, "voting"), ("a", "2026-01-01", 3, "Fee"),
                         (None, "2026-01-01", 4), ("a", "2026-01-01", 5, "Voting "), ("a", None, 6)])
    kept = staging.staged_rewards(df).collect()
    assert sorted(r["lamports"] for r in kept) == [1, 6]
    assert [r["reward_date"] for r in kept if r["lamports"] == 6] == [None]


def test_window_keeps_lower_bound_and_drops_as_of_midnight(spark):
    lo = dt.datetime(2026, 3, 19, tzinfo=dt.timezone.utc)
    hi = dt.datetime(2026, 4, 2, tzinfo=dt.timezone.utc)
    df = rewards(spark, [("a", "2026-03-20", 1), ("a", "2026-03-20", 2)]).withColumn(
        "block_timestamp", F.when(F.col("lamports") == 1, F.lit(lo)).otherwise(F.lit(hi))
    )
    out = extracts.rewards_extract(df, "2026-04-02", 14).collect()
    assert [r["lamports"] for r in out] == [1]


def test_daily_and_lifetime_rollups(spark):
    df = rewards(spark, [("k", "2026-01-01", 1 * SOL), ("k", "2026-01-01", 2 * SOL), ("k", "2026-01-04", 5 * SOL)])
    daily = {r["reward_date"]: r["total_reward_sol"] for r in rollups.validator_daily_rewards(df).collect()}
    assert daily == {D("2026-01-01"): 3.0, D("2026-01-04"): 5.0}
    s = one(rollups.validator_summary(df))
    assert (s["active_days"], s["total_earned_sol"], s["avg_daily_reward_sol"]) == (2, 8.0, 4.0)
    assert (s["min_daily_reward_sol"], s["max_daily_reward_sol"]) == (3.0, 5.0)


def test_exact_quartiles_are_nearest_rank(spark):
    df = rewards(spark, [(f"k{i}", "2026-01-01", i * SOL) for i in (1, 2, 3, 4)])
    r = one(rollups.daily_network_stats(df, exact=True))
    assert (r["p25_validator_reward_sol"], r["median_validator_reward_sol"], r["p75_validator_reward_sol"]) == (1, 2, 3)


def test_profitability_break_even_and_tier(spark):
    # 3.1 SOL a day on one day; exactly 1.1 SOL a day over three days.
    df = rewards(spark, [("m", "2026-01-01", 3_100_000_000)] + [("e", f"2026-01-0{d}", 1_100_000_000) for d in (1, 2, 3)])
    rows = by(economics.validator_profitability(df), "pubkey")
    m = rows["m"]
    assert m["net_monthly_sol"] == pytest.approx(60.0)
    assert (m["breakeven_sol_price_low_cost"], m["breakeven_sol_price_mid_cost"], m["breakeven_sol_price_high_cost"]) == (
        16.67, 33.33, 50.0)
    assert m["validator_tier"] == "medium"
    e = rows["e"]
    assert e["validator_tier"] == "small_profitable"
    assert e["sol_profitability_status"] == "unprofitable_in_sol"
    assert e["breakeven_sol_price_low_cost"] is None


@pytest.mark.parametrize("avg,tier", [(10.0, "whale"), (9.999999999, "medium"), (2.0, "medium"), (1.099999999, "underwater")])
def test_validator_tier_boundaries(spark, avg, tier):
    df = rewards(spark, [("v", "2026-01-01", round(avg * SOL))])
    assert one(economics.validator_profitability(df))["validator_tier"] == tier


def test_stake_economics_without_rewards(spark):
    snaps = snapshots(spark, [("v1", "n1", 1000), ("v0", "n0", 0)])
    out = by(economics.stake_economics(snaps, rewards(spark, [("x", "2026-01-01", 1)]), prices(spark, [("2026-03-30", 100.0)])), "vote_pubkey")
    v1 = out["v1"]
    assert v1["net_daily_sol"] == pytest.approx(-1.1)
    assert v1["net_annual_sol"] == pytest.approx(-401.5)
    assert v1["annual_return_pct"] == pytest.approx(-40.15)
    assert v1["net_daily_usd"] == pytest.approx(-110.0)
    assert v1["profitability_status"] == "unprofitable"
    assert out["v0"]["annual_return_pct"] is None
    empty = economics.stake_economics(snaps, rewards(spark, [("x", "2026-01-01", 1)]), prices(spark, []))
    assert [r["net_daily_usd"] for r in empty.collect()] == [None, None]


def test_network_risk_with_and_without_price(spark):
    rows = [(f"k{i}", "2026-01-01", round(r * SOL)) for i, r in enumerate((0.5, 1.1, 2, 5))]
    rows += [(f"k{i}", "2026-01-02", round(r * SOL)) for i, r in enumerate((0.5, 1.1, 2, 5))]
    out = by(economics.network_risk(rewards(spark, rows), prices(spark, [("2026-01-01", 100.0)])), "reward_date")
    day1 = out[D("2026-01-01")]
    assert (day1["validators_covering_votes"], day1["pct_underwater_votes"], day1["pct_fully_profitable"]) == (3, 25.0, 50.0)
    assert day1["network_risk_level"] == "moderate_risk"
    day2 = out[D("2026-01-02")]
    assert (day2["sol_price_usd"], day2["pct_fully_profitable"], day2["network_risk_level"]) == (None, 0.0, "critical_risk")


def test_one_price_per_date_is_the_highest(spark):
    p = prices(spark, [("2026-01-01", 10.0), ("2026-01-01", 12.0), ("2026-01-02", 11.0), ("2026-01-02", 11.0)])
    daily = by(rollups.daily_price(p), "price_date")
    assert (daily[D("2026-01-01")]["sol_price_usd"], daily[D("2026-01-02")]["price_rows"]) == (12.0, 2)
    assert tuple(one(rollups.latest_price(p))) == (D("2026-01-02"), 11.0)
    assert rollups.latest_price(prices(spark, [])).count() == 0


def test_strict_dates_fail_the_job(spark):
    with pytest.raises(Exception):
        staging.staged_prices(prices(spark, [("2026-1-05", 1.0)])).collect()


@pytest.mark.parametrize("n,k,label", [(10, 4, "critical"), (30, 10, "concerning"), (60, 20, "moderate"), (100, 33, "healthy")])
def test_nakamoto_with_equal_rewards(spark, n, k, label):
    df = rewards(spark, [(f"v{i:03d}", "2026-01-01", SOL) for i in range(n)])
    r = one(concentration.nakamoto_coefficient(df))
    assert (r["nakamoto_coefficient"], r["decentralization_status"]) == (k, label)


def test_zero_total_gives_null_shares(spark):
    r = one(concentration.reward_concentration(rewards(spark, [("a", "2026-01-01", 0), ("b", "2026-01-01", 0)])))
    assert (r["pct_rewards_top_10"], r["nakamoto_coefficient"], r["decentralization_status"]) == (None, None, "critical")


def test_mev_rate_uses_a_fixed_divisor(spark):
    out = by(rollups.daily_mev_rate(mev(spark, [(949, "v", 5.0), (950, "v", 7.0)])), "vote_account")
    assert out["v"]["daily_mev"] == 0.5


def _revenue(spark, totals: dict[str, float], stakes: dict[str, float] | None = None):
    stakes = stakes or {}
    snaps = snapshots(spark, [(v, "n" + v, stakes.get(v, 10.0)) for v in totals])
    rw = rewards(spark, [(v, "2026-01-01", round(r * SOL)) for v, r in totals.items()])
    return economics.validator_revenue(snaps, rw, blocks(spark, [("nobody", "2026-01-01")]), mev(spark, [(950, "x", 1.0)]))


def test_headcount_and_sweep_comparisons(spark):
    rev = _revenue(spark, {"a": 0.0, "b": 0.1, "c": 1.1, "d": 2.0})
    head = one(economics.profitability_headcount(rev))
    assert (head["total_validators"], head["profitable"], head["underwater"]) == (4, 2, 2)
    sweep = by(vote_cost_sweep(rev, prices(spark, [("2026-01-01", 100.0)])), "vote_cost")
    assert (sweep[1.1]["profitable"], sweep[0.1]["profitable"], sweep[0.0]["profitable"]) == (1, 2, 3)
    assert sweep[0.3]["vote_cost_usd"] == pytest.approx(30.0)
    counts = [sweep[k / 10]["profitable"] for k in range(12)]
    assert counts == sorted(counts, reverse=True)


def test_underwater_is_tested_before_stake(spark):
    rev = _revenue(spark, {"big": 1.0}, {"big": 2_000_000})
    assert one(economics.tier_revenue(rev))["tier"] == "4. Underwater"


def test_tier_mix_shares(spark):
    snaps = snapshots(spark, [("v", "n", 50.0)])
    rw = rewards(spark, [("v", "2026-01-01", 5 * SOL)])
    bl = blocks(spark, [("n", "2026-01-01", 10 * SOL)])
    mv = mev(spark, [(e, "v", 12.5) for e in (946, 947, 948, 949)] + [(950, "v", 0.0)])
    tiers = economics.tier_revenue(economics.validator_revenue(snaps, rw, bl, mv))
    r = one(economics.tier_revenue_mix(tiers))
    assert (r["avg_base_fees"], r["avg_priority_fees"], r["total"], r["mev_pct"]) == (2.18, 7.82, 20.0, 64.1)
    assert r["tier_name"] == "Small profitable"


def test_trailing_window_has_31_dates(spark):
    conc = spark.createDataFrame(
        [(D("2026-03-31"), 10, 50.0, 60.0, 70.0), (D("2026-03-01"), 10, 30.0, 40.0, 50.0), (D("2026-02-28"), 10, 0.0, 0.0, 0.0)],
        "reward_date date, total_validators int, pct_rewards_top_10 double, pct_rewards_top_50 double, pct_rewards_top_100 double",
    )
    r = one(concentration.trailing_concentration(conc))
    assert (r["top_10"], r["top_50"], r["top_100"]) == (40.0, 50.0, 60.0)


def test_flow_bands(spark):
    t = spark.createDataFrame([(30.0, 55.0, 70.0)], "top_10 double, top_50 double, top_100 double")
    assert {r["band"]: r["pct"] for r in concentration.reward_flow_bands(t).collect()} == {
        "Top 10": 30.0, "Top 11-50": 25.0, "Top 51-100": 15.0, "Rest": 30.0}


def test_block_buckets_with_tied_leaders(spark):
    out = concentration.block_share_buckets(blocks(spark, [(f"l{i:03d}", "2026-03-05") for i in range(120)]))
    rows = [(r["group_name"], r["total_blocks"], r["pct_of_blocks"]) for r in out.collect()]
    assert rows == [("Top 10", 10, 8.3), ("Top 11-20", 10, 8.3), ("Top 21-50", 30, 25.0), ("Top 51-100", 50, 41.7),
                    ("Remaining", 20, 16.7)]


def test_mean_of_daily_shares(spark):
    f = fees(spark, [("Base Fees", "2026-01-01", 1.0), ("Priority Fees", "2026-01-01", 1.0),
                     ("Base Fees", "2026-01-02", 1.0), ("Priority Fees", "2026-01-02", 3.0)])
    out = by(extracts.fee_series_shares(f), "series")
    assert out["Base Fees"]["mean_daily_pct"] == pytest.approx(37.5)
    assert out["Base Fees"]["block_fee_split"] == pytest.approx(0.375)


def test_fee_dates_are_utc_days(spark):
    f = spark.createDataFrame([("Tips", 1767312000000, 1.0), ("Tips", 1767312060000, 2.0)], "series string, date bigint, value double")
    assert {r["fee_date"] for r in extracts.fee_breakdown_scan(f).collect()} == {D("2026-01-02")}
