"""Hand-made cases of the reports on validators, concentration and activity."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from builders import SOL, blocks, mev, prices, rewards, snapshots, ts
from pyspark.sql import functions as F
from rewardscope.plans import activity, concentration, dashboard, economics, extracts, quality, rollups
from rewardscope.sources.schemas import BLOCK_REWARDS, LEADER_SCHEDULE, PRICE_CHART_PAYLOADS

D = dt.date.fromisoformat
REVENUE = "vote_pubkey string, node_pubkey string, activated_stake_sol double, daily_voting_rewards double, daily_block_fees double, daily_mev double, total_daily_revenue double"


def one(df):
    (row,) = df.collect()
    return tuple(row)


def revenue(spark, rows):
    """Rows of (vote_pubkey, stake, voting, fees, mev); their total is filled in."""
    return spark.createDataFrame([(v, "n" + v, s, *parts, sum(p or 0.0 for p in parts)) for v, s, *parts in rows], REVENUE)


def test_scorecard_ranks_ties_by_key(spark):
    table = revenue(spark, [("b", 2e6, 4.0, None, 1.0), ("a", 1e5, 5.0, None, None), ("c", 2e6, 1.0, None, None), ("d", 10.0, 0.0, 0.0, 0.0)])
    found = {r["vote_pubkey"]: (r["revenue_rank"], r["tier"][:1], r["mev_pct"], r["daily_block_fees"]) for r in economics.validator_scorecard(table).collect()}
    assert found == {"a": (1, "2", 0.0, 0.0), "b": (2, "1", 20.0, 0.0), "c": (3, "4", 0.0, 0.0), "d": (4, "4", None, 0.0)}


def test_high_earners_lie_above_the_limit(spark):
    table = revenue(spark, [("a", 1.0, 500.0, None, None), ("b", 1.0, 501.0, None, None), ("c", 1.0, 100.0, None, None)])
    assert {tuple(r) for r in economics.high_earner_split(table).collect()} == {(False, 2, 66.7, 300.0), (True, 1, 33.3, 501.0)}


def test_tier_gap_needs_both_tiers(spark):
    rows = [("a", 2e6, 6.0, None, None), ("b", 1.0, 1.0, None, None), ("c", 1.0, 0.5, None, None)]
    gap = lambda table: one(economics.tier_gap_ratio(economics.tier_revenue_mix(economics.tier_revenue(table))))
    assert gap(revenue(spark, rows)) == (6.0, 0.75, 8.0)
    assert gap(revenue(spark, rows[:1])) == (6.0, None, None)


def test_stake_of_the_latest_run_counts(spark):
    runs = snapshots(spark, [("a", "n", 900, "current", "2026-01-05"), ("a", "n", 30, "delinquent", "2026-01-05", "2026-01-05T09:00:00.000000"),
                             ("b", "n", 30, "current", "2026-01-05", "2026-01-05T09:00:00.000000"), ("c", "n", 40, "current", "2026-01-05", "2026-01-05T09:00:00.000000"),
                             ("a", "n", 0, "current", "2026-01-12")])
    assert {tuple(r) for r in concentration.stake_nakamoto(runs).collect()} == {("2026-01-05", 3, 100.0, 1), ("2026-01-12", 1, 0.0, None)}
    assert {r["vote_pubkey"] for r in rollups.latest_snapshot(runs).collect()} == {"a"}


def test_client_adoption_counts_current_validators(spark):
    sets = snapshots(spark, [("a", "na", 1), ("b", "nb", 1), ("c", "nc", 1), ("late", "nl", 1, "delinquent")])
    running = mev(spark, [(9, "a", 1.0), (9, "late", 1.0), (9, "elsewhere", 1.0), (8, "b", 1.0)])
    produced = blocks(spark, [("na", "2026-01-01"), ("na", "2026-01-01"), ("nb", "2026-01-01"), (None, "2026-01-01"), ("nl", "2026-01-01")])
    assert one(concentration.client_adoption_share(sets, running, produced)) == (1, 3, 33.3, 40.0)


@pytest.mark.parametrize("validators,kept", [(9_999, 1), (10_000, 0)])
def test_days_with_ten_thousand_validators_are_outliers(spark, validators, kept):
    day = F.lit(ts("2026-01-01"))
    events = spark.range(validators).select(
        F.col("id").alias("block_slot"), F.lit("h").alias("block_hash"), day.alias("block_timestamp"), F.lit(5).cast("long").alias("commission"),
        F.lit(SOL).cast("long").alias("lamports"), F.lit(0).cast("long").alias("post_balance"), F.col("id").cast("string").alias("pubkey"), F.lit("Voting").alias("reward_type"),
    )
    assert events.columns == BLOCK_REWARDS.fieldNames()
    assert concentration.nakamoto_trend(events).count() == kept
    assert one(concentration.trailing_concentration(concentration.reward_concentration(events)))[0] == (0.1 if kept else None)


def test_null_checks_count_nulls(spark):
    table = spark.createDataFrame([(None, 1), ("a", None), (None, 2)], "k string, v int")
    found = quality.not_null_checks({"t": table}, (("t", "k"), ("t", "v"))).collect()
    assert [tuple(r) for r in found] == [("t", "k", 2), ("t", "v", 1)]


def test_health_joins_both_reports_by_day(spark):
    events = rewards(spark, [("a", "2026-01-01", 200 * SOL), ("b", "2026-01-01", SOL), ("a", "2026-01-02", SOL)])
    found = dashboard.daily_network_health(economics.network_risk(events, prices(spark, [("2026-01-01", 100.0)])), concentration.reward_concentration(events))
    assert {(r["reward_date"], r["sol_price_usd"], r["nakamoto_coefficient"]) for r in found.collect()} == {(D("2026-01-01"), 100.0, 1), (D("2026-01-02"), None, 1)}


def test_price_ticks_of_the_latest_good_chart(spark):
    # Made-up charts: a good one, an error and a truncated body.
    body = json.dumps({"prices": [[1767312000000, 1.005], [1767312060000, 2.0]]})
    charts = [(ts("2026-01-02"), 200, body), (ts("2026-01-01"), 200, json.dumps({"prices": [[0, 9.0]]})), (ts("2026-01-03"), 429, "{}"), (ts("2026-01-04"), 200, body[:-4])]
    found = extracts.flatten_price_ticks(spark.createDataFrame(charts, PRICE_CHART_PAYLOADS)).collect()
    assert {(r["tick_ms"], r["date"]) for r in found} == {(1767312000000, "2026-01-02"), (1767312060000, "2026-01-02")}


def test_churn_compares_with_the_date_before(spark):
    rows = [("2026-01-05", "stays", "current"), ("2026-01-05", "leaves", "current"), ("2026-01-05", "fails", "current"),
            ("2026-01-12", "stays", "current"), ("2026-01-12", "fails", "delinquent"), ("2026-01-12", "joins", "delinquent"), ("2026-01-19", "fails", "delinquent")]
    found = activity.validator_churn(snapshots(spark, [(v, "n", 1, s, d) for d, v, s in rows]))
    assert {tuple(r) for r in found.collect()} == {
        ("2026-01-12", "leaves", "left"), ("2026-01-12", "joins", "joined"), ("2026-01-12", "fails", "turned_delinquent"),
        ("2026-01-19", "stays", "left"), ("2026-01-19", "joins", "left"),
    }


def test_vote_credits_of_the_latest_run(spark):
    credits = {"a": ["[[9,30,10]]", "[[9,50,10],[10,55,50]]"], "b": ["[[9,20,0]]", "[]"]}
    runs = snapshots(spark, [(v, "n", 1, "current", d) for v in credits for d in ("2026-01-05", "2026-01-12")])
    later = F.col("snapshot_date") == "2026-01-12"
    texts = F.when(F.col("vote_pubkey") == "a", F.when(later, credits["a"][1]).otherwise(credits["a"][0])).otherwise(F.when(later, credits["b"][1]).otherwise(credits["b"][0]))
    found = activity.vote_credit_performance(runs.withColumn("epoch_credits", texts))
    assert {tuple(r) for r in found.collect()} == {("a", 9, 40, 100.0), ("a", 10, 5, 100.0), ("b", 9, 20, 50.0)}


def test_skipped_slots(spark):
    schedule = spark.createDataFrame([(s, ts("2026-01-01"), leader) for s, leader in [(0, "a"), (0, "a"), (1, "a"), (7, "a"), (8, "b")]], LEADER_SCHEDULE)
    produced = blocks(spark, [("a", "2026-01-01"), ("a", "2026-01-01")])  # slots 0 and 1
    found = activity.skipped_slot_rate(schedule, produced.union(produced))
    assert {r["leader"]: tuple(r)[2:] for r in found.collect()} == {"a": (3, 1, pytest.approx(100 / 3)), "b": (1, 1, 100.0)}


def test_commission_splits_rewards_and_mev(spark):
    events = rewards(spark, [("a", "2026-01-01", 10 * SOL), ("a", "2026-01-02", 30 * SOL)])  # at 5 percent
    tips = mev(spark, [(10, "a", 99.0), (9, "a", 100.0), (5, "a", 99.0), (9, "b", 10.0)]).withColumn("mev_commission_bps", F.lit(1000).cast("long"))
    found = {r["vote_pubkey"]: tuple(r)[1:] for r in activity.commission_revenue_split(events, tips).collect()}
    assert found["a"] == pytest.approx((1.0, 19.0, 1.0, 9.0, 100 * 2 / 30))
    assert found["b"] == pytest.approx((0.0, 0.0, 0.1, 0.9, 10.0))
