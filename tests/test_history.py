"""Hand-made cases of merged histories, the reports on them, the raw data audit
and exit risk."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from builders import SOL, blocks, prices, rewards, snapshots, ts
from pyspark.sql import functions as F

from rewardscope.plans import exit_risk, history, quality
from rewardscope.sources.schemas import LEADER_SCHEDULE, PRICE_CHART_PAYLOADS

D = dt.date.fromisoformat


def extract(spark, day, rows):
    return rewards(spark, rows).withColumn("extract_date", F.lit(day))


def test_each_date_counts_from_one_source(spark):
    old = extract(spark, "2025-12-01", [("a", "2025-11-01", 1), ("a", "2025-11-20", 5), ("gone", "2025-11-20", 6)])
    new = extract(spark, "2025-12-20", [("a", "2025-11-20", 7), ("a", "2025-11-20", 7), ("a", "2026-01-01", 8), ("x", "2025-11-01", 1, "Fee"), ("x", None, 1)])
    current = rewards(spark, [("b", "2026-01-01", 9)])
    found = [{tuple(r) for r in history.merged_daily_lamports(archive, current).collect()} for archive in (old.union(new), new.union(old))]
    assert found[0] == found[1] == {("a", D("2025-11-01"), 1, 1), ("a", D("2025-11-20"), 2, 14), ("b", D("2026-01-01"), 1, 9)}


def test_prices_of_dates_that_left_the_chart_stay(spark):
    ms = lambda day, hour=0: int(ts(day, hour).timestamp() * 1000)
    # Made-up charts; the last two failed.
    charts = [
        (ts("2026-01-03"), 200, json.dumps({"prices": [[ms("2026-01-01"), 1.004], [ms("2026-01-02"), 2.0]]})),
        (ts("2026-01-04"), 200, json.dumps({"prices": [[ms("2026-01-02"), 3.0], [ms("2026-01-02", 5), 4.125], [ms("2026-01-03"), None]]})),
        (ts("2026-01-05"), 429, json.dumps({"prices": [[ms("2026-01-02"), 9.0]]})),
        (ts("2026-01-06"), 200, json.dumps({"prices": [[ms("2026-01-02"), 9.0]]})[:-3]),
    ]
    tables = [spark.createDataFrame(part, PRICE_CHART_PAYLOADS) for part in (charts[:1], charts[1:] + charts[1:2])]
    for order in (tables, tables[::-1]):
        found = {(r["price_date"], r["sol_price_usd"]) for r in history.price_history_merge(order).collect()}
        assert found == {(D("2026-01-01"), 1.0), (D("2026-01-02"), 4.13)}


def test_departures_are_for_good(spark):
    sets = snapshots(spark, [(v, "n", 1, "current", d) for d, present in [("2025-06-01", "abc"), ("2025-06-08", "ab"), ("2025-06-15", "ac")] for v in present])
    daily = history.merged_daily_lamports(extract(spark, "2025-07-01", []).limit(0), rewards(spark, [
        ("a", "2025-06-01", 2 * SOL), ("a", "2025-05-03", 4 * SOL), ("a", "2025-05-02", 900 * SOL), ("b", "2025-06-08", SOL), ("b", "2025-06-09", 900 * SOL),
    ]))
    found = {(r["snapshot_date"], r["outcome"]): tuple(r)[2:] for r in history.departure_economics(daily, [sets]).collect()}
    assert found == {
        ("2025-06-01", "stayed"): (3, 2, pytest.approx(200 / 3), 1.0),
        ("2025-06-08", "left"): (1, 1, 100.0, 1.0),
        ("2025-06-08", "stayed"): (1, 0, 0.0, 2.0),
    }


def test_audit_counts_each_fault(spark):
    produced = blocks(spark, [("n1", "2026-01-01"), ("n2", "2026-01-03"), (None, "2026-01-04"), ("n1", "2026-01-04")])  # slots 0 to 3
    produced = produced.union(produced.where("slot = 0"))
    events = rewards(spark, [("v", "2026-01-01", 1)] * 5 + [("new", "2026-01-01", 1)])
    # The events in order: fits, repeats it, another hash, another time, no time, no block.
    at = F.col("block_slot") - 1000
    events = events.select(
        F.when(at < 5, 0).otherwise(77).cast("bigint").alias("block_slot"),
        F.when(at == 2, "other").otherwise("b0").alias("block_hash"),
        F.when(at == 3, F.lit(ts("2026-01-02"))).when(at != 4, F.col("block_timestamp")).alias("block_timestamp"),
        *events.columns[3:],
    )
    schedule = spark.createDataFrame([(0, ts("2026-01-01"), "n1"), (1, ts("2026-01-03"), "n1"), (2, ts("2026-01-03"), "n1")], LEADER_SCHEDULE)
    found = quality.raw_data_audit(events, produced, schedule, snapshots(spark, [("v", "n1", 1)]), prices(spark, [("2026-01-01", 1.0), ("2026-01-04", 1.0)]))
    assert {r[0]: r[1] for r in found.collect()} == {
        "repeated_rewards": 1, "repeated_blocks": 1, "reward_without_block": 1, "reward_block_differs": 2,
        "leader_off_schedule": 2, "unknown_voter": 1, "unknown_leader": 1, "missing_price_day": 2,
    }


def test_exit_risk_learns_from_earlier_departures(spark):
    dates = [f"2025-0{m}-01" for m in range(1, 8)]
    # Made up: poor validators leave after two dates, others stay.
    rows = [(f"rich{i}", d) for d in dates for i in range(30)]
    rows += [(f"poor{k}-{i}", d) for k in range(6) for d in dates[k : k + 2] for i in range(5)]
    sets = snapshots(spark, [(v, "n", 50_000 if v.startswith("rich") else 10, "current", d) for v, d in rows])
    earned = rewards(spark, [(v, d, 5 * SOL if v.startswith("rich") else SOL // 10) for v, d in rows])
    daily = earned.select("pubkey", F.to_date("block_timestamp").alias("reward_date"), "lamports")
    risk = {r["vote_pubkey"]: r["exit_probability"] for r in exit_risk.validator_exit_risk(sets, daily).collect()}
    assert set(risk) == {v for v, d in rows if d == dates[-1]}
    assert max(p for v, p in risk.items() if v.startswith("rich")) < 0.1 < min(p for v, p in risk.items() if v.startswith("poor"))

    # Later rewards don't change what was known at a date's end.
    later = daily.withColumn("reward_date", F.when(F.col("reward_date") == dates[-1], F.date_add("reward_date", 1)).otherwise(F.col("reward_date")))
    known = lambda rows: {tuple(r) for r in exit_risk.signs_of_leaving(sets, rows).where(F.col("snapshot_date") < dates[-1]).collect()}
    assert known(daily) == known(later)


def test_exit_risk_without_both_outcomes(spark):
    sets = snapshots(spark, [("a", "n", 1, "current", d) for d in ("2025-01-01", "2025-01-08")])
    daily = rewards(spark, []).select("pubkey", F.to_date("block_timestamp").alias("reward_date"), "lamports")
    assert [tuple(r) for r in exit_risk.validator_exit_risk(sets, daily).collect()] == [("a", "2025-01-08", 0.0)]
    assert exit_risk.validator_exit_risk(sets.where("snapshot_date > '2025-01-02'"), daily).first()["exit_probability"] == 0.0
