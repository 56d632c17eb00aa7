"""Hand-made cases of validator periods, retention, streaks, statements,
reconciliation and repair."""

from __future__ import annotations

import datetime as dt
import random
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from builders import SOL, blocks, prices, rewards, snapshots, ts

from rewardscope.plans import lifecycle, repair, statements
from rewardscope.sources.schemas import BLOCK_REWARDS, BLOCKS
from rewardscope.sources.sinks import checkpoint_root, warehouse_root

D = dt.date.fromisoformat


def runs(spark, rows):
    """Snapshot rows of (date, vote_pubkey, node_pubkey, commission[, time])."""
    table = snapshots(spark, [(v, n, 1, "current", d, *more) for d, v, n, _, *more in rows])
    commissions = iter([row[3] for row in rows])
    return spark.createDataFrame([tuple(next(commissions) if f == "commission" else r[f] for f in table.columns) for r in table.collect()], table.schema)


def test_periods_end_on_change_and_absence(spark):
    days = ["2025-01-01", "2025-01-08", "2025-01-15", "2025-01-22", "2025-02-22"]
    rows = [(d, "always", "n", 5) for d in days]
    rows += [(days[0], "moves", "n1", 5), (days[1], "moves", "n1", 5), (days[2], "moves", "n2", 5), (days[3], "moves", "n2", 7), (days[4], "moves", "n2", 7)]
    rows += [(days[0], "returns", "n", 5), (days[3], "returns", "n", 5)]
    # A second run on the same day counts, the first one doesn't.
    rows += [(days[0], "rerun", "old", 5), (days[0], "rerun", "new", 5, f"{days[0]}T20:00:00.000000"), (days[1], "rerun", "new", 5)]
    found = sorted(tuple(r) for r in lifecycle.validator_history_periods(runs(spark, rows)).drop("commission").collect())
    assert found == sorted([
        ("always", days[0], None, "n", None),
        ("moves", days[0], days[2], "n1", "changed"), ("moves", days[2], days[3], "n2", "changed"), ("moves", days[3], None, "n2", None),
        ("returns", days[0], days[1], "n", "left"), ("returns", days[3], days[4], "n", "left"),
        ("rerun", days[0], days[2], "new", "left"),
    ], key=str)


def test_each_validator_and_date_lies_in_one_period(spark):
    pick = random.Random(2)
    days = [f"2025-{m:02}-01" for m in range(1, 11)]
    rows = [(d, f"v{v}", f"n{pick.randrange(2)}", pick.randrange(2)) for d in days for v in range(12) if pick.random() < 0.7]
    periods = lifecycle.validator_history_periods(runs(spark, rows)).collect()
    for day, vote, node, commission in rows:
        valid = [p for p in periods if p["vote_pubkey"] == vote and p["valid_from"] <= day and (p["valid_to"] is None or day < p["valid_to"])]
        assert [(p["node_pubkey"], p["commission"]) for p in valid] == [(node, commission)]


def test_retention_keeps_months_with_nobody_left(spark):
    rows = [("2025-01-05", v, "n", 5) for v in "abc"] + [("2025-01-20", v, "n", 5) for v in "bcd"]
    rows += [("2025-03-01", "e", "n", 5), ("2025-03-09", "f", "n", 5), ("2025-04-01", "b", "n", 5), ("2025-04-01", "f", "n", 5)]
    table = runs(spark, rows)
    found = {(r["cohort"], r["month"]): (r["cohort_size"], r["remaining"], r["pct_remaining"]) for r in lifecycle.validator_retention(table).collect()}
    assert found == {
        ("2025-01", "2025-01"): (4, 3, 75.0), ("2025-01", "2025-03"): (4, 0, 0.0), ("2025-01", "2025-04"): (4, 1, 25.0),
        ("2025-03", "2025-03"): (2, 1, 50.0), ("2025-03", "2025-04"): (2, 1, 50.0),
    }


def test_streaks_cross_gaps_and_stop_at_good_days(spark):
    low, good = SOL // 2, 2 * SOL
    rows = [("tie", f"2026-01-0{d}", a) for d, a in [(1, low), (2, low), (3, good), (5, low), (7, low)]]
    rows += [("fine", "2026-01-01", good), ("edge", "2026-01-01", 1_100_000_000), ("edge", "2026-01-02", 1_099_999_999)]
    # Two halves of a day add up to a good day; other types and undated rows don't count.
    rows += [("sum", "2026-01-01", SOL), ("sum", "2026-01-01", SOL), ("sum", "2026-01-02", good, "Fee"), ("sum", None, 1)]
    rows += [("ended", "2026-01-01", low), ("ended", "2026-01-02", good)]
    found = {r["pubkey"]: tuple(r)[1:] for r in lifecycle.underwater_streaks(rewards(spark, rows)).collect()}
    assert found == {
        "tie": (2, D("2026-01-01"), D("2026-01-02"), 2),
        "fine": (0, None, None, 0),
        "edge": (1, D("2026-01-02"), D("2026-01-02"), 1),
        "sum": (0, None, None, 0),
        "ended": (1, D("2026-01-01"), D("2026-01-01"), 0),
    }


@pytest.mark.parametrize("priced,usd", [
    ([("2026-01-02", 10.0), ("2026-01-02", 20.0), ("2026-01-05", 40.0)], [20.0, 20.0, 40.0]),  # before the first price, in a gap, on a priced day
    ([], None),
])
def test_income_uses_the_nearest_earlier_price(spark, priced, usd):
    days = ["2026-01-01", "2026-01-04", "2026-01-05"]
    events = rewards(spark, [("v", days[0], 3 * SOL), ("v", days[1], SOL), ("v", days[1], SOL), ("other", days[0], SOL)])
    produced = blocks(spark, [("new", days[2], 4 * SOL), ("old", days[2], SOL), ("new", days[1], None), (None, days[0], SOL)])
    sets = snapshots(spark, [("v", "old", 1, "current", "2026-01-01"), ("v", "new", 1, "current", "2026-01-08"), ("idle", "x", 1)])
    (row,) = statements.validator_income_statement(sets, events, produced, prices(spark, priced)).collect()
    assert tuple(row)[:5] == ("v", "2026-01", 3, 5.0, 4.0)
    assert row["net_sol"] == pytest.approx(9 - 3.3)
    assert row["net_usd"] == (usd and pytest.approx(sum((a - 1.1) * p for a, p in zip([3, 2, 4], usd))))


def test_reconciliation_names_the_first_fault(spark):
    day = ts("2026-01-01")

    def fee(slot, pubkey, lamports):
        return (slot, "h", day, None, lamports, 0, pubkey, "Fee")

    def block(slot, leader, reward):
        return (slot, "h", day, slot, "p", 1, reward, leader)

    events = [
        fee(1, "a", 70), fee(1, "a", 30), fee(1, "a", 30), fee(1, "b", 5),  # agrees: the repeat counts once
        fee(2, "a", 10), fee(3, "b", 10), fee(4, "a", 10), fee(5, "a", 10), fee(7, "a", 10),
        (8, "h", day, None, 10, 0, "a", "fee"), (9, "h", day, None, 10, 0, "a", "Voting"),
    ]
    produced = [block(1, "a", 100), block(1, "a", 100), block(3, "a", 10), block(4, "a", 11), block(5, "a", None), block(6, "a", 0), block(7, None, 10), block(8, "a", 10)]
    found = statements.fee_reconciliation(spark.createDataFrame(produced, BLOCKS), spark.createDataFrame(events, BLOCK_REWARDS))
    assert {r["slot"]: tuple(r)[1:] for r in found.collect()} == {
        2: ("no_block", None, None, None),
        3: ("wrong_account", "a", 10, None),
        4: ("amount_differs", "a", 11, 10),
        5: ("amount_differs", "a", None, 10),
        6: ("no_fee_row", "a", 0, None),
        7: ("wrong_account", None, 10, None),
        8: ("no_fee_row", "a", 10, None),
    }


def test_repair_mends_and_sets_aside(spark):
    day = ts("2026-01-01")

    def row(slot, when, pubkey, kind, lamports=1):
        return (slot, "h", when, None, lamports, None, pubkey, kind)

    events = [
        row(1, day, "a", "Voting"), row(1, day, "a", " VOTING "), row(1, None, "a", "voting"),  # one row, once mended
        row(1, None, "b", "Fee", -5), row(2, None, "a", "Rent"), row(2, None, None, "x"), row(1, day, "a", "Bonus"), row(1, day, "a", None),
    ]
    produced = spark.createDataFrame([(1, "h", day, 1, "p", 1, 1, "l")] * 2, BLOCKS)
    once = repair.rewards_repair(spark.createDataFrame(events * 2, BLOCK_REWARDS), produced)
    found = sorted((r["block_slot"], str(r["pubkey"]), str(r["reward_type"]), r["quarantine_reason"] or "") for r in once.collect())
    assert found == [
        (1, "a", "Bonus", "unknown_type"), (1, "a", "None", "unknown_type"), (1, "a", "Voting", ""), (1, "b", "Fee", ""),
        (2, "None", "x", "missing_key"), (2, "a", "Rent", "missing_time"),
    ]
    again = repair.rewards_repair(once.drop("quarantine_reason"), produced)
    assert sorted(map(str, again.collect())) == sorted(map(str, once.collect()))


def test_repair_writes_every_row_once(spark, tmp_path):
    day = ts("2026-01-01")
    events = [(1, "h", day, None, 1, None, "a", "Fee"), (1, "h", None, None, 1, None, "a", "fee"), (2, "h", None, None, 1, None, "a", "Rent")]
    spark.createDataFrame(events, BLOCK_REWARDS).write.parquet(f"{tmp_path}/block_rewards.parquet")
    spark.createDataFrame([(1, "h", day, 1, "p", 1, 1, "l")], BLOCKS).write.parquet(f"{tmp_path}/blocks.parquet")

    def written():
        folders = {urlparse(root(spark)).path for root in (checkpoint_root, warehouse_root)}
        return {path for folder in folders for path in Path(folder).rglob("*.parquet") if path.is_file()}

    before = written()
    found = repair.rewards_repair_job(spark, str(tmp_path))
    assert sorted((r["block_slot"], r["quarantine_reason"]) for r in found.collect()) == [(1, None), (2, "missing_time")]
    assert sum(pq.read_metadata(path).num_rows for path in written() - before) == 2
