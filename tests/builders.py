"""Small input tables built row by row for hand-computed cases.

All keys, hashes and amounts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from rewardscope.sources.schemas import (
    BLOCK_REWARDS,
    BLOCKS,
    FEE_BREAKDOWN,
    JITO_MEV,
    MEV_EPOCH_PAYLOADS,
    NETWORK_MEV_PAYLOADS,
    SOL_PRICES,
    VALIDATOR_SNAPSHOTS,
)

UTC = dt.timezone.utc
SOL = 1_000_000_000


def ts(day: str, hour: int = 12) -> dt.datetime:
    return dt.datetime.fromisoformat(day).replace(hour=hour, tzinfo=UTC)


def rewards(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (pubkey, day, lamports[, reward_type]); other columns filled."""
    full = []
    for i, row in enumerate(rows):
        pubkey, day, lamports = row[:3]
        kind = row[3] if len(row) > 3 else "Voting"
        when = ts(day) if day is not None else None
        full.append((1000 + i, f"hash{i}", when, 5, lamports, 10 * SOL, pubkey, kind))
    return spark.createDataFrame(full, BLOCK_REWARDS)


def blocks(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (leader, day[, leader_reward])."""
    full = []
    for i, row in enumerate(rows):
        leader, day = row[:2]
        fee = row[2] if len(row) > 2 else 5000
        full.append((i, f"b{i}", ts(day), i, f"b{i - 1}", 10, fee, leader))
    return spark.createDataFrame(full, BLOCKS)


def prices(spark: SparkSession, rows: list[tuple[str, float]]) -> DataFrame:
    return spark.createDataFrame(rows, SOL_PRICES)


def snapshots(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (vote_pubkey, node_pubkey, stake_sol[, status, date, time])."""
    full = []
    for row in rows:
        vote, node, stake = row[:3]
        status = row[3] if len(row) > 3 else "current"
        day = row[4] if len(row) > 4 else "2026-03-30"
        when = row[5] if len(row) > 5 else f"{day}T02:00:00.000000"
        full.append((day, when, vote, node, int(stake * SOL), float(stake), 5, 100, 90, True, status, "[[950,10,5]]"))
    return spark.createDataFrame(full, VALIDATOR_SNAPSHOTS)


def mev(spark: SparkSession, rows: list[tuple[int, str, float]]) -> DataFrame:
    """Rows of (epoch, vote_account, mev_rewards_sol)."""
    full = [
        (e, v, "", int(m * SOL), m, 0, 0, 0.0, True, False, 1000.0, 0, 0.0) for e, v, m in rows
    ]
    return spark.createDataFrame(full, JITO_MEV)


def fees(spark: SparkSession, rows: list[tuple[str, str, float]]) -> DataFrame:
    """Rows of (series, day, value)."""
    full = [(s, int(ts(day, 0).timestamp() * 1000), v) for s, day, v in rows]
    return spark.createDataFrame(full, FEE_BREAKDOWN)


def mev_page(epoch: int, validators: list[dict]) -> str:
    return json.dumps({"epoch": epoch, "validators": validators})


def mev_entry(vote: str, lamports: int | None, **extra) -> dict:
    entry = {"vote_account": vote, "identity_account": "id" + vote, "mev_commission_bps": 800,
             "running_jito": True, "active_stake": 5 * SOL}
    if lamports is not None:
        entry["mev_rewards"] = lamports
    entry.update(extra)
    return entry


def mev_payloads(spark: SparkSession, rows: list[tuple[int, int, int, str, str]]) -> DataFrame:
    """Rows of (epoch, page, http_status, body, fetched_at ISO text)."""
    full = [(dt.datetime.fromisoformat(f).replace(tzinfo=UTC), e, p, s, b) for e, p, s, b, f in rows]
    return spark.createDataFrame(full, MEV_EPOCH_PAYLOADS)


def network_payloads(spark: SparkSession, rows: list[tuple[int, int, str, str]]) -> DataFrame:
    """Rows of (epoch, http_status, body, fetched_at ISO text)."""
    full = [(dt.datetime.fromisoformat(f).replace(tzinfo=UTC), e, s, b) for e, s, b, f in rows]
    return spark.createDataFrame(full, NETWORK_MEV_PAYLOADS)
