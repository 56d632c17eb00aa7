"""Data checks on the raw tables and the marts: counts reported, not raised."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardscope.functions.columns import utc_date
from rewardscope.plans.concentration import reward_concentration
from rewardscope.plans.economics import network_risk, validator_profitability
from rewardscope.plans.rollups import daily_rollup
from rewardscope.plans.staging import is_voting
from rewardscope.sources.tables import read_table

# The checked (table, column) pairs.
NOT_NULL_CHECKS = (
    ("validator_profitability", "pubkey"),
    ("network_risk", "reward_date"),
    ("reward_concentration", "reward_date"),
)


def not_null_checks(tables: dict[str, DataFrame], checks=NOT_NULL_CHECKS) -> DataFrame:
    """One row per check: the table, the column and the number of rows whose
    column is NULL (zeros included).  Each count is one global aggregate with
    partial aggregation, and the checks are combined with a union."""
    rows = [
        tables[table].agg(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.count_if(F.col(column).isNull()).cast("bigint").alias("violations"),
        )
        for table, column in checks
    ]
    return reduce(DataFrame.unionByName, rows)


def mart_not_null_checks(rewards: DataFrame, prices: DataFrame) -> DataFrame:
    """NULL counts of the three checked mart columns, built on the given
    tables (``rewards`` may be the raw events or their daily rollup)."""
    return not_null_checks(
        {
            "validator_profitability": validator_profitability(rewards),
            "network_risk": network_risk(rewards, prices),
            "reward_concentration": reward_concentration(rewards),
        }
    )


def raw_data_audit(rewards: DataFrame, blocks: DataFrame, schedule: DataFrame, snapshots: DataFrame, prices: DataFrame) -> DataFrame:
    """What the raw tables contradict, repeat or lack, one row per check.

    Reward rows are first counted per slot, hash and time, so that a table of
    about one row per slot, and not the events, meets the blocks.
    """

    def repeats(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*rows.columns).agg((F.count(F.lit(1)) - 1).alias("n"))

    def missing(asked: DataFrame, listed: DataFrame) -> DataFrame:
        """The distinct rows of ``asked`` that ``listed`` doesn't hold."""
        asked = asked.dropna().distinct()
        return asked.join(listed.toDF(*asked.columns).distinct(), asked.columns, "left_anti").select(F.lit(1).alias("n"))

    known = blocks.select(F.col("slot").alias("block_slot"), F.col("block_hash").alias("hash"), F.col("block_timestamp").alias("time")).distinct()
    placed = rewards.groupBy("block_slot", "block_hash", "block_timestamp").agg(F.count(F.lit(1)).alias("n")).join(known, "block_slot", "left")
    differs = (F.col("block_hash") != F.col("hash")) | (F.col("block_timestamp") != F.col("time"))
    day = utc_date("block_timestamp")
    days = blocks.agg(F.min(day).alias("first"), F.max(day).alias("last")).where(F.col("first").isNotNull())
    days = days.select(F.explode(F.sequence("first", "last").cast("array<string>")).alias("date"))
    checks = {
        "repeated_rewards": repeats(rewards),
        "repeated_blocks": repeats(blocks),
        "reward_without_block": placed.where(F.col("hash").isNull()),
        "reward_block_differs": placed.where(differs),
        "leader_off_schedule": missing(blocks.select("slot", "leader"), schedule.select("slot", "leader")),
        "unknown_voter": missing(rewards.where(is_voting()).select("pubkey"), snapshots.select("vote_pubkey")),
        "unknown_leader": missing(blocks.select("leader"), snapshots.select("node_pubkey")),
        "missing_price_day": missing(days, prices.select("date")),
    }
    counted = [rows.agg(F.lit(name).alias("check_name"), F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("violations")) for name, rows in checks.items()]
    return reduce(DataFrame.unionByName, counted)


def raw_data_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_data_audit(*(read_table(spark, data_dir, t) for t in ("block_rewards", "blocks", "leader_schedule", "validator_snapshots", "sol_prices")))


def mart_not_null_checks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    daily = daily_rollup(read_table(spark, data_dir, "block_rewards"))
    return mart_not_null_checks(daily, read_table(spark, data_dir, "sol_prices"))


# Reference SQL (DuckDB) over tables registered under their own names.
MART_NOT_NULL_CHECKS_SQL = """
WITH v AS (
  SELECT pubkey, CAST(timezone('UTC', block_timestamp) AS DATE) AS reward_date
  FROM block_rewards WHERE reward_type = 'Voting' AND pubkey IS NOT NULL AND block_timestamp IS NOT NULL
)
SELECT 'validator_profitability' AS table_name, 'pubkey' AS column_name, 0 AS violations
UNION ALL SELECT 'network_risk', 'reward_date', COUNT(*) FILTER (WHERE reward_date IS NULL)
  FROM (SELECT DISTINCT reward_date FROM v)
UNION ALL SELECT 'reward_concentration', 'reward_date', COUNT(*) FILTER (WHERE reward_date IS NULL)
  FROM (SELECT DISTINCT reward_date FROM v)
"""

RAW_DATA_AUDIT_SQL = """
SELECT 'repeated_rewards' AS check_name, (SELECT count(*) FROM block_rewards) - (SELECT count(*) FROM (SELECT DISTINCT * FROM block_rewards)) AS violations
UNION ALL SELECT 'repeated_blocks', (SELECT count(*) FROM blocks) - (SELECT count(*) FROM (SELECT DISTINCT * FROM blocks))
UNION ALL SELECT 'reward_without_block', count(*) FROM block_rewards WHERE block_slot NOT IN (SELECT slot FROM blocks)
UNION ALL SELECT 'reward_block_differs', count(*)
  FROM block_rewards r JOIN (SELECT DISTINCT slot, block_hash, block_timestamp FROM blocks) b ON slot = block_slot
  WHERE r.block_hash <> b.block_hash OR r.block_timestamp <> b.block_timestamp
UNION ALL SELECT 'leader_off_schedule', count(DISTINCT slot) FROM blocks b
  WHERE leader IS NOT NULL AND NOT EXISTS (SELECT 1 FROM leader_schedule l WHERE l.slot = b.slot AND l.leader = b.leader)
UNION ALL SELECT 'unknown_voter', count(DISTINCT pubkey) FROM block_rewards
  WHERE reward_type = 'Voting' AND pubkey NOT IN (SELECT vote_pubkey FROM validator_snapshots)
UNION ALL SELECT 'unknown_leader', count(DISTINCT leader) FROM blocks WHERE leader NOT IN (SELECT node_pubkey FROM validator_snapshots)
UNION ALL SELECT 'missing_price_day', count(*)
  FROM (SELECT unnest(generate_series(min(timezone('UTC', block_timestamp))::DATE, max(timezone('UTC', block_timestamp))::DATE, INTERVAL 1 DAY)) AS day FROM blocks)
  WHERE strftime(day, '%Y-%m-%d') NOT IN (SELECT date FROM sol_prices)
"""
