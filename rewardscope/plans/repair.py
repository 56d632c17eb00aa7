"""Repairing the raw reward table before anything is built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardscope.sources.schemas import BLOCK_REWARDS
from rewardscope.sources.sinks import overwrite, warehouse_for
from rewardscope.sources.tables import read_table

REWARD_TYPES = ("Voting", "Fee", "Staking", "Rent")


def rewards_repair(rewards: DataFrame, blocks: DataFrame) -> DataFrame:
    """Every reward row once, mended where that is possible, with a
    ``quarantine_reason`` where it isn't.

    The four reward types get their usual spelling whatever their case and the
    spaces around them, and a missing time is taken from the block.  What remains
    wrong is, in this order, 'missing_key', 'unknown_type' or 'missing_time'.
    Repairing the result again changes nothing.

    Only the distinct slots of rows without a time are looked up in the blocks.
    """
    columns = BLOCK_REWARDS.fieldNames()
    spelling = F.create_map(*(F.lit(x) for t in REWARD_TYPES for x in (t.lower(), t)))
    spelled = F.coalesce(F.try_element_at(spelling, F.lower(F.trim("reward_type"))), F.col("reward_type"))
    typed = rewards.select(*columns).withColumn("reward_type", spelled)

    timeless = typed.where(F.col("block_timestamp").isNull())
    wanted = timeless.select("block_slot").distinct()
    times = (
        blocks.join(wanted, F.col("slot") == F.col("block_slot"), "left_semi")
        .groupBy(F.col("slot").alias("block_slot")).agg(F.min("block_timestamp").alias("of_block"))
    )
    timed = timeless.distinct().join(times, "block_slot", "left").withColumn("block_timestamp", F.col("of_block")).select(*columns)
    reason = (
        F.when(F.col("pubkey").isNull(), "missing_key")
        .when(F.col("reward_type").isNull() | ~F.col("reward_type").isin(*REWARD_TYPES), "unknown_type")
        .when(F.col("block_timestamp").isNull(), "missing_time")
    )
    whole = typed.where(F.col("block_timestamp").isNotNull()).unionByName(timed).distinct()
    return whole.withColumn("quarantine_reason", reason)


def rewards_repair_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the repaired reward table, and apart from it the rows that can't be
    used, and return both.

    Each table is repaired from its own rows, so every row is compared and written
    once and no copy of both is stored.
    """
    out = warehouse_for(spark, data_dir)
    repaired = rewards_repair(read_table(spark, data_dir, "block_rewards"), read_table(spark, data_dir, "blocks"))
    good = overwrite(repaired.where(F.col("quarantine_reason").isNull()).drop("quarantine_reason"), f"{out}/repaired_rewards")
    bad = overwrite(repaired.where(F.col("quarantine_reason").isNotNull()), f"{out}/quarantined_rewards")
    return good.withColumn("quarantine_reason", F.lit(None).cast("string")).unionByName(bad)


# Reference SQL (DuckDB) over tables registered under their own names.
REWARDS_REPAIR_SQL = """
WITH t AS (SELECT slot, min(block_timestamp) AS block_time FROM blocks GROUP BY slot),
m AS (
  SELECT DISTINCT block_slot, block_hash, coalesce(block_timestamp, block_time) AS block_timestamp, commission, lamports, post_balance, pubkey,
         CASE lower(trim(reward_type, ' ')) WHEN 'voting' THEN 'Voting' WHEN 'fee' THEN 'Fee' WHEN 'staking' THEN 'Staking'
              WHEN 'rent' THEN 'Rent' ELSE reward_type END AS reward_type
  FROM block_rewards LEFT JOIN t ON slot = block_slot
)
SELECT *, CASE WHEN pubkey IS NULL THEN 'missing_key'
               WHEN reward_type IS NULL OR reward_type NOT IN ('Voting', 'Fee', 'Staking', 'Rent') THEN 'unknown_type'
               WHEN block_timestamp IS NULL THEN 'missing_time' END AS quarantine_reason
FROM m
"""
