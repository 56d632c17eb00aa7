"""Per-validator and per-day rollups of rewards, blocks, MEV, prices and snapshots.

Every rollup aggregates before anything is joined or ranked: the partial
aggregate on each map task collapses the raw events of a (validator, day) to
one row before the shuffle, so even a validator holding a large share of all
events sends one row per day per task.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardscope.functions.columns import exact_sum, exact_sum_sol, round_half_away, sol, utc_date
from rewardscope.functions.params import DAYS_PER_EPOCH, MEV_RATE_EPOCHS
from rewardscope.operators.ranking import nearest_rank_quantiles
from rewardscope.operators.snapshots import latest_run, latest_run_per_date
from rewardscope.plans.staging import strict_date, voting_rows
from rewardscope.sources.sinks import (
    store_once,
    overwrite,
    read_back,
    replace_partitions,
    warehouse_for,
)
from rewardscope.sources.tables import read_table


# --- vote rewards -----------------------------------------------------------


DAILY_ROLLUP_COLUMNS = ("pubkey", "reward_date", "reward_events", "lamports")


def is_daily_rollup(df: DataFrame) -> bool:
    """Whether ``df`` is already the per-(pubkey, day) vote-reward rollup."""
    return tuple(df.columns) == DAILY_ROLLUP_COLUMNS


def daily_voting_lamports(rewards: DataFrame) -> DataFrame:
    """One row per (pubkey, reward_date): ``reward_events`` and the exact
    ``lamports`` sum (bigint; a day's rewards of one account are far below the
    range of a long, and ANSI mode fails rather than wraps on overflow).

    Every vote-reward model starts here, and each accepts either the raw
    reward events or this rollup: a job that builds several models from the
    same events materializes the rollup once (``daily_rollup``) and passes
    it on, so the events are scanned and shuffled once.
    """
    if is_daily_rollup(rewards):
        return rewards
    return (
        voting_rows(rewards)
        .groupBy("pubkey", "reward_date")
        .agg(F.count(F.lit(1)).alias("reward_events"), F.sum("lamports").alias("lamports"))
    )


def daily_rollup(rewards: DataFrame) -> DataFrame:
    """The daily vote-reward rollup, checkpointed to the shared checkpoint
    folder so that the models built from it do not re-read the events."""
    return store_once(daily_voting_lamports(rewards))


def validator_daily_rewards(rewards: DataFrame) -> DataFrame:
    """Count, sum and mean of vote rewards per validator and UTC day."""
    daily = daily_voting_lamports(rewards)
    return daily.select(
        "pubkey",
        "reward_date",
        "reward_events",
        sol("lamports").alias("total_reward_sol"),
        (sol("lamports") / F.col("reward_events")).alias("avg_reward_sol"),
    )


def validator_lifetime_lamports(daily: DataFrame) -> DataFrame:
    """Per pubkey over its rewarded days: ``active_days``, exact ``lamports``
    total, daily extremes and first and last date."""
    return daily.groupBy("pubkey").agg(
        F.count(F.lit(1)).alias("active_days"),
        exact_sum("lamports").alias("lamports"),
        F.min("lamports").alias("min_lamports"),
        F.max("lamports").alias("max_lamports"),
        F.min("reward_date").alias("first_seen"),
        F.max("reward_date").alias("last_seen"),
    )


def validator_summary(rewards: DataFrame) -> DataFrame:
    """Lifetime vote-reward statistics per validator.

    The mean is over days *with* a reward, not calendar days, so a validator
    rewarded on few days shows a high daily income.
    """
    life = validator_lifetime_lamports(daily_voting_lamports(rewards))
    return life.select(
        "pubkey",
        F.col("active_days").cast("bigint").alias("active_days"),
        sol("lamports").alias("total_earned_sol"),
        (sol("lamports") / F.col("active_days")).alias("avg_daily_reward_sol"),
        sol("min_lamports").alias("min_daily_reward_sol"),
        sol("max_lamports").alias("max_daily_reward_sol"),
        "first_seen",
        "last_seen",
    )


def daily_voting_rewards(rewards: DataFrame) -> DataFrame:
    """Per vote key: mean daily vote reward over the days it was rewarded."""
    life = validator_lifetime_lamports(daily_voting_lamports(rewards))
    return life.select("pubkey", (sol("lamports") / F.col("active_days")).alias("daily_voting_rewards"))


def daily_network_stats(rewards: DataFrame, exact: bool = False, accuracy: int = 10000) -> DataFrame:
    """Per day: active validators, total and mean validator reward, and reward
    quartiles.

    Approximate quartiles (the default) use a mergeable sketch with partial
    aggregation; ``exact=True`` gives nearest-rank quartiles (the value at
    position ceil(q x n)).
    """
    daily = daily_voting_lamports(rewards)
    if exact:
        daily = store_once(daily.select("reward_date", "pubkey", "lamports"))
        quartiles = nearest_rank_quantiles(daily, ["reward_date"], "pubkey", "lamports", [(1, 4), (1, 2), (3, 4)])
        stats = daily.groupBy("reward_date").agg(
            F.count(F.lit(1)).alias("active_validators"), exact_sum("lamports").alias("_total")
        ).join(quartiles, "reward_date")
        p25, p50, p75 = F.col("q1_4"), F.col("q1_2"), F.col("q3_4")
    else:
        stats = daily.groupBy("reward_date").agg(
            F.count(F.lit(1)).alias("active_validators"),
            exact_sum("lamports").alias("_total"),
            F.percentile_approx("lamports", [0.25, 0.5, 0.75], accuracy).alias("_q"),
        )
        p25, p50, p75 = (F.col("_q")[i] for i in range(3))
    return stats.select(
        "reward_date",
        F.col("active_validators").cast("bigint").alias("active_validators"),
        sol("_total").alias("total_network_rewards_sol"),
        (sol("_total") / F.col("active_validators")).alias("avg_validator_reward_sol"),
        sol(p25).alias("p25_validator_reward_sol"),
        sol(p50).alias("median_validator_reward_sol"),
        sol(p75).alias("p75_validator_reward_sol"),
    )


def active_validator_history(rewards: DataFrame) -> DataFrame:
    """Number of distinct rewarded vote keys on each day of the whole history."""
    return (
        daily_voting_lamports(rewards)
        .groupBy(F.col("reward_date").alias("day"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("validators"))
    )


# --- blocks ------------------------------------------------------------------


def daily_block_fees(blocks: DataFrame) -> DataFrame:
    """Per block leader (node key): average daily block fees in SOL.

    The fees are the leader rewards, taken to be in lamports, summed per
    leader and spread over the number of distinct UTC dates the whole blocks
    table spans (a scalar subquery), so a leader that produced on few days is
    not overstated.  A leader whose rewards are all NULL gets NULL.
    """
    days = blocks.where(F.col("block_timestamp").isNotNull()).agg(
        F.count_distinct(utc_date("block_timestamp"))
    ).scalar()
    per_leader = blocks.where(F.col("leader").isNotNull()).groupBy(F.col("leader").alias("pubkey")).agg(
        exact_sum("leader_reward").alias("_fees")
    )
    return per_leader.select("pubkey", F.try_divide(sol("_fees"), days.cast("double")).alias("daily_block_fees"))


# --- MEV -----------------------------------------------------------------------


def daily_mev_rate(mev: DataFrame, epochs: int = MEV_RATE_EPOCHS, days_per_epoch: float = DAYS_PER_EPOCH) -> DataFrame:
    """Per vote account: MEV per day over the ``epochs`` completed epochs
    before the latest one (which is still in progress).

    The divisor stays ``epochs x days_per_epoch`` however many of those epochs
    an account appears in.  Sums are exact on the 6-decimal SOL amounts.
    """
    latest = mev.agg(F.max("epoch")).scalar()
    window = mev.where((F.col("epoch") >= latest - epochs) & (F.col("epoch") <= latest - 1))
    return window.groupBy("vote_account").agg(
        round_half_away(exact_sum_sol("mev_rewards_sol", 6).cast("double") / epochs / days_per_epoch, 4).alias(
            "daily_mev"
        )
    )


# --- prices --------------------------------------------------------------------


def daily_price(prices: DataFrame) -> DataFrame:
    """One price per calendar date, the highest when a date has several, with
    the number of rows the date had.  Missing dates stay absent."""
    return prices.groupBy(strict_date("date").alias("price_date")).agg(
        F.max("sol_price_usd").alias("sol_price_usd"), F.count(F.lit(1)).alias("price_rows")
    )


def latest_price(prices: DataFrame) -> DataFrame:
    """The highest price on the greatest date; no row for an empty table."""
    best = prices.agg(F.max(F.struct(strict_date("date").alias("d"), F.col("sol_price_usd").alias("p"))).alias("_m"))
    return best.where(F.col("_m").isNotNull()).select(
        F.col("_m.d").alias("price_date"), F.col("_m.p").alias("sol_price_usd")
    )


def latest_price_value(prices: DataFrame) -> F.Column:
    """The latest price as a scalar subquery (NULL when there are no prices)."""
    return latest_price(prices).select("sol_price_usd").scalar()


# --- snapshots -------------------------------------------------------------------


def latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """The validator set of the latest run of the greatest snapshot date,
    delinquent validators included."""
    return latest_run(snapshots).select("vote_pubkey", "activated_stake_sol", "commission", "status")


def snapshot_rerun_repair(snapshots: DataFrame) -> DataFrame:
    """Only the latest run of each snapshot date, so a same-day rerun no longer
    duplicates validators.  Idempotent; dates with one run keep all rows."""
    return latest_run_per_date(snapshots)


def repair_snapshot_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """Repair a snapshot table partitioned by ``snapshot_date`` in place.

    Only dates holding more than one run are rewritten.  Their repaired rows
    are checkpointed to the shared checkpoint folder first, which cuts the
    lineage to the partitions being replaced.
    """
    table = read_back(spark, path, schema)
    runs = table.groupBy("snapshot_date").agg(F.count_distinct("snapshot_timestamp").alias("_runs"))
    affected = table.join(F.broadcast(runs.where(F.col("_runs") > 1)), "snapshot_date", "left_semi")
    repaired = store_once(latest_run_per_date(affected))
    if repaired.isEmpty():
        return table
    return replace_partitions(repaired.select(*schema.fieldNames()), path, ["snapshot_date"])


# --- jobs over a data folder ---------------------------------------------------------


def validator_daily_rewards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return validator_daily_rewards(read_table(spark, data_dir, "block_rewards"))


def validator_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return validator_summary(read_table(spark, data_dir, "block_rewards"))


def daily_network_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_network_stats(read_table(spark, data_dir, "block_rewards"))


def daily_network_stats_exact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_network_stats(read_table(spark, data_dir, "block_rewards"), exact=True)


def daily_voting_rewards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the ``validator_daily_voting_rewards`` table and returns it."""
    out = daily_voting_rewards(read_table(spark, data_dir, "block_rewards"))
    return overwrite(out, f"{warehouse_for(spark, data_dir)}/validator_daily_voting_rewards")


def daily_block_fees_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the ``validator_daily_block_fees`` table and returns it."""
    out = daily_block_fees(read_table(spark, data_dir, "blocks"))
    return overwrite(out, f"{warehouse_for(spark, data_dir)}/validator_daily_block_fees")


def active_validator_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the ``historical_validator_count`` table and returns it."""
    out = active_validator_history(read_table(spark, data_dir, "block_rewards"))
    return overwrite(out, f"{warehouse_for(spark, data_dir)}/historical_validator_count")


def daily_mev_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_mev_rate(read_table(spark, data_dir, "jito_mev"))


def daily_price_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_price(read_table(spark, data_dir, "sol_prices"))


def latest_price_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_price(read_table(spark, data_dir, "sol_prices"))


def latest_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_snapshot(read_table(spark, data_dir, "validator_snapshots"))


def snapshot_rerun_repair_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies the current snapshots into a new table partitioned by date,
    replaces the partitions of dates with a rerun by their latest run, and
    returns the repaired table."""
    from rewardscope.sources.schemas import VALIDATOR_SNAPSHOTS

    path = f"{warehouse_for(spark, data_dir)}/validator_snapshots_repaired/{uuid.uuid4().hex}"
    overwrite(read_table(spark, data_dir, "validator_snapshots"), path, partition_by=["snapshot_date"])
    return repair_snapshot_table(spark, path, VALIDATOR_SNAPSHOTS)


# Reference SQL (DuckDB) over tables registered under their own names.
_VOTING_DAILY_CTE = """
v AS (
  SELECT pubkey, CAST(timezone('UTC', block_timestamp) AS DATE) AS reward_date, lamports
  FROM block_rewards
  WHERE reward_type = 'Voting' AND pubkey IS NOT NULL AND block_timestamp IS NOT NULL
),
daily AS (
  SELECT pubkey, reward_date, COUNT(*) AS reward_events, CAST(SUM(lamports) AS HUGEINT) AS lamports
  FROM v GROUP BY pubkey, reward_date
)"""

VALIDATOR_DAILY_REWARDS_SQL = f"""
WITH {_VOTING_DAILY_CTE}
SELECT pubkey, reward_date, reward_events, lamports / 1e9 AS total_reward_sol,
       lamports / 1e9 / reward_events AS avg_reward_sol
FROM daily
"""

VALIDATOR_SUMMARY_SQL = f"""
WITH {_VOTING_DAILY_CTE}
SELECT pubkey, COUNT(*) AS active_days, SUM(lamports) / 1e9 AS total_earned_sol,
       SUM(lamports) / 1e9 / COUNT(*) AS avg_daily_reward_sol,
       MIN(lamports) / 1e9 AS min_daily_reward_sol, MAX(lamports) / 1e9 AS max_daily_reward_sol,
       MIN(reward_date) AS first_seen, MAX(reward_date) AS last_seen
FROM daily GROUP BY pubkey
"""

DAILY_VOTING_REWARDS_SQL = f"""
WITH {_VOTING_DAILY_CTE}
SELECT pubkey, SUM(lamports) / 1e9 / COUNT(*) AS daily_voting_rewards FROM daily GROUP BY pubkey
"""

DAILY_NETWORK_STATS_EXACT_SQL = f"""
WITH {_VOTING_DAILY_CTE}
SELECT reward_date, COUNT(*) AS active_validators, SUM(lamports) / 1e9 AS total_network_rewards_sol,
       SUM(lamports) / 1e9 / COUNT(*) AS avg_validator_reward_sol,
       quantile_disc(lamports, 0.25) / 1e9 AS p25_validator_reward_sol,
       quantile_disc(lamports, 0.5) / 1e9 AS median_validator_reward_sol,
       quantile_disc(lamports, 0.75) / 1e9 AS p75_validator_reward_sol
FROM daily GROUP BY reward_date
"""

ACTIVE_VALIDATOR_HISTORY_SQL = f"""
WITH {_VOTING_DAILY_CTE}
SELECT reward_date AS day, COUNT(*) AS validators FROM daily GROUP BY reward_date
"""

DAILY_BLOCK_FEES_SQL = """
WITH d AS (
  SELECT COUNT(DISTINCT CAST(timezone('UTC', block_timestamp) AS DATE)) AS n
  FROM blocks WHERE block_timestamp IS NOT NULL
)
SELECT leader AS pubkey, SUM(leader_reward) / 1e9 / NULLIF((SELECT n FROM d), 0) AS daily_block_fees
FROM blocks WHERE leader IS NOT NULL GROUP BY leader
"""

DAILY_MEV_RATE_SQL = """
WITH e AS (SELECT MAX(epoch) AS m FROM jito_mev)
SELECT vote_account,
       ROUND(CAST(SUM(CAST(mev_rewards_sol AS DECIMAL(38, 6))) AS DOUBLE) / 4 / 2.5 * 10000) / 10000 AS daily_mev
FROM jito_mev
WHERE epoch BETWEEN (SELECT m FROM e) - 4 AND (SELECT m FROM e) - 1
GROUP BY vote_account
"""

DAILY_PRICE_SQL = """
SELECT strptime(date, '%Y-%m-%d')::DATE AS price_date, MAX(sol_price_usd) AS sol_price_usd, COUNT(*) AS price_rows
FROM sol_prices GROUP BY 1
"""

LATEST_PRICE_SQL = """
SELECT strptime(date, '%Y-%m-%d')::DATE AS price_date, MAX(sol_price_usd) AS sol_price_usd
FROM sol_prices WHERE date = (SELECT MAX(date) FROM sol_prices) GROUP BY 1
"""

LATEST_SNAPSHOT_SQL = """
WITH d AS (SELECT MAX(snapshot_date) AS d FROM validator_snapshots),
t AS (SELECT MAX(CAST(snapshot_timestamp AS TIMESTAMP)) AS t FROM validator_snapshots WHERE snapshot_date = (SELECT d FROM d))
SELECT vote_pubkey, activated_stake_sol, commission, status
FROM validator_snapshots
WHERE snapshot_date = (SELECT d FROM d) AND CAST(snapshot_timestamp AS TIMESTAMP) = (SELECT t FROM t)
"""

SNAPSHOT_RERUN_REPAIR_SQL = """
SELECT s.* FROM validator_snapshots s
JOIN (SELECT snapshot_date, MAX(CAST(snapshot_timestamp AS TIMESTAMP)) AS t FROM validator_snapshots GROUP BY 1) m
  ON s.snapshot_date = m.snapshot_date AND CAST(s.snapshot_timestamp AS TIMESTAMP) = m.t
"""
