"""Accounts: what each validator earned, and whether the books agree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardscope.functions.columns import sol, utc_date
from rewardscope.functions.params import VOTE_COST_SOL
from rewardscope.operators.series import valid_on
from rewardscope.operators.snapshots import run_time
from rewardscope.plans.rollups import daily_price, daily_voting_lamports
from rewardscope.sources.sinks import store_once
from rewardscope.sources.tables import read_table

FEE = "Fee"


def validator_income_statement(
    snapshots: DataFrame, rewards: DataFrame, blocks: DataFrame, prices: DataFrame, vote_cost: float = VOTE_COST_SOL
) -> DataFrame:
    """Monthly income of each validator: voting rewards and block fees, less the
    vote cost of its active days, in SOL and in USD at each day's price.

    Rewards go to the vote key, fees to the node key of the validator's latest
    snapshot.  Both are summed per account and day before they meet the
    validators.  A day without a price takes that of the nearest earlier day.
    """
    validators = snapshots.groupBy("vote_pubkey").agg(F.max_by("node_pubkey", run_time()).alias("node_pubkey"))
    voting = daily_voting_lamports(rewards).select(F.col("pubkey").alias("vote_pubkey"), F.col("reward_date").alias("day"), F.col("lamports").alias("voting"))
    fees = (
        blocks.where(F.col("leader").isNotNull() & F.col("block_timestamp").isNotNull())
        .groupBy(F.col("leader").alias("node_pubkey"), utc_date("block_timestamp").alias("day"))
        .agg(F.coalesce(F.sum("leader_reward"), F.lit(0)).alias("fees"))
    )
    none = F.lit(0).cast("bigint")
    income = (
        voting.join(validators, "vote_pubkey", "left_semi").withColumn("fees", none)
        .unionByName(fees.join(validators, "node_pubkey").select("vote_pubkey", "day", none.alias("voting"), "fees"))
        .groupBy("vote_pubkey", "day").agg(F.sum("voting").alias("voting"), F.sum("fees").alias("fees"))
    )
    income = store_once(income)
    priced = valid_on(income.select("day"), daily_price(prices).withColumnRenamed("price_date", "day"), "day", "sol_price_usd")
    net = sol(F.col("voting") + F.col("fees")) - vote_cost
    monthly = income.join(F.broadcast(priced), "day").groupBy("vote_pubkey", F.date_format("day", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("active_days"),
        sol(F.sum("voting")).alias("voting_sol"),
        sol(F.sum("fees")).alias("fees_sol"),
        F.sum(net * F.col("sol_price_usd")).alias("net_usd"),
    )
    cost = vote_cost * F.col("active_days")
    return monthly.select(
        "vote_pubkey", "month", "active_days", "voting_sol", "fees_sol",
        cost.alias("vote_cost_sol"), (F.col("voting_sol") + F.col("fees_sol") - cost).alias("net_sol"), "net_usd",
    )


def fee_reconciliation(blocks: DataFrame, rewards: DataFrame) -> DataFrame:
    """Slots whose leader reward isn't what the reward events credit to the
    leader, with the first fault that applies.

    'no_block': fees without a block; 'no_fee_row': a block without fees;
    'wrong_account': all fees went to others; 'amount_differs': the leader was
    credited another sum.  Exact repeats of a row count once.
    """
    credited = (
        rewards.where(F.col("reward_type") == FEE).distinct()
        .groupBy(F.col("block_slot").alias("slot"), "pubkey").agg(F.sum("lamports").alias("lamports"))
    )
    produced = blocks.select("slot", "leader", "leader_reward", F.lit(True).alias("produced")).distinct()
    own = F.col("pubkey") == F.col("leader")
    slots = produced.join(credited.withColumn("credited", F.lit(True)), "slot", "full").groupBy("slot").agg(
        F.max("produced").alias("produced"),
        F.max("credited").alias("credited"),
        F.max("leader").alias("leader"),
        F.max("leader_reward").alias("leader_reward"),
        F.sum(F.when(own, F.col("lamports"))).alias("credited_lamports"),
    )
    fault = (
        F.when(F.col("produced").isNull(), "no_block")
        .when(F.col("credited").isNull(), "no_fee_row")
        .when(F.col("credited_lamports").isNull(), "wrong_account")
        .when(~F.col("leader_reward").eqNullSafe(F.col("credited_lamports")), "amount_differs")
    )
    return slots.select("slot", fault.alias("fault"), "leader", "leader_reward", "credited_lamports").where(F.col("fault").isNotNull())


def validator_income_statement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return validator_income_statement(*(read_table(spark, data_dir, t) for t in ("validator_snapshots", "block_rewards", "blocks", "sol_prices")))


def fee_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fee_reconciliation(read_table(spark, data_dir, "blocks"), read_table(spark, data_dir, "block_rewards"))


# Reference SQL (DuckDB) over tables registered under their own names.
VALIDATOR_INCOME_STATEMENT_SQL = """
WITH v AS (SELECT vote_pubkey, arg_max(node_pubkey, snapshot_timestamp) AS node FROM validator_snapshots GROUP BY 1),
i AS (
  SELECT pubkey AS vote_pubkey, CAST(timezone('UTC', block_timestamp) AS DATE) AS day, lamports AS voting, 0 AS fees
  FROM block_rewards WHERE reward_type = 'Voting' AND block_timestamp IS NOT NULL AND pubkey IN (SELECT vote_pubkey FROM v)
  UNION ALL
  SELECT vote_pubkey, CAST(timezone('UTC', block_timestamp) AS DATE), 0, coalesce(leader_reward, 0)
  FROM blocks JOIN v ON leader = node WHERE block_timestamp IS NOT NULL
),
d AS (SELECT vote_pubkey, day, sum(voting) / 1e9 AS voting, sum(fees) / 1e9 AS fees FROM i GROUP BY 1, 2),
p AS (SELECT CAST(date AS DATE) AS priced, max(sol_price_usd) AS usd FROM sol_prices GROUP BY 1),
u AS (SELECT d.*, coalesce(p.usd, (SELECT arg_min(usd, priced) FROM p)) AS usd FROM d ASOF LEFT JOIN p ON d.day >= p.priced)
SELECT vote_pubkey, strftime(day, '%Y-%m') AS month, count(*) AS active_days, sum(voting) AS voting_sol, sum(fees) AS fees_sol,
       1.1 * count(*) AS vote_cost_sol, sum(voting) + sum(fees) - 1.1 * count(*) AS net_sol, sum((voting + fees - 1.1) * usd) AS net_usd
FROM u GROUP BY 1, 2
"""

FEE_RECONCILIATION_SQL = """
WITH b AS (SELECT DISTINCT * FROM blocks),
f AS (SELECT * FROM (SELECT DISTINCT * FROM block_rewards) WHERE reward_type = 'Fee'),
s AS (
  SELECT coalesce(b.slot, f.block_slot) AS slot, any_value(b.leader) AS leader, any_value(b.leader_reward) AS leader_reward,
         count(b.slot) AS n_blocks, count(f.block_slot) AS n_fees, sum(lamports) FILTER (WHERE f.pubkey = b.leader) AS credited_lamports
  FROM b FULL JOIN f ON b.slot = f.block_slot GROUP BY 1
)
SELECT slot, CASE WHEN n_blocks = 0 THEN 'no_block' WHEN n_fees = 0 THEN 'no_fee_row' WHEN credited_lamports IS NULL THEN 'wrong_account'
                  ELSE 'amount_differs' END AS fault, leader, leader_reward, credited_lamports
FROM s WHERE n_blocks = 0 OR n_fees = 0 OR credited_lamports IS NULL OR leader_reward IS DISTINCT FROM credited_lamports
"""
