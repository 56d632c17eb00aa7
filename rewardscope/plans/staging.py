"""Staging models: typed, filtered and converted copies of the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardscope.functions.columns import sol, utc_date
from rewardscope.functions.params import VOTING
from rewardscope.sources.tables import read_table


def is_voting(reward_type: str = "reward_type", pubkey: str = "pubkey") -> F.Column:
    """A vote reward credited to a known account: the type is compared exactly,
    so 'voting', 'VOTING' and 'Voting ' are not vote rewards."""
    return (F.col(reward_type) == F.lit(VOTING)) & F.col(pubkey).isNotNull()


def staged_rewards(rewards: DataFrame) -> DataFrame:
    """Vote rewards with a key, amounts in SOL and the UTC reward date.

    Repeated rows, zero and negative amounts and rows without a timestamp are
    kept; both predicates reach the Parquet scan.
    """
    return rewards.where(is_voting()).select(
        "block_slot",
        "block_hash",
        "block_timestamp",
        "pubkey",
        "reward_type",
        "lamports",
        sol("lamports").alias("reward_sol"),
        sol("post_balance").alias("post_balance_sol"),
        "commission",
        utc_date("block_timestamp").alias("reward_date"),
    )


def voting_rows(rewards: DataFrame, *more: str) -> DataFrame:
    """Vote rewards that can be dated: the input of every daily reward model.

    Only the three columns the models need are read, and those in ``more``.
    """
    return rewards.where(is_voting() & F.col("block_timestamp").isNotNull()).select(
        "pubkey", utc_date("block_timestamp").alias("reward_date"), "lamports", *more
    )


def staged_blocks(blocks: DataFrame) -> DataFrame:
    """Every block row, repeats and NULL leaders included, plus its UTC date.
    ``leader_reward`` stays in lamports."""
    return blocks.select("*", utc_date("block_timestamp").alias("block_date"))


def strict_date(text: str | F.Column, fmt: str = "yyyy-MM-dd") -> F.Column:
    """Parse a date in exactly ``fmt`` (four-digit year, two-digit month and
    day); any other text fails the job instead of becoming NULL."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.isNull(), F.lit(None).cast("date")).when(
        c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.to_date(c, fmt)
    ).otherwise(F.raise_error(F.concat(F.lit("date is not in the form " + fmt + ": "), c)).cast("date"))


def staged_prices(prices: DataFrame) -> DataFrame:
    """Every price row with its date parsed strictly; several prices per date
    and repeated rows stay.

    The check is a row filter, so a bad date fails the job whichever columns
    are read afterwards."""
    parsed = strict_date("date")
    return prices.where(F.col("date").isNull() | parsed.isNotNull()).select(strict_date("date").alias("price_date"), "sol_price_usd")


def staged_rewards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return staged_rewards(read_table(spark, data_dir, "block_rewards"))


def staged_blocks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return staged_blocks(read_table(spark, data_dir, "blocks"))


def staged_prices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return staged_prices(read_table(spark, data_dir, "sol_prices"))


# Reference SQL (DuckDB) over tables registered under their own names.
STAGED_REWARDS_SQL = """
SELECT block_slot, block_hash, block_timestamp, pubkey, reward_type, lamports,
       lamports / 1e9 AS reward_sol, post_balance / 1e9 AS post_balance_sol, commission,
       CAST(timezone('UTC', block_timestamp) AS DATE) AS reward_date
FROM block_rewards
WHERE pubkey IS NOT NULL AND reward_type = 'Voting'
"""

STAGED_BLOCKS_SQL = """
SELECT *, CAST(timezone('UTC', block_timestamp) AS DATE) AS block_date FROM blocks
"""

STAGED_PRICES_SQL = """
SELECT strptime(date, '%Y-%m-%d')::DATE AS price_date, sol_price_usd FROM sol_prices
"""
