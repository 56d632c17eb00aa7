"""The model rebuild and the weekly refresh.

``transform`` rebuilds the ten models over raw tables and writes the four
marts.  ``weekly_refresh`` lands the raw tables first and then runs the
transform over what it just wrote.  Every step replaces what it owns, and a
finished step leaves a marker under the run's folder, so a run that was
stopped is started again with the same parameters and resumes after the last
finished step; a failed step raises and the steps after it do not run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardscope.functions.params import EXTRACT_AS_OF, EXTRACT_DAYS
from rewardscope.plans.concentration import reward_concentration
from rewardscope.plans.dashboard import row_counts
from rewardscope.plans.economics import network_risk, stake_economics, validator_profitability
from rewardscope.plans.extracts import (
    blocks_extract,
    land_blocks,
    land_prices,
    land_rewards,
    land_snapshots,
    rewards_extract,
)
from rewardscope.plans.rollups import daily_network_stats, daily_voting_lamports, validator_daily_rewards, validator_summary
from rewardscope.plans.staging import staged_blocks, staged_prices, staged_rewards
from rewardscope.sources.schemas import BLOCK_REWARDS, BLOCKS, RAW_SOL_PRICE, SOL_PRICES, VALIDATOR_SNAPSHOTS
from rewardscope.sources.sinks import current_version, overwrite, read_back, table_exists, warehouse_for
from rewardscope.sources.tables import read_table

MARTS = ("validator_profitability", "stake_economics", "network_risk", "reward_concentration")


def transform(rewards: DataFrame, blocks: DataFrame, prices: DataFrame, snapshots: DataFrame, out_dir: str) -> DataFrame:
    """Rebuild the models over raw tables; write the four marts to
    ``out_dir`` (each replacing the earlier one) and report every model's
    row count.  ``prices`` needs ``date`` and ``sol_price_usd``.

    The daily vote-reward rollup is written once to ``out_dir`` and every
    reward model is built from it, so the events are scanned once.
    """
    daily = overwrite(daily_voting_lamports(rewards), f"{out_dir}/daily_voting_rewards")
    marts = {
        "validator_profitability": validator_profitability(daily),
        "stake_economics": stake_economics(snapshots, daily, prices),
        "network_risk": network_risk(daily, prices),
        "reward_concentration": reward_concentration(daily),
    }
    written = {name: overwrite(df, f"{out_dir}/{name}") for name, df in marts.items()}
    models = {
        "staged_rewards": staged_rewards(rewards),
        "staged_blocks": staged_blocks(blocks),
        "staged_prices": staged_prices(prices),
        "validator_daily_rewards": validator_daily_rewards(daily),
        "validator_summary": validator_summary(daily),
        "daily_network_stats": daily_network_stats(daily),
        **written,
    }
    return row_counts(models, "model_name")


def transform_run(spark: SparkSession, data_dir: str, as_of: str = EXTRACT_AS_OF, days: int = EXTRACT_DAYS) -> DataFrame:
    """The rebuild over the raw tables as the extracts define them (the
    trailing windows of rewards and blocks), the price table and the
    snapshot table, writing the marts to the warehouse."""
    return transform(
        rewards_extract(read_table(spark, data_dir, "block_rewards"), as_of, days),
        blocks_extract(read_table(spark, data_dir, "blocks"), as_of, days),
        read_table(spark, data_dir, "sol_prices"),
        read_table(spark, data_dir, "validator_snapshots"),
        f"{warehouse_for(spark, data_dir)}/transform_run",
    )


class StepLog:
    """Markers of finished steps of one run, kept as tiny tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _path(self, step: str) -> str:
        return f"{self.root}/{step}"

    def done(self, step: str) -> bool:
        """A marker counts once its write has committed."""
        return table_exists(self.spark, self._path(step))

    def mark(self, step: str) -> None:
        self.spark.range(1).select(F.lit(step).alias("step")).write.mode("overwrite").parquet(self._path(step))


def weekly_refresh(
    spark: SparkSession,
    data_dir: str,
    as_of: str = EXTRACT_AS_OF,
    days: int = EXTRACT_DAYS,
    stop_after: str | None = None,
) -> DataFrame:
    """Land the raw tables, then rebuild the models over them.

    Steps run in order: rewards, blocks, prices, snapshots, transform.  An
    exception in a step stops the run there.  Every run has a folder of its own
    for its tables and the markers of its finished steps: a stopped run started
    again with the same parameters goes on after the last finished step, and
    once a run has finished the next one starts afresh from the current input.
    ``stop_after`` ends the run after the named step (as a stop would).

    Returns one row per table written with the rows it holds at the end.
    """
    runs = f"{warehouse_for(spark, data_dir)}/weekly_refresh/{as_of}-{days}"
    number = 1
    while StepLog(spark, f"{runs}/run-{number}/_steps").done("transform_run"):
        number += 1
    out = f"{runs}/run-{number}"
    log = StepLog(spark, f"{out}/_steps")
    raw = {
        "raw_block_rewards": BLOCK_REWARDS,
        "raw_blocks": BLOCKS,
        "raw_sol_price": RAW_SOL_PRICE,
        "raw_validator_snapshots": VALIDATOR_SNAPSHOTS,
    }

    def landed(name: str) -> DataFrame:
        return read_back(spark, f"{out}/{name}", raw[name])

    def transform_step() -> None:
        transform(
            landed("raw_block_rewards"),
            landed("raw_blocks"),
            landed("raw_sol_price").select(*SOL_PRICES.fieldNames()),
            landed("raw_validator_snapshots"),
            out,
        )

    steps: list[tuple[str, Callable[[], object]]] = [
        ("rewards_extract", lambda: land_rewards(spark, data_dir, out, as_of, days)),
        ("blocks_extract", lambda: land_blocks(spark, data_dir, out, as_of, days)),
        ("price_extract", lambda: land_prices(spark, data_dir, out)),
        ("validator_snapshot_extract", lambda: land_snapshots(spark, data_dir, out)),
        ("transform_run", transform_step),
    ]
    for name, step in steps:
        if not log.done(name):
            step()
            log.mark(name)
        if name == stop_after:
            break
    tables = {}
    for name in raw:
        if table_exists(spark, f"{out}/{name}"):
            tables[name] = landed(name)
    for mart in MARTS:
        if table_exists(spark, f"{out}/{mart}"):
            tables[mart] = spark.read.parquet(current_version(spark, f"{out}/{mart}"))
    return row_counts(tables, "table_name")


def transform_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return transform_run(spark, data_dir)


def weekly_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_refresh(spark, data_dir)


# Reference SQL (DuckDB) over tables registered under their own names, built
# from the reference SQL of the models over the default extract windows.
_WINDOW = "block_timestamp >= TIMESTAMPTZ '2026-01-02 00:00:00+00' AND block_timestamp < TIMESTAMPTZ '2026-04-02 00:00:00+00'"


def _windowed(sql: str) -> str:
    return sql.replace("FROM block_rewards", f"FROM (SELECT * FROM block_rewards WHERE {_WINDOW}) block_rewards").replace(
        "FROM blocks", f"FROM (SELECT * FROM blocks WHERE {_WINDOW}) blocks"
    )


def _count(name: str, sql: str, name_col: str) -> str:
    return f"SELECT '{name}' AS {name_col}, COUNT(*) AS row_count FROM ({sql}) q"


def _transform_sql() -> str:
    from rewardscope.plans import concentration, economics, rollups, staging

    models = {
        "staged_rewards": _windowed(staging.STAGED_REWARDS_SQL),
        "staged_blocks": _windowed(staging.STAGED_BLOCKS_SQL),
        "staged_prices": staging.STAGED_PRICES_SQL,
        "validator_daily_rewards": _windowed(rollups.VALIDATOR_DAILY_REWARDS_SQL),
        "validator_summary": _windowed(rollups.VALIDATOR_SUMMARY_SQL),
        "daily_network_stats": _windowed(rollups.DAILY_NETWORK_STATS_EXACT_SQL),
        "validator_profitability": _windowed(economics.VALIDATOR_PROFITABILITY_SQL),
        "stake_economics": _windowed(economics.STAKE_ECONOMICS_SQL),
        "network_risk": _windowed(economics.NETWORK_RISK_SQL),
        "reward_concentration": _windowed(concentration.REWARD_CONCENTRATION_SQL),
    }
    return "\nUNION ALL\n".join(_count(name, sql, "model_name") for name, sql in models.items())


TRANSFORM_RUN_SQL = _transform_sql()


def _weekly_sql() -> str:
    from rewardscope.plans import concentration, economics, extracts

    new_rows = extracts.VALIDATOR_SNAPSHOT_EXTRACT_SQL
    snapshots = f"""
SELECT snapshot_date, snapshot_timestamp, vote_pubkey, status, activated_stake_sol, commission FROM validator_snapshots
WHERE snapshot_date NOT IN (SELECT snapshot_date FROM ({new_rows}) n)
UNION ALL
SELECT snapshot_date, snapshot_timestamp, vote_pubkey, status, activated_stake_sol, commission FROM ({new_rows}) n"""
    stake = _windowed(economics.STAKE_ECONOMICS_SQL).replace(
        "FROM validator_snapshots", f"FROM ({snapshots}) validator_snapshots"
    )
    tables = {
        "raw_block_rewards": extracts.REWARDS_EXTRACT_SQL,
        "raw_blocks": extracts.BLOCKS_EXTRACT_SQL,
        "raw_sol_price": extracts.PRICE_EXTRACT_SQL,
        "raw_validator_snapshots": snapshots,
        "validator_profitability": _windowed(economics.VALIDATOR_PROFITABILITY_SQL),
        "stake_economics": stake,
        "network_risk": _windowed(economics.NETWORK_RISK_SQL),
        "reward_concentration": _windowed(concentration.REWARD_CONCENTRATION_SQL),
    }
    return "\nUNION ALL\n".join(_count(name, sql, "table_name") for name, sql in tables.items())


WEEKLY_REFRESH_SQL = _weekly_sql()
