"""Dashboard panels: headline figures, joined daily views and the refresh.

A refresh stores every panel as a table.  The shared inputs of several
panels (the three-source revenue of the current validator set, the daily
reward concentration and the sampled MEV history) are written once to the
warehouse and the panels read them back, instead of recomputing them from
the raw events for each panel.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardscope.functions.params import OUTLIER_VALIDATORS
from rewardscope.plans.concentration import (
    block_share_buckets,
    client_adoption_share,
    mev_share_buckets,
    reward_concentration,
    reward_flow_bands,
    trailing_concentration,
)
from rewardscope.plans.economics import (
    net_revenue_curve,
    network_risk,
    profitability_headcount,
    tier_revenue,
    tier_revenue_mix,
    validator_revenue,
    vote_cost_sweep,
)
from rewardscope.plans.mev import mev_adoption_trend, mev_history
from rewardscope.plans.rollups import (
    active_validator_history,
    daily_rollup,
    daily_voting_lamports,
    latest_price,
    latest_price_value,
)
from rewardscope.sources.sinks import store_once, overwrite, warehouse_for
from rewardscope.sources.tables import read_table


def daily_network_health(risk: DataFrame, concentration: DataFrame) -> DataFrame:
    """Per day: the network risk level beside reward concentration.  Both
    sides hold one row per rewarded date."""
    return risk.select("reward_date", "sol_price_usd", "pct_fully_profitable", "network_risk_level").join(
        concentration.select("reward_date", "nakamoto_coefficient", "decentralization_status"), "reward_date"
    )


def dashboard_headlines(
    revenue: DataFrame,
    prices: DataFrame,
    concentration: DataFrame,
    adoption: DataFrame,
    outlier_validators: int = OUTLIER_VALIDATORS,
) -> DataFrame:
    """One row of headline figures: headcount by vote-cost coverage, latest
    price, the latest non-outlier Nakamoto coefficient, the trailing top-10
    share and the share of validators running the MEV client.  Each figure
    is a scalar subquery over its own panel."""
    kept = concentration.where(F.col("total_validators") < outlier_validators)
    latest_day = kept.agg(F.max("reward_date")).scalar()
    nakamoto = kept.where(F.col("reward_date") == latest_day).select("nakamoto_coefficient").scalar()
    top_10 = trailing_concentration(concentration).select("top_10").scalar()
    adopters = adoption.select("pct_adopters").scalar()
    return profitability_headcount(revenue).select(
        F.col("total_validators").cast("bigint").alias("total_validators"),
        F.col("profitable").cast("bigint").alias("profitable"),
        F.col("underwater").cast("bigint").alias("underwater"),
        latest_price_value(prices).alias("sol_price_usd"),
        nakamoto.cast("bigint").alias("nakamoto_coefficient"),
        top_10.alias("top_10_pct"),
        adopters.alias("pct_adopters"),
    )


def row_counts(tables: dict[str, DataFrame], name_col: str) -> DataFrame:
    """One row per named table with its row count, as one union of global
    counts."""
    rows = [
        df.agg(F.lit(name).alias(name_col), F.count(F.lit(1)).cast("bigint").alias("row_count"))
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, rows)


def refresh_dashboard(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Store every dashboard panel under ``out_dir/panels`` (each replacing
    the previous one) and report each panel's row count."""
    names = (
        "validator_snapshots", "block_rewards", "blocks", "jito_mev", "sol_prices", "mev_epoch_payloads", "network_mev_payloads"
    )
    t = {name: read_table(spark, data_dir, name) for name in names}
    shared = f"{out_dir}/shared"
    daily = overwrite(daily_voting_lamports(t["block_rewards"]), f"{shared}/daily_voting_rewards")
    revenue = overwrite(
        validator_revenue(t["validator_snapshots"], daily, t["blocks"], t["jito_mev"]),
        f"{shared}/validator_revenue",
    )
    concentration = overwrite(reward_concentration(daily), f"{shared}/reward_concentration")
    history = overwrite(mev_history(t["mev_epoch_payloads"], t["network_mev_payloads"]), f"{shared}/mev_history")
    panels = {
        "latest_price": latest_price(t["sol_prices"]),
        "profitability_headcount": profitability_headcount(revenue),
        "net_revenue_curve": net_revenue_curve(revenue),
        "vote_cost_sweep": vote_cost_sweep(revenue, t["sol_prices"]),
        "active_validator_history": active_validator_history(daily),
        "nakamoto_trend": concentration.where(F.col("total_validators") < OUTLIER_VALIDATORS).select(
            "reward_date", "nakamoto_coefficient", "total_validators"
        ),
        "tier_revenue_mix": tier_revenue_mix(tier_revenue(revenue)),
        "block_share_buckets": block_share_buckets(t["blocks"]),
        "mev_share_buckets": mev_share_buckets(t["jito_mev"]),
        "reward_flow_bands": reward_flow_bands(trailing_concentration(concentration)),
        "mev_adoption_trend": mev_adoption_trend(history),
    }
    stored = {name: overwrite(df, f"{out_dir}/panels/{name}") for name, df in panels.items()}
    return row_counts(stored, "panel_name")


# --- jobs over a data folder -------------------------------------------------------------


def daily_network_health_job(spark: SparkSession, data_dir: str) -> DataFrame:
    daily = daily_rollup(read_table(spark, data_dir, "block_rewards"))
    return daily_network_health(network_risk(daily, read_table(spark, data_dir, "sol_prices")), reward_concentration(daily))


def dashboard_headlines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The headline row.  The reward events are rolled up once, and the
    revenue, concentration and adoption panels behind the scalar figures are
    materialized, so each figure reads a small stored copy."""
    snapshots = read_table(spark, data_dir, "validator_snapshots")
    mev = read_table(spark, data_dir, "jito_mev")
    blocks = read_table(spark, data_dir, "blocks")
    daily = daily_rollup(read_table(spark, data_dir, "block_rewards"))
    return dashboard_headlines(
        store_once(validator_revenue(snapshots, daily, blocks, mev)),
        read_table(spark, data_dir, "sol_prices"),
        store_once(reward_concentration(daily)),
        store_once(client_adoption_share(snapshots, mev, blocks)),
    )


def dashboard_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return refresh_dashboard(spark, data_dir, f"{warehouse_for(spark, data_dir)}/dashboard")


# Reference SQL (DuckDB) over tables registered under their own names, built
# from the reference SQL of the panels.
def _count(name: str, sql: str, name_col: str) -> str:
    return f"SELECT '{name}' AS {name_col}, COUNT(*) AS row_count FROM ({sql}) q"


def _panel_sql() -> dict[str, str]:
    from rewardscope.plans import concentration, economics, mev, rollups

    return {
        "latest_price": rollups.LATEST_PRICE_SQL,
        "profitability_headcount": economics.PROFITABILITY_HEADCOUNT_SQL,
        "net_revenue_curve": economics.NET_REVENUE_CURVE_SQL,
        "vote_cost_sweep": economics.VOTE_COST_SWEEP_SQL,
        "active_validator_history": rollups.ACTIVE_VALIDATOR_HISTORY_SQL,
        "nakamoto_trend": concentration.NAKAMOTO_TREND_SQL,
        "tier_revenue_mix": economics.TIER_REVENUE_MIX_SQL,
        "block_share_buckets": concentration.BLOCK_SHARE_BUCKETS_SQL,
        "mev_share_buckets": concentration.MEV_SHARE_BUCKETS_SQL,
        "reward_flow_bands": concentration.REWARD_FLOW_BANDS_SQL,
        "mev_adoption_trend": mev.MEV_ADOPTION_TREND_SQL,
    }


DASHBOARD_REFRESH_SQL = "\nUNION ALL\n".join(_count(name, sql, "panel_name") for name, sql in _panel_sql().items())


def _health_sql() -> str:
    from rewardscope.plans.concentration import REWARD_CONCENTRATION_SQL
    from rewardscope.plans.economics import NETWORK_RISK_SQL

    return f"""
SELECT r.reward_date, r.sol_price_usd, r.pct_fully_profitable, r.network_risk_level, c.nakamoto_coefficient,
       c.decentralization_status
FROM ({NETWORK_RISK_SQL}) r JOIN ({REWARD_CONCENTRATION_SQL}) c ON r.reward_date = c.reward_date
"""


DAILY_NETWORK_HEALTH_SQL = _health_sql()


def _headlines_sql() -> str:
    from rewardscope.plans.concentration import CLIENT_ADOPTION_SHARE_SQL, REWARD_CONCENTRATION_SQL, TRAILING_CONCENTRATION_SQL
    from rewardscope.plans.economics import PROFITABILITY_HEADCOUNT_SQL
    from rewardscope.plans.rollups import LATEST_PRICE_SQL

    return f"""
WITH h AS ({PROFITABILITY_HEADCOUNT_SQL}),
p AS ({LATEST_PRICE_SQL}),
c AS (SELECT * FROM ({REWARD_CONCENTRATION_SQL}) WHERE total_validators < 10000),
t AS ({TRAILING_CONCENTRATION_SQL}),
a AS ({CLIENT_ADOPTION_SHARE_SQL})
SELECT h.total_validators, h.profitable, h.underwater, (SELECT sol_price_usd FROM p) AS sol_price_usd,
       (SELECT nakamoto_coefficient FROM c WHERE reward_date = (SELECT MAX(reward_date) FROM c)) AS nakamoto_coefficient,
       (SELECT top_10 FROM t) AS top_10_pct, (SELECT pct_adopters FROM a) AS pct_adopters
FROM h
"""


DASHBOARD_HEADLINES_SQL = _headlines_sql()
