"""Validator economics: profitability, stake returns, network risk and revenue.

Revenue has three sources keyed by two identities: vote rewards and MEV by the
vote key, block fees by the node key.  Each source is aggregated to one row per
key before it is joined to the snapshot, so the joins never see raw events;
the planner (with adaptive execution) picks the join strategy from the sizes
it observes.

Thresholds that decide a label on vote rewards are compared on exact lamport
integers (an average of exactly 1.1 SOL covers the vote cost but is not
profitable in SOL).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rewardscope.functions.columns import ladder, pct, round_half_away, sol
from rewardscope.functions.params import (
    BASE_FEE_SHARE,
    CURRENT,
    DAYS_PER_MONTH,
    DAYS_PER_YEAR,
    HIGH_EARNER_SOL,
    LAMPORTS_PER_SOL,
    MID_TIER_STAKE,
    MONTHLY_COSTS_USD,
    PRIORITY_FEE_SHARE,
    RISK_LEVEL_ELSE,
    RISK_LEVELS,
    RISK_MONTHLY_COST_USD,
    TIER_MID,
    TIER_SMALL,
    TIER_TOP,
    TIER_UNDERWATER,
    TOP_TIER_STAKE,
    VALIDATOR_TIER_ELSE,
    VALIDATOR_TIERS,
    VOTE_COST_SOL,
)
from rewardscope.operators.ranking import global_row_number
from rewardscope.operators.snapshots import latest_run
from rewardscope.plans.rollups import (
    daily_block_fees,
    daily_mev_rate,
    daily_price,
    daily_voting_lamports,
    latest_price_value,
    validator_lifetime_lamports,
)
from rewardscope.sources.sinks import overwrite, warehouse_for
from rewardscope.sources.tables import read_table


def _lamports(amount_sol: float) -> int:
    return round(amount_sol * LAMPORTS_PER_SOL)


def _at_least_per_day(total: str, days: str, amount_sol: float) -> F.Column:
    """Exact test ``total / days >= amount`` on lamport integers."""
    return F.col(total) >= F.col(days).cast("decimal(38,0)") * _lamports(amount_sol)


def _above_per_day(total: str, days: str, amount_sol: float) -> F.Column:
    return F.col(total) > F.col(days).cast("decimal(38,0)") * _lamports(amount_sol)


# --- marts on vote rewards -----------------------------------------------------------


def validator_profitability(rewards: DataFrame, vote_cost: float = VOTE_COST_SOL, costs=MONTHLY_COSTS_USD) -> DataFrame:
    """Per validator: net daily and monthly SOL after the vote cost, break-even
    SOL prices for three monthly operating costs, status and tier.

    Break-even prices are NULL unless the net monthly income is positive.
    """
    life = validator_lifetime_lamports(daily_voting_lamports(rewards))
    avg = sol("lamports") / F.col("active_days")
    net = avg - vote_cost
    monthly = net * DAYS_PER_MONTH
    positive = _above_per_day("lamports", "active_days", vote_cost)
    tier = F.lit(VALIDATOR_TIER_ELSE)
    for threshold, label in reversed(VALIDATOR_TIERS):
        tier = F.when(_at_least_per_day("lamports", "active_days", threshold), F.lit(label)).otherwise(tier)
    low, mid, high = costs
    return life.select(
        "pubkey",
        F.col("active_days").cast("bigint").alias("active_days"),
        sol("lamports").alias("total_earned_sol"),
        avg.alias("avg_daily_reward_sol"),
        F.lit(vote_cost).alias("daily_vote_cost_sol"),
        net.alias("net_daily_sol_after_votes"),
        monthly.alias("net_monthly_sol"),
        *[
            F.when(positive, round_half_away(F.lit(cost) / monthly, 2)).alias(f"breakeven_sol_price_{name}_cost")
            for cost, name in ((low, "low"), (mid, "mid"), (high, "high"))
        ],
        F.when(positive, F.lit("profitable_in_sol")).otherwise(F.lit("unprofitable_in_sol")).alias(
            "sol_profitability_status"
        ),
        tier.alias("validator_tier"),
    )


def stake_economics(snapshots: DataFrame, rewards: DataFrame, prices: DataFrame, vote_cost: float = VOTE_COST_SOL) -> DataFrame:
    """Per validator of the latest snapshot run (delinquent included): vote
    reward economics against stake, annual return and net USD per day.

    Validators without rewards get zeros and a net of minus the vote cost.
    The USD figure uses the latest price as a scalar subquery, so an empty
    price table gives NULL and keeps the rows.
    """
    stakes = latest_run(snapshots).select("vote_pubkey", "activated_stake_sol", "commission", "status")
    life = validator_lifetime_lamports(daily_voting_lamports(rewards)).select(
        F.col("pubkey").alias("vote_pubkey"), "active_days", "lamports"
    )
    joined = stakes.join(life, "vote_pubkey", "left").select(
        "vote_pubkey",
        "activated_stake_sol",
        "commission",
        "status",
        F.coalesce(F.col("active_days"), F.lit(0)).cast("bigint").alias("active_days"),
        F.coalesce(F.col("lamports"), F.lit(0).cast("decimal(38,0)")).alias("_lamports"),
    )
    avg = F.coalesce(F.try_divide(sol("_lamports"), F.col("active_days").cast("double")), F.lit(0.0))
    net = avg - vote_cost
    annual = net * DAYS_PER_YEAR
    price = latest_price_value(prices)
    return joined.select(
        "vote_pubkey",
        "activated_stake_sol",
        "commission",
        "status",
        "active_days",
        sol("_lamports").alias("total_earned_sol"),
        avg.alias("avg_daily_reward_sol"),
        net.alias("net_daily_sol"),
        (net * DAYS_PER_MONTH).alias("net_monthly_sol"),
        annual.alias("net_annual_sol"),
        F.when(F.col("activated_stake_sol") > 0, round_half_away(annual / F.col("activated_stake_sol") * 100.0, 4)).alias(
            "annual_return_pct"
        ),
        (net * price).alias("net_daily_usd"),
        F.when(_above_per_day("_lamports", "active_days", vote_cost) & (F.col("active_days") > 0), F.lit("profitable"))
        .otherwise(F.lit("unprofitable"))
        .alias("profitability_status"),
    )


def rewards_with_price(rewards: DataFrame, prices: DataFrame, vote_cost: float = VOTE_COST_SOL) -> DataFrame:
    """Per validator and day: vote reward, whether it covers the vote cost,
    and that day's price (the highest of the date; no carrying forward).

    The price side has one row per calendar date, so it is broadcast.
    """
    daily = daily_voting_lamports(rewards)
    day_price = daily_price(prices).select(F.col("price_date").alias("reward_date"), "sol_price_usd")
    return daily.join(F.broadcast(day_price), "reward_date", "left").select(
        "reward_date",
        "pubkey",
        sol("lamports").alias("daily_reward_sol"),
        F.when(F.col("lamports") >= _lamports(vote_cost), 1).otherwise(0).cast("int").alias("covers_vote_cost"),
        "sol_price_usd",
    )


def network_risk(
    rewards: DataFrame, prices: DataFrame, vote_cost: float = VOTE_COST_SOL, monthly_cost: float = RISK_MONTHLY_COST_USD
) -> DataFrame:
    """Per day: validators covering the vote cost, underwater, and fully
    profitable at that day's price (net monthly USD at least
    ``monthly_cost``), with a risk label from the rounded percentage.

    A day without a price has nobody fully profitable and is critical.
    """
    joined = rewards_with_price(rewards, prices, vote_cost)
    reward = F.col("daily_reward_sol")
    fully = F.col("sol_price_usd").isNotNull() & (
        (reward - vote_cost) * DAYS_PER_MONTH * F.col("sol_price_usd") >= monthly_cost
    )
    per_day = joined.groupBy("reward_date").agg(
        F.max("sol_price_usd").alias("sol_price_usd"),
        F.count(F.lit(1)).alias("total_validators"),
        F.count_if(F.col("covers_vote_cost") == 1).alias("validators_covering_votes"),
        F.count_if(fully).alias("validators_fully_profitable"),
    )
    underwater = F.col("total_validators") - F.col("validators_covering_votes")
    pct_fully = pct("validators_fully_profitable", "total_validators", 1)
    return per_day.select(
        "reward_date",
        "sol_price_usd",
        F.col("total_validators").cast("bigint").alias("total_validators"),
        F.col("validators_covering_votes").cast("bigint").alias("validators_covering_votes"),
        underwater.cast("bigint").alias("validators_underwater_votes"),
        pct(underwater, "total_validators", 1).alias("pct_underwater_votes"),
        F.col("validators_fully_profitable").cast("bigint").alias("validators_fully_profitable"),
        pct_fully.alias("pct_fully_profitable"),
        ladder(pct_fully, RISK_LEVELS, RISK_LEVEL_ELSE).alias("network_risk_level"),
    )


# --- three-source revenue of the current validator set -------------------------------------


def validator_revenue(snapshots: DataFrame, rewards: DataFrame, blocks: DataFrame, mev: DataFrame) -> DataFrame:
    """Per current validator of the latest snapshot run: daily vote rewards
    (by vote key), block fees (by node key) and MEV (by vote key), and their
    total with a missing source counted as 0.

    Vote rewards are averaged over rewarded days while MEV is spread over
    calendar days of the completed epochs, as the two sources are reported.
    """
    current = latest_run(snapshots).where(F.col("status") == CURRENT).select(
        "vote_pubkey", "node_pubkey", "activated_stake_sol"
    )
    life = validator_lifetime_lamports(daily_voting_lamports(rewards))
    voting = life.select(
        F.col("pubkey").alias("vote_pubkey"), (sol("lamports") / F.col("active_days")).alias("daily_voting_rewards")
    )
    fees = daily_block_fees(blocks).select(F.col("pubkey").alias("node_pubkey"), "daily_block_fees")
    rate = daily_mev_rate(mev).select(F.col("vote_account").alias("vote_pubkey"), "daily_mev")
    joined = (
        current.join(voting, "vote_pubkey", "left")
        .join(fees, "node_pubkey", "left")
        .join(rate, "vote_pubkey", "left")
    )
    return joined.select(
        "vote_pubkey",
        "node_pubkey",
        "activated_stake_sol",
        "daily_voting_rewards",
        "daily_block_fees",
        "daily_mev",
        (
            F.coalesce("daily_voting_rewards", F.lit(0.0))
            + F.coalesce("daily_block_fees", F.lit(0.0))
            + F.coalesce("daily_mev", F.lit(0.0))
        ).alias("total_daily_revenue"),
    )


def stake_tier(revenue: str | F.Column, stake: str | F.Column, vote_cost: float = VOTE_COST_SOL) -> F.Column:
    """Stake tier of a validator; revenue below the vote cost is tested first."""
    r = F.col(revenue) if isinstance(revenue, str) else revenue
    s = F.col(stake) if isinstance(stake, str) else stake
    return (
        F.when(r < vote_cost, F.lit(TIER_UNDERWATER))
        .when(s >= TOP_TIER_STAKE, F.lit(TIER_TOP))
        .when(s >= MID_TIER_STAKE, F.lit(TIER_MID))
        .otherwise(F.lit(TIER_SMALL))
    )


def profitability_headcount(revenue: DataFrame, vote_cost: float = VOTE_COST_SOL) -> DataFrame:
    """Current validators, those whose daily revenue covers the vote cost, and
    those below it."""
    r = F.col("total_daily_revenue")
    return revenue.agg(
        F.count(F.lit(1)).alias("total_validators"),
        F.count_if(r >= vote_cost).alias("profitable"),
        F.count_if(r < vote_cost).alias("underwater"),
    )


SWEEP_COSTS = tuple(k / 10 for k in range(12))


def vote_cost_sweep(revenue: DataFrame, prices: DataFrame, costs: tuple[float, ...] = SWEEP_COSTS) -> DataFrame:
    """What-if table over vote costs 0, 0.1, ... 1.1 SOL a day.

    One pass computes every cost's count as a conditional aggregate, and the
    row per cost comes from unpivoting that single row, so no cost table is
    joined to the validators.  Costs are built as k / 10 so that 0.3 is the
    double nearest 0.3.
    """
    r = F.col("total_daily_revenue")
    counts = revenue.agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(r > cost).alias(f"p{k}") for k, cost in enumerate(costs)],
    )
    rows = F.array(
        *[F.struct(F.lit(cost).alias("vote_cost"), F.col(f"p{k}").alias("profitable")) for k, cost in enumerate(costs)]
    )
    price = latest_price_value(prices)
    return counts.select("total", F.inline(rows)).select(
        "vote_cost",
        F.col("profitable").cast("bigint").alias("profitable"),
        (F.col("total") - F.col("profitable")).cast("bigint").alias("underwater"),
        F.col("total").cast("bigint").alias("total"),
        pct("profitable", "total", 1).alias("profitable_pct"),
        (F.col("vote_cost") * price).alias("vote_cost_usd"),
    )


def tier_revenue(revenue: DataFrame, base_share: float = BASE_FEE_SHARE, priority_share: float = PRIORITY_FEE_SHARE) -> DataFrame:
    """Per stake tier: validators and mean daily vote rewards, base fees,
    priority fees and MEV tips (a missing source counts 0), at 4 decimals."""
    tiered = revenue.select(
        stake_tier("total_daily_revenue", "activated_stake_sol").alias("tier"),
        F.coalesce("daily_voting_rewards", F.lit(0.0)).alias("_v"),
        F.coalesce("daily_block_fees", F.lit(0.0)).alias("_b"),
        F.coalesce("daily_mev", F.lit(0.0)).alias("_m"),
    )
    return tiered.groupBy("tier").agg(
        F.count(F.lit(1)).alias("validators"),
        round_half_away(F.avg("_v"), 4).alias("avg_voting"),
        round_half_away(F.avg(F.col("_b") * base_share), 4).alias("avg_base_fees"),
        round_half_away(F.avg(F.col("_b") * priority_share), 4).alias("avg_priority_fees"),
        round_half_away(F.avg("_m"), 4).alias("avg_jito_tips"),
    )


def tier_revenue_mix(tiers: DataFrame) -> DataFrame:
    """Per tier: total mean revenue (sum of the rounded averages), the
    MEV-related part (priority fees and tips) and each source's share, with
    the tier name after its number prefix."""
    parts = ["avg_voting", "avg_base_fees", "avg_priority_fees", "avg_jito_tips"]
    total = sum((F.col(p) for p in parts[1:]), F.col(parts[0]))
    mev_related = F.col("avg_priority_fees") + F.col("avg_jito_tips")
    with_total = tiers.select("*", total.alias("total"), mev_related.alias("mev_related"))
    denom = F.greatest(F.col("total"), F.lit(0.001))

    def share(c: str) -> F.Column:
        return round_half_away(F.col(c) * 100.0 / denom, 1)

    prefix_end = F.instr(F.col("tier"), ". ")
    return with_total.select(
        "tier",
        F.col("validators").cast("bigint").alias("validators"),
        *parts,
        "total",
        "mev_related",
        share("mev_related").alias("mev_pct"),
        share("avg_voting").alias("pct_voting"),
        share("avg_base_fees").alias("pct_base"),
        share("avg_priority_fees").alias("pct_priority"),
        share("avg_jito_tips").alias("pct_tips"),
        F.when(prefix_end > 0, F.expr("substr(tier, instr(tier, '. ') + 2)")).otherwise(F.col("tier")).alias("tier_name"),
    )


def tier_gap_ratio(mix: DataFrame) -> DataFrame:
    """How many times the top tier's mean daily revenue exceeds the
    underwater tier's; NULL when either tier is missing or the latter is 0."""
    top = F.max(F.when(F.col("tier") == TIER_TOP, F.col("total")))
    under = F.max(F.when(F.col("tier") == TIER_UNDERWATER, F.col("total")))
    return mix.agg(top.alias("top_total"), under.alias("underwater_total")).select(
        "top_total",
        "underwater_total",
        F.when(F.col("underwater_total") != 0, F.col("top_total") / F.col("underwater_total")).alias("ratio"),
    )


def net_revenue_curve(revenue: DataFrame, vote_cost: float = VOTE_COST_SOL) -> DataFrame:
    """Every current validator's net daily revenue after the vote cost, its
    rank by revenue (descending, ties by vote key) and the positive part."""
    ranked = global_row_number(revenue, "total_daily_revenue", "vote_pubkey", "revenue_rank")
    net = F.col("total_daily_revenue") - vote_cost
    return ranked.select(
        "vote_pubkey",
        net.alias("net_daily_sol"),
        "revenue_rank",
        F.greatest(net, F.lit(0.0)).alias("positive"),
    )


def validator_scorecard(revenue: DataFrame, vote_cost: float = VOTE_COST_SOL) -> DataFrame:
    """One row per current validator: revenue by source, net after the vote
    cost, revenue rank, stake tier and the MEV share of revenue."""
    filled = revenue.select(
        "vote_pubkey",
        "node_pubkey",
        "activated_stake_sol",
        F.coalesce("daily_voting_rewards", F.lit(0.0)).alias("daily_voting_rewards"),
        F.coalesce("daily_block_fees", F.lit(0.0)).alias("daily_block_fees"),
        F.coalesce("daily_mev", F.lit(0.0)).alias("daily_mev"),
        "total_daily_revenue",
    )
    ranked = global_row_number(filled, "total_daily_revenue", "vote_pubkey", "revenue_rank")
    return ranked.select(
        "vote_pubkey",
        "node_pubkey",
        "activated_stake_sol",
        "daily_voting_rewards",
        "daily_block_fees",
        "daily_mev",
        "total_daily_revenue",
        (F.col("total_daily_revenue") - vote_cost).alias("net_daily_sol"),
        "revenue_rank",
        stake_tier("total_daily_revenue", "activated_stake_sol", vote_cost).alias("tier"),
        pct("daily_mev", "total_daily_revenue", 1).alias("mev_pct"),
    )


def high_earner_split(revenue: DataFrame, threshold: float = HIGH_EARNER_SOL) -> DataFrame:
    """High earners (daily revenue above ``threshold``) and the rest: counts,
    share of validators and mean revenue."""
    groups = revenue.groupBy((F.col("total_daily_revenue") > threshold).alias("is_high_earner")).agg(
        F.count(F.lit(1)).cast("bigint").alias("validators"), F.avg("total_daily_revenue").alias("avg_revenue")
    )
    everyone = F.sum("validators").over(Window.partitionBy(F.lit(0)))
    return groups.select("is_high_earner", "validators", pct("validators", everyone, 1).alias("pct"), "avg_revenue")


# --- jobs over a data folder ---------------------------------------------------------------


def _revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return validator_revenue(
        read_table(spark, data_dir, "validator_snapshots"),
        read_table(spark, data_dir, "block_rewards"),
        read_table(spark, data_dir, "blocks"),
        read_table(spark, data_dir, "jito_mev"),
    )


def validator_profitability_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the ``validator_profitability`` mart and returns it."""
    out = validator_profitability(read_table(spark, data_dir, "block_rewards"))
    return overwrite(out, f"{warehouse_for(spark, data_dir)}/validator_profitability")


def stake_economics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the ``stake_economics`` mart and returns it."""
    out = stake_economics(
        read_table(spark, data_dir, "validator_snapshots"),
        read_table(spark, data_dir, "block_rewards"),
        read_table(spark, data_dir, "sol_prices"),
    )
    return overwrite(out, f"{warehouse_for(spark, data_dir)}/stake_economics")


def rewards_with_price_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rewards_with_price(read_table(spark, data_dir, "block_rewards"), read_table(spark, data_dir, "sol_prices"))


def network_risk_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the ``network_risk`` mart and returns it."""
    out = network_risk(read_table(spark, data_dir, "block_rewards"), read_table(spark, data_dir, "sol_prices"))
    return overwrite(out, f"{warehouse_for(spark, data_dir)}/network_risk")


def validator_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _revenue(spark, data_dir)


def profitability_headcount_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profitability_headcount(_revenue(spark, data_dir))


def vote_cost_sweep_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return vote_cost_sweep(_revenue(spark, data_dir), read_table(spark, data_dir, "sol_prices"))


def tier_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tier_revenue(_revenue(spark, data_dir))


def tier_revenue_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tier_revenue_mix(tier_revenue(_revenue(spark, data_dir)))


def tier_gap_ratio_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tier_gap_ratio(tier_revenue_mix(tier_revenue(_revenue(spark, data_dir))))


def net_revenue_curve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return net_revenue_curve(_revenue(spark, data_dir))


def validator_scorecard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return validator_scorecard(_revenue(spark, data_dir))


def high_earner_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return high_earner_split(_revenue(spark, data_dir))


# Reference SQL (DuckDB) over tables registered under their own names.
_LIFE_CTE = """
v AS (
  SELECT pubkey, CAST(timezone('UTC', block_timestamp) AS DATE) AS reward_date, lamports
  FROM block_rewards
  WHERE reward_type = 'Voting' AND pubkey IS NOT NULL AND block_timestamp IS NOT NULL
),
daily AS (SELECT pubkey, reward_date, CAST(SUM(lamports) AS HUGEINT) AS l FROM v GROUP BY 1, 2),
life AS (SELECT pubkey, COUNT(*) AS days, SUM(l) AS l FROM daily GROUP BY 1)"""

_PRICE_CTE = """
px AS (SELECT strptime(date, '%Y-%m-%d')::DATE AS d, MAX(sol_price_usd) AS p FROM sol_prices GROUP BY 1),
lp AS (SELECT p FROM px ORDER BY d DESC LIMIT 1)"""

_SNAP_CTE = """
sd AS (SELECT MAX(snapshot_date) AS d FROM validator_snapshots),
st AS (SELECT MAX(CAST(snapshot_timestamp AS TIMESTAMP)) AS t FROM validator_snapshots WHERE snapshot_date = (SELECT d FROM sd)),
snap AS (
  SELECT * FROM validator_snapshots
  WHERE snapshot_date = (SELECT d FROM sd) AND CAST(snapshot_timestamp AS TIMESTAMP) = (SELECT t FROM st)
)"""

VALIDATOR_PROFITABILITY_SQL = f"""
WITH {_LIFE_CTE}
SELECT pubkey, days AS active_days, l / 1e9 AS total_earned_sol, l / 1e9 / days AS avg_daily_reward_sol,
       1.1 AS daily_vote_cost_sol, l / 1e9 / days - 1.1 AS net_daily_sol_after_votes,
       (l / 1e9 / days - 1.1) * 30 AS net_monthly_sol,
       CASE WHEN l > days * 1100000000 THEN ROUND(1000 / ((l / 1e9 / days - 1.1) * 30) * 100) / 100 END
         AS breakeven_sol_price_low_cost,
       CASE WHEN l > days * 1100000000 THEN ROUND(2000 / ((l / 1e9 / days - 1.1) * 30) * 100) / 100 END
         AS breakeven_sol_price_mid_cost,
       CASE WHEN l > days * 1100000000 THEN ROUND(3000 / ((l / 1e9 / days - 1.1) * 30) * 100) / 100 END
         AS breakeven_sol_price_high_cost,
       CASE WHEN l > days * 1100000000 THEN 'profitable_in_sol' ELSE 'unprofitable_in_sol' END AS sol_profitability_status,
       CASE WHEN l >= days * 10000000000 THEN 'whale' WHEN l >= days * 2000000000 THEN 'medium'
            WHEN l >= days * 1100000000 THEN 'small_profitable' ELSE 'underwater' END AS validator_tier
FROM life
"""

STAKE_ECONOMICS_SQL = f"""
WITH {_LIFE_CTE}, {_PRICE_CTE}, {_SNAP_CTE},
j AS (
  SELECT s.vote_pubkey, s.activated_stake_sol, s.commission, s.status, COALESCE(life.days, 0) AS active_days,
         COALESCE(life.l, 0) AS l, COALESCE(life.l / 1e9 / life.days, 0) AS avg
  FROM snap s LEFT JOIN life ON s.vote_pubkey = life.pubkey
)
SELECT vote_pubkey, activated_stake_sol, commission, status, active_days, l / 1e9 AS total_earned_sol,
       avg AS avg_daily_reward_sol, avg - 1.1 AS net_daily_sol, (avg - 1.1) * 30 AS net_monthly_sol,
       (avg - 1.1) * 365 AS net_annual_sol,
       CASE WHEN activated_stake_sol > 0 THEN ROUND((avg - 1.1) * 365 / activated_stake_sol * 100 * 10000) / 10000 END
         AS annual_return_pct,
       (avg - 1.1) * (SELECT p FROM lp) AS net_daily_usd,
       CASE WHEN active_days > 0 AND l > active_days * 1100000000 THEN 'profitable' ELSE 'unprofitable' END
         AS profitability_status
FROM j
"""

REWARDS_WITH_PRICE_SQL = f"""
WITH {_LIFE_CTE}, {_PRICE_CTE}
SELECT daily.reward_date, daily.pubkey, l / 1e9 AS daily_reward_sol,
       CASE WHEN l >= 1100000000 THEN 1 ELSE 0 END AS covers_vote_cost, px.p AS sol_price_usd
FROM daily LEFT JOIN px ON daily.reward_date = px.d
"""

NETWORK_RISK_SQL = f"""
WITH {_LIFE_CTE}, {_PRICE_CTE},
j AS (SELECT daily.reward_date, l / 1e9 AS r, l, px.p FROM daily LEFT JOIN px ON daily.reward_date = px.d),
g AS (
  SELECT reward_date, MAX(p) AS sol_price_usd, COUNT(*) AS total_validators,
         COUNT(*) FILTER (WHERE l >= 1100000000) AS validators_covering_votes,
         COUNT(*) FILTER (WHERE p IS NOT NULL AND (r - 1.1) * 30 * p >= 2000) AS validators_fully_profitable
  FROM j GROUP BY 1
),
h AS (
  SELECT *, total_validators - validators_covering_votes AS validators_underwater_votes,
         ROUND(100.0 * (total_validators - validators_covering_votes) / total_validators * 10) / 10 AS pct_underwater_votes,
         ROUND(100.0 * validators_fully_profitable / total_validators * 10) / 10 AS pct_fully_profitable
  FROM g
)
SELECT *, CASE WHEN pct_fully_profitable >= 80 THEN 'low_risk' WHEN pct_fully_profitable >= 50 THEN 'moderate_risk'
               WHEN pct_fully_profitable >= 30 THEN 'high_risk' ELSE 'critical_risk' END AS network_risk_level
FROM h
"""

_REVENUE_CTE = f"""
{_LIFE_CTE}, {_SNAP_CTE},
nd AS (SELECT COUNT(DISTINCT CAST(timezone('UTC', block_timestamp) AS DATE)) AS n FROM blocks WHERE block_timestamp IS NOT NULL),
fees AS (
  SELECT leader, SUM(leader_reward) / 1e9 / NULLIF((SELECT n FROM nd), 0) AS f
  FROM blocks WHERE leader IS NOT NULL GROUP BY 1
),
me AS (SELECT MAX(epoch) AS m FROM jito_mev),
mev AS (
  SELECT vote_account, ROUND(CAST(SUM(CAST(mev_rewards_sol AS DECIMAL(38, 6))) AS DOUBLE) / 4 / 2.5 * 10000) / 10000 AS m
  FROM jito_mev WHERE epoch BETWEEN (SELECT m FROM me) - 4 AND (SELECT m FROM me) - 1 GROUP BY 1
),
rev AS (
  SELECT s.vote_pubkey, s.node_pubkey, s.activated_stake_sol, life.l / 1e9 / life.days AS daily_voting_rewards,
         fees.f AS daily_block_fees, mev.m AS daily_mev,
         COALESCE(life.l / 1e9 / life.days, 0) + COALESCE(fees.f, 0) + COALESCE(mev.m, 0) AS total_daily_revenue
  FROM snap s
  LEFT JOIN life ON s.vote_pubkey = life.pubkey
  LEFT JOIN fees ON s.node_pubkey = fees.leader
  LEFT JOIN mev ON s.vote_pubkey = mev.vote_account
  WHERE s.status = 'current'
)"""

VALIDATOR_REVENUE_SQL = f"""
WITH {_REVENUE_CTE}
SELECT * FROM rev
"""

PROFITABILITY_HEADCOUNT_SQL = f"""
WITH {_REVENUE_CTE}
SELECT COUNT(*) AS total_validators, COUNT(*) FILTER (WHERE total_daily_revenue >= 1.1) AS profitable,
       COUNT(*) FILTER (WHERE total_daily_revenue < 1.1) AS underwater
FROM rev
"""

VOTE_COST_SWEEP_SQL = f"""
WITH {_REVENUE_CTE}, {_PRICE_CTE}
""" + "\nUNION ALL\n".join(
    f"""SELECT {k} / 10 AS vote_cost, COUNT(*) FILTER (WHERE total_daily_revenue > {k} / 10) AS profitable,
       COUNT(*) FILTER (WHERE total_daily_revenue <= {k} / 10) AS underwater, COUNT(*) AS total,
       ROUND(100.0 * COUNT(*) FILTER (WHERE total_daily_revenue > {k} / 10) / NULLIF(COUNT(*), 0) * 10) / 10
         AS profitable_pct,
       {k} / 10 * (SELECT p FROM lp) AS vote_cost_usd
FROM rev"""
    for k in range(12)
)

_TIER_CTE = f"""
{_REVENUE_CTE},
tiered AS (
  SELECT CASE WHEN total_daily_revenue < 1.1 THEN '4. Underwater'
              WHEN activated_stake_sol >= 1000000 THEN '1. Top tier (1M+ SOL)'
              WHEN activated_stake_sol >= 100000 THEN '2. Mid tier (100k-1M)' ELSE '3. Small profitable' END AS tier,
         COALESCE(daily_voting_rewards, 0) AS v, COALESCE(daily_block_fees, 0) AS b, COALESCE(daily_mev, 0) AS m
  FROM rev
),
tiers AS (
  SELECT tier, COUNT(*) AS validators, ROUND(AVG(v) * 10000) / 10000 AS avg_voting,
         ROUND(AVG(b * 0.218) * 10000) / 10000 AS avg_base_fees, ROUND(AVG(b * 0.782) * 10000) / 10000 AS avg_priority_fees,
         ROUND(AVG(m) * 10000) / 10000 AS avg_jito_tips
  FROM tiered GROUP BY tier
),
mix AS (
  SELECT *, avg_voting + avg_base_fees + avg_priority_fees + avg_jito_tips AS total,
         avg_priority_fees + avg_jito_tips AS mev_related
  FROM tiers
)"""

TIER_REVENUE_SQL = f"""
WITH {_TIER_CTE}
SELECT * FROM tiers
"""

TIER_REVENUE_MIX_SQL = f"""
WITH {_TIER_CTE}
SELECT *, ROUND(100.0 * mev_related / GREATEST(total, 0.001) * 10) / 10 AS mev_pct,
       ROUND(100.0 * avg_voting / GREATEST(total, 0.001) * 10) / 10 AS pct_voting,
       ROUND(100.0 * avg_base_fees / GREATEST(total, 0.001) * 10) / 10 AS pct_base,
       ROUND(100.0 * avg_priority_fees / GREATEST(total, 0.001) * 10) / 10 AS pct_priority,
       ROUND(100.0 * avg_jito_tips / GREATEST(total, 0.001) * 10) / 10 AS pct_tips,
       substr(tier, strpos(tier, '. ') + 2) AS tier_name
FROM mix
"""

TIER_GAP_RATIO_SQL = f"""
WITH {_TIER_CTE}
SELECT MAX(total) FILTER (WHERE tier = '1. Top tier (1M+ SOL)') AS top_total,
       MAX(total) FILTER (WHERE tier = '4. Underwater') AS underwater_total,
       MAX(total) FILTER (WHERE tier = '1. Top tier (1M+ SOL)')
         / NULLIF(MAX(total) FILTER (WHERE tier = '4. Underwater'), 0) AS ratio
FROM mix
"""

NET_REVENUE_CURVE_SQL = f"""
WITH {_REVENUE_CTE}
SELECT vote_pubkey, total_daily_revenue - 1.1 AS net_daily_sol,
       ROW_NUMBER() OVER (ORDER BY total_daily_revenue DESC, vote_pubkey) AS revenue_rank,
       GREATEST(total_daily_revenue - 1.1, 0) AS positive
FROM rev
"""

VALIDATOR_SCORECARD_SQL = f"""
WITH {_REVENUE_CTE}
SELECT vote_pubkey, node_pubkey, activated_stake_sol, COALESCE(daily_voting_rewards, 0) AS daily_voting_rewards,
       COALESCE(daily_block_fees, 0) AS daily_block_fees, COALESCE(daily_mev, 0) AS daily_mev, total_daily_revenue,
       total_daily_revenue - 1.1 AS net_daily_sol,
       ROW_NUMBER() OVER (ORDER BY total_daily_revenue DESC, vote_pubkey) AS revenue_rank,
       CASE WHEN total_daily_revenue < 1.1 THEN '4. Underwater'
            WHEN activated_stake_sol >= 1000000 THEN '1. Top tier (1M+ SOL)'
            WHEN activated_stake_sol >= 100000 THEN '2. Mid tier (100k-1M)' ELSE '3. Small profitable' END AS tier,
       ROUND(100.0 * COALESCE(daily_mev, 0) / NULLIF(total_daily_revenue, 0) * 10) / 10 AS mev_pct
FROM rev
"""

HIGH_EARNER_SPLIT_SQL = f"""
WITH {_REVENUE_CTE}
SELECT total_daily_revenue > 500 AS is_high_earner, COUNT(*) AS validators,
       ROUND(100.0 * COUNT(*) / (SELECT COUNT(*) FROM rev) * 10) / 10 AS pct, AVG(total_daily_revenue) AS avg_revenue
FROM rev GROUP BY 1
"""
