"""Concentration of rewards, blocks, MEV and stake.

Daily measures work on the per-(validator, day) rollup, so each day's window
holds at most one row per validator however many reward events the day had.
Range-wide rank buckets rank only the top 100 entities through a pre-limited
top-k and get the rest by subtraction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rewardscope.functions.columns import bucket_order, ladder, pct, round_half_away, sol, utc_date, utc_midnight
from rewardscope.functions.params import (
    BLOCKS_SINCE,
    CONTROL_PCT,
    CURRENT,
    DECENTRALIZATION,
    DECENTRALIZATION_ELSE,
    OUTLIER_VALIDATORS,
    RANK_BUCKET_ELSE,
    RANK_BUCKETS,
    TOP_N,
    TRAILING_DAYS,
)
from rewardscope.operators.concentration import rank_bucket_totals, share_profile
from rewardscope.operators.snapshots import latest_run, latest_run_per_date
from rewardscope.operators.trends import peak_to_latest
from rewardscope.plans.rollups import active_validator_history, daily_voting_lamports
from rewardscope.sources.sinks import store_once, overwrite, warehouse_for
from rewardscope.sources.tables import read_table


def _share(top: str, total: str = "total") -> F.Column:
    return pct(top, total, 1)


def top_n_reward_share(rewards: DataFrame, top_n: tuple[int, int, int] = TOP_N) -> DataFrame:
    """Per day: rewarded validators, total vote rewards and the percentage held
    by the ``top_n`` largest daily rewards (all of them when fewer; NULL when
    the day's total is 0).  Output columns keep the default names."""
    prof = share_profile(daily_voting_lamports(rewards), ["reward_date"], "pubkey", "lamports", top_n, None)
    names = TOP_N
    return prof.select(
        "reward_date",
        F.col("entities").cast("bigint").alias("total_validators"),
        round_half_away(sol("total"), 2).alias("total_rewards_sol"),
        *[_share(f"top_{n}").alias(f"pct_rewards_top_{name}") for n, name in zip(top_n, names)],
    )


def reward_concentration(rewards: DataFrame, control_pct: int = CONTROL_PCT) -> DataFrame:
    """Per day: top-10/50/100 shares of vote rewards, the Nakamoto coefficient
    (fewest validators holding ``control_pct`` percent) and its label.

    One shuffle by day and one sort feed the rank, running sum and day total.
    A day whose total is 0 has NULL shares and coefficient and is 'critical'.
    """
    prof = share_profile(daily_voting_lamports(rewards), ["reward_date"], "pubkey", "lamports", TOP_N, control_pct)
    return prof.select(
        "reward_date",
        F.col("entities").cast("bigint").alias("total_validators"),
        round_half_away(sol("total"), 2).alias("total_rewards_sol"),
        *[_share(f"top_{n}").alias(f"pct_rewards_top_{n}") for n in TOP_N],
        "nakamoto_coefficient",
        ladder("nakamoto_coefficient", DECENTRALIZATION, DECENTRALIZATION_ELSE).alias("decentralization_status"),
    )


def nakamoto_coefficient(rewards: DataFrame, control_pct: int = CONTROL_PCT) -> DataFrame:
    """Per day: the Nakamoto coefficient of vote rewards and its label."""
    return reward_concentration(rewards, control_pct).select(
        "reward_date", "nakamoto_coefficient", "decentralization_status"
    )


def nakamoto_trend(rewards: DataFrame, outlier_validators: int = OUTLIER_VALIDATORS) -> DataFrame:
    """The daily coefficient over time, leaving out days with
    ``outlier_validators`` or more rewarded validators."""
    return (
        reward_concentration(rewards)
        .where(F.col("total_validators") < outlier_validators)
        .select("reward_date", "nakamoto_coefficient", "total_validators")
    )


def trailing_concentration(
    concentration: DataFrame, days: int = TRAILING_DAYS, outlier_validators: int = OUTLIER_VALIDATORS
) -> DataFrame:
    """Mean of the daily (already rounded) top-10/50/100 shares over the dates
    from the greatest date minus ``days`` to it, both ends included, leaving
    out outlier days.  The anchor date is taken before the outlier filter."""
    anchor = concentration.agg(F.max("reward_date")).scalar()
    kept = concentration.where(
        (F.col("reward_date") >= F.date_sub(anchor, days)) & (F.col("total_validators") < outlier_validators)
    )
    return kept.agg(
        *[round_half_away(F.avg(f"pct_rewards_top_{n}"), 1).alias(f"top_{n}") for n in TOP_N]
    )


def reward_flow_bands(trailing: DataFrame) -> DataFrame:
    """Four disjoint bands from the cumulative trailing shares: Top 10,
    Top 11-50, Top 51-100 and the rest."""
    t10, t50, t100 = F.col("top_10"), F.col("top_50"), F.col("top_100")
    bands = F.array(
        F.struct(F.lit("Top 10").alias("band"), t10.alias("pct")),
        F.struct(F.lit("Top 11-50").alias("band"), (t50 - t10).alias("pct")),
        F.struct(F.lit("Top 51-100").alias("band"), (t100 - t50).alias("pct")),
        F.struct(F.lit("Rest").alias("band"), (F.lit(100.0) - t100).alias("pct")),
    )
    return trailing.select(F.inline(bands)).select("band", round_half_away("pct", 1).alias("pct"))


def _bucket_rows(buckets: DataFrame, total_name: str, pct_name: str, total_digits: int | None) -> DataFrame:
    total = F.col("amount").cast("double")
    return buckets.orderBy("bucket_order").select(
        "group_name",
        (round_half_away(total, total_digits) if total_digits is not None else F.col("amount").cast("bigint")).alias(
            total_name
        ),
        pct("amount", "grand_total", 1).alias(pct_name),
    )


def leader_block_counts(blocks: DataFrame, since: str = BLOCKS_SINCE) -> DataFrame:
    """Blocks per leader from ``since`` (UTC midnight); repeated rows count and
    a NULL leader is one group like any other."""
    lo = utc_midnight(since)
    return (
        blocks.where(F.col("block_timestamp") >= lo)
        .groupBy("leader")
        .agg(F.count(F.lit(1)).alias("blocks"))
    )


def mev_account_totals(mev: DataFrame) -> DataFrame:
    """Exact MEV per vote account over the epochs before the latest one."""
    latest = mev.agg(F.max("epoch")).scalar()
    return (
        mev.where(F.col("epoch") < latest)
        .groupBy("vote_account")
        .agg(F.sum(F.col("mev_rewards_sol").cast("decimal(38,6)")).alias("mev"))
    )


def block_share_buckets(blocks: DataFrame, since: str = BLOCKS_SINCE) -> DataFrame:
    """Blocks led by the top 10, 11-20, 21-50, 51-100 leaders and the rest,
    with each bucket's share of all counted blocks."""
    buckets = rank_bucket_totals(leader_block_counts(blocks, since), "leader", "blocks")
    return _bucket_rows(buckets, "total_blocks", "pct_of_blocks", None)


def mev_share_buckets(mev: DataFrame) -> DataFrame:
    """Summed MEV of the top 10, 11-20, 21-50, 51-100 vote accounts and the
    rest, over the completed epochs."""
    buckets = rank_bucket_totals(mev_account_totals(mev), "vote_account", "mev")
    return _bucket_rows(buckets, "total_mev_sol", "pct_of_mev", 2)


def block_vs_mev_cumulative(blocks: DataFrame, mev: DataFrame, since: str = BLOCKS_SINCE) -> DataFrame:
    """Cumulative share of blocks and of MEV held by the leader buckets in
    order, side by side; a bucket missing on one side counts 0."""
    b = rank_bucket_totals(leader_block_counts(blocks, since), "leader", "blocks").select(
        "group_name", F.col("amount").cast("double").alias("_blocks"), F.col("grand_total").cast("double").alias("_bt")
    )
    m = rank_bucket_totals(mev_account_totals(mev), "vote_account", "mev").select(
        "group_name", F.col("amount").cast("double").alias("_mev"), F.col("grand_total").cast("double").alias("_mt")
    )
    names = F.array(*[F.lit(name) for _, name in RANK_BUCKETS], F.lit(RANK_BUCKET_ELSE))
    block_total = b.agg(F.max("_bt")).scalar()
    mev_total = m.agg(F.max("_mt")).scalar()
    frame = (
        b.sparkSession.range(1)
        .select(F.explode(names).alias("group_name"))
        .join(b.select("group_name", "_blocks"), "group_name", "left")
        .join(m.select("group_name", "_mev"), "group_name", "left")
        .select(
            "group_name",
            bucket_order("group_name", RANK_BUCKETS, RANK_BUCKET_ELSE).alias("_order"),
            F.coalesce("_blocks", F.lit(0.0)).alias("_blocks"),
            F.coalesce("_mev", F.lit(0.0)).alias("_mev"),
        )
    )
    upto = Window.orderBy("_order").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return frame.select(
        "group_name",
        "_order",
        pct(F.sum("_blocks").over(upto), block_total, 1).alias("cum_pct_blocks"),
        pct(F.sum("_mev").over(upto), mev_total, 1).alias("cum_pct_mev"),
    ).orderBy("_order").drop("_order")


def daily_block_concentration(blocks: DataFrame, control_pct: int = CONTROL_PCT) -> DataFrame:
    """Per day: leaders, blocks, top-10/50/100 shares of blocks and the fewest
    leaders producing ``control_pct`` percent of them."""
    counts = (
        blocks.where(F.col("leader").isNotNull() & F.col("block_timestamp").isNotNull())
        .groupBy(utc_date("block_timestamp").alias("block_date"), "leader")
        .agg(F.count(F.lit(1)).alias("blocks"))
    )
    prof = share_profile(counts, ["block_date"], "leader", "blocks", TOP_N, control_pct)
    return prof.select(
        "block_date",
        F.col("entities").cast("bigint").alias("total_leaders"),
        F.col("total").cast("bigint").alias("total_blocks"),
        *[_share(f"top_{n}").alias(f"pct_blocks_top_{n}") for n in TOP_N],
        "nakamoto_coefficient",
    )


def stake_nakamoto(snapshots: DataFrame, control_pct: int = CONTROL_PCT) -> DataFrame:
    """Per snapshot date (latest run only, delinquent included): validators,
    total stake and the fewest validators whose stake reaches
    ``control_pct`` percent of it."""
    runs = latest_run_per_date(snapshots)
    prof = share_profile(runs, ["snapshot_date"], "vote_pubkey", "activated_stake_lamports", (), control_pct)
    return prof.select(
        "snapshot_date",
        F.col("entities").cast("bigint").alias("validators"),
        sol("total").alias("total_stake_sol"),
        "nakamoto_coefficient",
    )


def client_adoption_share(snapshots: DataFrame, mev: DataFrame, blocks: DataFrame) -> DataFrame:
    """Share of current validators running the MEV client in the latest epoch,
    and the share of all blocks their node keys led.

    Adopters are a semi-join of the current set with the latest epoch's
    flagged vote accounts; blocks are matched by node key with a left join on
    per-leader counts, so block rows are aggregated before any join.
    """
    current = latest_run(snapshots).where(F.col("status") == CURRENT).select("vote_pubkey", "node_pubkey")
    latest_epoch = mev.agg(F.max("epoch")).scalar()
    flagged = mev.where((F.col("epoch") == latest_epoch) & F.col("running_jito")).select(
        F.col("vote_account").alias("vote_pubkey")
    ).distinct()
    adopters = current.join(flagged, "vote_pubkey", "left_semi")
    per_leader = blocks.groupBy("leader").agg(F.count(F.lit(1)).alias("_blocks"))
    total_blocks = blocks.agg(F.count(F.lit(1))).scalar()
    adopter_blocks = (
        adopters.select("node_pubkey").distinct()
        .join(per_leader, F.col("node_pubkey") == F.col("leader"))
        .agg(F.sum("_blocks"))
        .scalar()
    )
    n_adopters = adopters.agg(F.count(F.lit(1))).scalar()
    return current.agg(F.count(F.lit(1)).alias("validators")).select(
        n_adopters.cast("bigint").alias("adopters"),
        F.col("validators").cast("bigint").alias("validators"),
        pct(n_adopters, F.col("validators"), 1).alias("pct_adopters"),
        pct(F.coalesce(adopter_blocks, F.lit(0)), total_blocks, 1).alias("pct_blocks"),
    )


def validator_count_peak(rewards: DataFrame) -> DataFrame:
    """Peak of the daily rewarded-validator count, its first day, the latest
    value and the drop from peak."""
    out = peak_to_latest(active_validator_history(rewards), "day", "validators", F.unix_date(F.col("day")))
    return out.select(
        F.col("peak_at").alias("peak_day"),
        F.col("peak").cast("bigint").alias("peak"),
        F.col("latest_at").alias("latest_day"),
        F.col("latest").cast("bigint").alias("latest"),
        "decline_pct",
    )


# --- jobs over a data folder ------------------------------------------------------------


def reward_concentration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the ``reward_concentration`` mart and returns it."""
    out = reward_concentration(read_table(spark, data_dir, "block_rewards"))
    return overwrite(out, f"{warehouse_for(spark, data_dir)}/reward_concentration")


def top_n_reward_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_n_reward_share(read_table(spark, data_dir, "block_rewards"))


def nakamoto_coefficient_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return nakamoto_coefficient(read_table(spark, data_dir, "block_rewards"))


def nakamoto_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return nakamoto_trend(read_table(spark, data_dir, "block_rewards"))


def _stored_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily concentration, materialized once: the trailing window's
    anchor date and its averages both read the stored copy."""
    return store_once(reward_concentration(read_table(spark, data_dir, "block_rewards")))


def trailing_concentration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return trailing_concentration(_stored_concentration(spark, data_dir))


def reward_flow_bands_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reward_flow_bands(trailing_concentration(_stored_concentration(spark, data_dir)))


def block_share_buckets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return block_share_buckets(read_table(spark, data_dir, "blocks"))


def mev_share_buckets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return mev_share_buckets(read_table(spark, data_dir, "jito_mev"))


def block_vs_mev_cumulative_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return block_vs_mev_cumulative(read_table(spark, data_dir, "blocks"), read_table(spark, data_dir, "jito_mev"))


def daily_block_concentration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_block_concentration(read_table(spark, data_dir, "blocks"))


def stake_nakamoto_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stake_nakamoto(read_table(spark, data_dir, "validator_snapshots"))


def client_adoption_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return client_adoption_share(
        read_table(spark, data_dir, "validator_snapshots"),
        read_table(spark, data_dir, "jito_mev"),
        read_table(spark, data_dir, "blocks"),
    )


def validator_count_peak_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return validator_count_peak(read_table(spark, data_dir, "block_rewards"))


# Reference SQL (DuckDB) over tables registered under their own names.
_DAILY_RANKED_CTE = """
v AS (
  SELECT pubkey, CAST(timezone('UTC', block_timestamp) AS DATE) AS reward_date, lamports
  FROM block_rewards
  WHERE reward_type = 'Voting' AND pubkey IS NOT NULL AND block_timestamp IS NOT NULL
),
daily AS (SELECT pubkey, reward_date, CAST(SUM(lamports) AS HUGEINT) AS l FROM v GROUP BY 1, 2),
r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY reward_date ORDER BY l DESC, pubkey) AS rn,
         SUM(l) OVER (PARTITION BY reward_date ORDER BY l DESC, pubkey ROWS UNBOUNDED PRECEDING) AS run,
         SUM(l) OVER (PARTITION BY reward_date) AS tot
  FROM daily
),
conc AS (
  SELECT reward_date, COUNT(*) AS total_validators, ROUND(SUM(l) / 1e9 * 100) / 100 AS total_rewards_sol,
         ROUND(100.0 * SUM(CASE WHEN rn <= 10 THEN l END) / NULLIF(SUM(l), 0) * 10) / 10 AS pct_rewards_top_10,
         ROUND(100.0 * SUM(CASE WHEN rn <= 50 THEN l END) / NULLIF(SUM(l), 0) * 10) / 10 AS pct_rewards_top_50,
         ROUND(100.0 * SUM(CASE WHEN rn <= 100 THEN l END) / NULLIF(SUM(l), 0) * 10) / 10 AS pct_rewards_top_100,
         MIN(CASE WHEN tot <> 0 AND run * 100 >= tot * 33 THEN rn END) AS nakamoto_coefficient
  FROM r GROUP BY reward_date
)"""

_LABEL = """CASE WHEN nakamoto_coefficient >= 30 THEN 'healthy' WHEN nakamoto_coefficient >= 20 THEN 'moderate'
            WHEN nakamoto_coefficient >= 10 THEN 'concerning' ELSE 'critical' END"""

REWARD_CONCENTRATION_SQL = f"""
WITH {_DAILY_RANKED_CTE}
SELECT *, {_LABEL} AS decentralization_status FROM conc
"""

TOP_N_REWARD_SHARE_SQL = f"""
WITH {_DAILY_RANKED_CTE}
SELECT reward_date, total_validators, total_rewards_sol, pct_rewards_top_10, pct_rewards_top_50, pct_rewards_top_100
FROM conc
"""

NAKAMOTO_COEFFICIENT_SQL = f"""
WITH {_DAILY_RANKED_CTE}
SELECT reward_date, nakamoto_coefficient, {_LABEL} AS decentralization_status FROM conc
"""

NAKAMOTO_TREND_SQL = f"""
WITH {_DAILY_RANKED_CTE}
SELECT reward_date, nakamoto_coefficient, total_validators FROM conc WHERE total_validators < 10000
"""

TRAILING_CONCENTRATION_SQL = f"""
WITH {_DAILY_RANKED_CTE}
SELECT ROUND(AVG(pct_rewards_top_10) * 10) / 10 AS top_10, ROUND(AVG(pct_rewards_top_50) * 10) / 10 AS top_50,
       ROUND(AVG(pct_rewards_top_100) * 10) / 10 AS top_100
FROM conc
WHERE reward_date >= (SELECT MAX(reward_date) FROM conc) - INTERVAL 30 DAY AND total_validators < 10000
"""

REWARD_FLOW_BANDS_SQL = f"""
WITH {_DAILY_RANKED_CTE},
t AS (
  SELECT ROUND(AVG(pct_rewards_top_10) * 10) / 10 AS t10, ROUND(AVG(pct_rewards_top_50) * 10) / 10 AS t50,
         ROUND(AVG(pct_rewards_top_100) * 10) / 10 AS t100
  FROM conc
  WHERE reward_date >= (SELECT MAX(reward_date) FROM conc) - INTERVAL 30 DAY AND total_validators < 10000
)
SELECT 'Top 10' AS band, ROUND(t10 * 10) / 10 AS pct FROM t
UNION ALL SELECT 'Top 11-50', ROUND((t50 - t10) * 10) / 10 FROM t
UNION ALL SELECT 'Top 51-100', ROUND((t100 - t50) * 10) / 10 FROM t
UNION ALL SELECT 'Rest', ROUND((100 - t100) * 10) / 10 FROM t
"""

_BUCKET = """CASE WHEN rn <= 10 THEN 'Top 10' WHEN rn <= 20 THEN 'Top 11-20' WHEN rn <= 50 THEN 'Top 21-50'
             WHEN rn <= 100 THEN 'Top 51-100' ELSE 'Remaining' END"""

BLOCK_SHARE_BUCKETS_SQL = f"""
WITH c AS (
  SELECT leader, COUNT(*) AS n FROM blocks WHERE block_timestamp >= TIMESTAMPTZ '2026-03-01 00:00:00+00' GROUP BY leader
),
r AS (SELECT n, ROW_NUMBER() OVER (ORDER BY n DESC, leader NULLS FIRST) AS rn FROM c)
SELECT {_BUCKET} AS group_name, SUM(n) AS total_blocks,
       ROUND(100.0 * SUM(n) / (SELECT SUM(n) FROM c) * 10) / 10 AS pct_of_blocks
FROM r GROUP BY 1
"""

MEV_SHARE_BUCKETS_SQL = f"""
WITH c AS (
  SELECT vote_account, SUM(CAST(mev_rewards_sol AS DECIMAL(38, 6))) AS m
  FROM jito_mev WHERE epoch < (SELECT MAX(epoch) FROM jito_mev) GROUP BY vote_account
),
r AS (SELECT m, ROW_NUMBER() OVER (ORDER BY m DESC, vote_account) AS rn FROM c)
SELECT {_BUCKET} AS group_name, ROUND(CAST(SUM(m) AS DOUBLE) * 100) / 100 AS total_mev_sol,
       ROUND(100.0 * CAST(SUM(m) AS DOUBLE) / NULLIF(CAST((SELECT SUM(m) FROM c) AS DOUBLE), 0) * 10) / 10 AS pct_of_mev
FROM r GROUP BY 1
"""

DAILY_BLOCK_CONCENTRATION_SQL = """
WITH c AS (
  SELECT CAST(timezone('UTC', block_timestamp) AS DATE) AS block_date, leader, COUNT(*) AS n
  FROM blocks WHERE leader IS NOT NULL AND block_timestamp IS NOT NULL GROUP BY 1, 2
),
r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY block_date ORDER BY n DESC, leader) AS rn,
         SUM(n) OVER (PARTITION BY block_date ORDER BY n DESC, leader ROWS UNBOUNDED PRECEDING) AS run,
         SUM(n) OVER (PARTITION BY block_date) AS tot
  FROM c
)
SELECT block_date, COUNT(*) AS total_leaders, SUM(n) AS total_blocks,
       ROUND(100.0 * SUM(CASE WHEN rn <= 10 THEN n END) / SUM(n) * 10) / 10 AS pct_blocks_top_10,
       ROUND(100.0 * SUM(CASE WHEN rn <= 50 THEN n END) / SUM(n) * 10) / 10 AS pct_blocks_top_50,
       ROUND(100.0 * SUM(CASE WHEN rn <= 100 THEN n END) / SUM(n) * 10) / 10 AS pct_blocks_top_100,
       MIN(CASE WHEN run * 100 >= tot * 33 THEN rn END) AS nakamoto_coefficient
FROM r GROUP BY block_date
"""

STAKE_NAKAMOTO_SQL = """
WITH s AS (
  SELECT s.* FROM validator_snapshots s
  JOIN (SELECT snapshot_date, MAX(CAST(snapshot_timestamp AS TIMESTAMP)) AS t FROM validator_snapshots GROUP BY 1) m
    ON s.snapshot_date = m.snapshot_date AND CAST(s.snapshot_timestamp AS TIMESTAMP) = m.t
),
r AS (
  SELECT snapshot_date, activated_stake_lamports AS l,
         ROW_NUMBER() OVER (PARTITION BY snapshot_date ORDER BY activated_stake_lamports DESC, vote_pubkey) AS rn,
         SUM(activated_stake_lamports) OVER (PARTITION BY snapshot_date ORDER BY activated_stake_lamports DESC, vote_pubkey
                                             ROWS UNBOUNDED PRECEDING) AS run,
         SUM(activated_stake_lamports) OVER (PARTITION BY snapshot_date) AS tot
  FROM s
)
SELECT snapshot_date, COUNT(*) AS validators, SUM(l) / 1e9 AS total_stake_sol,
       MIN(CASE WHEN tot <> 0 AND run * 100 >= tot * 33 THEN rn END) AS nakamoto_coefficient
FROM r GROUP BY snapshot_date
"""

VALIDATOR_COUNT_PEAK_SQL = """
WITH h AS (
  SELECT CAST(timezone('UTC', block_timestamp) AS DATE) AS day, COUNT(DISTINCT pubkey) AS validators
  FROM block_rewards
  WHERE reward_type = 'Voting' AND pubkey IS NOT NULL AND block_timestamp IS NOT NULL GROUP BY 1
),
p AS (SELECT MAX(validators) AS peak FROM h)
SELECT (SELECT MIN(day) FROM h WHERE validators = (SELECT peak FROM p)) AS peak_day,
       (SELECT peak FROM p) AS peak,
       (SELECT MAX(day) FROM h) AS latest_day,
       (SELECT validators FROM h WHERE day = (SELECT MAX(day) FROM h)) AS latest,
       CASE WHEN (SELECT peak FROM p) > 0 THEN 100.0 * ((SELECT peak FROM p) -
            (SELECT validators FROM h WHERE day = (SELECT MAX(day) FROM h))) / (SELECT peak FROM p) END AS decline_pct
WHERE EXISTS (SELECT 1 FROM h)
"""

CLIENT_ADOPTION_SHARE_SQL = """
WITH d AS (SELECT MAX(snapshot_date) AS d FROM validator_snapshots),
t AS (SELECT MAX(CAST(snapshot_timestamp AS TIMESTAMP)) AS t FROM validator_snapshots WHERE snapshot_date = (SELECT d FROM d)),
cur AS (
  SELECT vote_pubkey, node_pubkey FROM validator_snapshots
  WHERE snapshot_date = (SELECT d FROM d) AND CAST(snapshot_timestamp AS TIMESTAMP) = (SELECT t FROM t) AND status = 'current'
),
ad AS (
  SELECT * FROM cur WHERE vote_pubkey IN (
    SELECT vote_account FROM jito_mev WHERE epoch = (SELECT MAX(epoch) FROM jito_mev) AND running_jito)
)
SELECT (SELECT COUNT(*) FROM ad) AS adopters, (SELECT COUNT(*) FROM cur) AS validators,
       ROUND(100.0 * (SELECT COUNT(*) FROM ad) / NULLIF((SELECT COUNT(*) FROM cur), 0) * 10) / 10 AS pct_adopters,
       ROUND(100.0 * (SELECT COUNT(*) FROM blocks WHERE leader IN (SELECT node_pubkey FROM ad))
             / NULLIF((SELECT COUNT(*) FROM blocks), 0) * 10) / 10 AS pct_blocks
"""

BLOCK_VS_MEV_CUMULATIVE_SQL = f"""
WITH b AS ({BLOCK_SHARE_BUCKETS_SQL}),
mt AS (SELECT SUM(CAST(mev_rewards_sol AS DECIMAL(38, 6))) AS t FROM jito_mev WHERE epoch < (SELECT MAX(epoch) FROM jito_mev)),
mb AS (
  SELECT {_BUCKET} AS group_name, SUM(m) AS m FROM (
    SELECT SUM(CAST(mev_rewards_sol AS DECIMAL(38, 6))) AS m,
           ROW_NUMBER() OVER (ORDER BY SUM(CAST(mev_rewards_sol AS DECIMAL(38, 6))) DESC, vote_account) AS rn
    FROM jito_mev WHERE epoch < (SELECT MAX(epoch) FROM jito_mev) GROUP BY vote_account
  ) GROUP BY 1
),
names AS (
  SELECT * FROM (VALUES ('Top 10', 0), ('Top 11-20', 1), ('Top 21-50', 2), ('Top 51-100', 3), ('Remaining', 4)) v(group_name, o)
),
j AS (
  SELECT names.group_name, names.o, COALESCE(b.total_blocks, 0) AS bl, COALESCE(CAST(mb.m AS DOUBLE), 0) AS mv
  FROM names LEFT JOIN b ON names.group_name = b.group_name LEFT JOIN mb ON names.group_name = mb.group_name
)
SELECT group_name,
       ROUND(100.0 * SUM(bl) OVER (ORDER BY o) / NULLIF((SELECT SUM(total_blocks) FROM b), 0) * 10) / 10 AS cum_pct_blocks,
       ROUND(100.0 * SUM(mv) OVER (ORDER BY o) / NULLIF(CAST((SELECT t FROM mt) AS DOUBLE), 0) * 10) / 10 AS cum_pct_mev
FROM j
"""
