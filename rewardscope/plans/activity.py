"""How validators come and go, vote, lead and share what they earn."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rewardscope.functions.columns import utc_date
from rewardscope.functions.params import LAMPORTS_PER_SOL
from rewardscope.operators.snapshots import run_time, together
from rewardscope.plans.staging import is_voting
from rewardscope.sources.tables import read_table

#: MEV counts over the completed epochs before the latest, each this many days long.
MEV_EPOCHS = 4
DAYS_PER_EPOCH = 2.5


def validator_churn(*snapshots: DataFrame) -> DataFrame:
    """Validators that joined, left or turned delinquent since the snapshot
    date before.

    A validator's status on a date is that of its latest run.  Only the list of
    dates, one row each, is ordered as a whole; validators meet their own row
    of the date before by key.
    """
    every = together(snapshots, "status")
    status = every.groupBy("snapshot_date", "vote_pubkey").agg(F.max_by("status", "at").alias("status"))
    in_order = Window.orderBy("snapshot_date")
    dates = every.select("snapshot_date").distinct().withColumn("next_date", F.lead("snapshot_date").over(in_order))
    first = every.agg(F.min("snapshot_date")).scalar()

    now = status.where(F.col("snapshot_date") > first).withColumnRenamed("status", "now")
    before = (
        status.join(F.broadcast(dates.where(F.col("next_date").isNotNull())), "snapshot_date")
        .select(F.col("next_date").alias("snapshot_date"), "vote_pubkey", F.col("status").alias("before"))
    )
    change = (
        F.when(F.col("before").isNull(), "joined")
        .when(F.col("now").isNull(), "left")
        .when((F.col("before") == "current") & (F.col("now") == "delinquent"), "turned_delinquent")
    )
    changes = now.join(before, ["snapshot_date", "vote_pubkey"], "full").select("snapshot_date", "vote_pubkey", change.alias("change"))
    return changes.where(F.col("change").isNotNull())


def vote_credit_performance(snapshots: DataFrame) -> DataFrame:
    """Vote credits earned per validator and epoch, and their share of the
    epoch's best.  Later runs complete an epoch, so the latest entry counts."""
    listed = F.from_json("epoch_credits", "array<array<bigint>>")
    entries = snapshots.select("vote_pubkey", run_time().alias("at"), F.explode(listed).alias("e")).where(F.size("e") == 3)
    latest = entries.groupBy("vote_pubkey", F.col("e")[0].alias("epoch")).agg(F.max_by(F.col("e")[1] - F.col("e")[2], "at").alias("credits_earned"))
    earned = latest.where(F.col("epoch").isNotNull() & F.col("credits_earned").isNotNull())
    best = earned.groupBy("epoch").agg(F.max("credits_earned").alias("best"))
    share = F.when(F.col("best") > 0, 100 * F.col("credits_earned") / F.col("best"))
    return earned.join(F.broadcast(best), "epoch").select("vote_pubkey", "epoch", "credits_earned", share.alias("pct_of_best"))


def skipped_slot_rate(schedule: DataFrame, blocks: DataFrame) -> DataFrame:
    """Slots assigned to each leader per UTC day, and those without a block.
    Repeated rows of either table change nothing."""
    assigned = schedule.select("slot", "leader", utc_date("slot_timestamp").alias("day")).distinct()
    produced = blocks.select("slot", F.lit(True).alias("produced")).distinct()
    counted = assigned.join(produced, "slot", "left").groupBy("leader", "day").agg(
        F.count(F.lit(1)).alias("assigned_slots"), F.count_if(F.col("produced").isNull()).alias("skipped_slots")
    )
    return counted.withColumn("skipped_pct", 100 * F.col("skipped_slots") / F.col("assigned_slots"))


def commission_revenue_split(rewards: DataFrame, mev: DataFrame) -> DataFrame:
    """Daily voting rewards and MEV that each validator keeps through its
    commission, and what it passes on to stakers.

    Events are first summed per validator and day, as exact integers.
    """
    wide = "decimal(38,0)"
    kept = F.col("lamports").cast(wide) * F.coalesce("commission", F.lit(0)).cast("decimal(10,0)")
    daily = (
        rewards.where(is_voting() & F.col("block_timestamp").isNotNull())
        .groupBy("pubkey", utc_date("block_timestamp").alias("day"))
        .agg(F.sum(kept.cast(wide)).alias("kept"), F.sum(F.col("lamports").cast(wide)).alias("lamports"))
    )
    voting = daily.groupBy(F.col("pubkey").alias("vote_pubkey")).agg(F.sum("kept").alias("k"), F.sum("lamports").alias("l"), F.count(F.lit(1)).alias("days"))
    k, all_ = F.col("k").cast("double") / 100, F.col("l").cast("double")
    days = LAMPORTS_PER_SOL * F.col("days")
    voting = voting.select("vote_pubkey", (k / days).alias("voting_kept"), ((all_ - k) / days).alias("voting_passed"))

    latest = mev.agg(F.max("epoch")).scalar()
    counted = mev.where((F.col("epoch") >= latest - MEV_EPOCHS) & (F.col("epoch") < latest))
    share = F.col("mev_rewards_lamports").cast(wide) * F.coalesce("mev_commission_bps", F.lit(0)).cast("decimal(10,0)")
    tips = counted.groupBy(F.col("vote_account").alias("vote_pubkey")).agg(F.sum(share.cast(wide)).alias("k"), F.sum(F.col("mev_rewards_lamports").cast(wide)).alias("l"))
    days = LAMPORTS_PER_SOL * MEV_EPOCHS * DAYS_PER_EPOCH
    k = F.col("k").cast("double") / 10_000
    tips = tips.select("vote_pubkey", (k / days).alias("mev_kept"), ((all_ - k) / days).alias("mev_passed"))

    parts = ("voting_kept", "voting_passed", "mev_kept", "mev_passed")
    both = voting.join(tips, "vote_pubkey", "full").select("vote_pubkey", *(F.coalesce(p, F.lit(0.0)).alias(p) for p in parts))
    total = F.col("voting_kept") + F.col("voting_passed") + F.col("mev_kept") + F.col("mev_passed")
    return both.withColumn("pct_kept", F.when(total != 0, 100 * (F.col("voting_kept") + F.col("mev_kept")) / total))


def validator_churn_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return validator_churn(*(read_table(spark, data_dir, t) for t in ("validator_snapshot_archive", "validator_snapshots")))


def vote_credit_performance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return vote_credit_performance(read_table(spark, data_dir, "validator_snapshots"))


def skipped_slot_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return skipped_slot_rate(read_table(spark, data_dir, "leader_schedule"), read_table(spark, data_dir, "blocks"))


def commission_revenue_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return commission_revenue_split(read_table(spark, data_dir, "block_rewards"), read_table(spark, data_dir, "jito_mev"))


# Reference SQL (DuckDB) over tables registered under their own names.
VALIDATOR_CHURN_SQL = """
WITH every AS (
  SELECT snapshot_date, vote_pubkey, snapshot_timestamp::TIMESTAMP AS run_at, status FROM validator_snapshots
  UNION ALL
  SELECT snapshot_date, vote_pubkey, snapshot_timestamp::TIMESTAMP, status FROM validator_snapshot_archive
),
s AS (SELECT snapshot_date, vote_pubkey, arg_max(status, run_at) AS status FROM every GROUP BY ALL),
d AS (SELECT snapshot_date, lead(snapshot_date) OVER (ORDER BY snapshot_date) AS next_date FROM (SELECT DISTINCT snapshot_date FROM every)),
b AS (SELECT d.next_date AS snapshot_date, vote_pubkey, status FROM s JOIN d USING (snapshot_date) WHERE next_date IS NOT NULL),
n AS (SELECT * FROM s WHERE snapshot_date > (SELECT min(snapshot_date) FROM every)),
j AS (
  SELECT snapshot_date, vote_pubkey,
         CASE WHEN b.status IS NULL THEN 'joined' WHEN n.status IS NULL THEN 'left'
              WHEN b.status = 'current' AND n.status = 'delinquent' THEN 'turned_delinquent' END AS change
  FROM n FULL JOIN b USING (snapshot_date, vote_pubkey)
)
SELECT * FROM j WHERE change IS NOT NULL
"""

VOTE_CREDIT_PERFORMANCE_SQL = """
WITH e AS (
  SELECT vote_pubkey, snapshot_timestamp::TIMESTAMP AS run_at, unnest(TRY_CAST(epoch_credits AS BIGINT[][])) AS e
  FROM validator_snapshots
),
l AS (
  SELECT vote_pubkey, e[1] AS epoch, arg_max(e[2] - e[3], run_at) AS credits_earned FROM e WHERE len(e) = 3 GROUP BY ALL
)
SELECT vote_pubkey, epoch, credits_earned,
       CASE WHEN max(credits_earned) OVER (PARTITION BY epoch) > 0
            THEN 100.0 * credits_earned / max(credits_earned) OVER (PARTITION BY epoch) END AS pct_of_best
FROM l
"""

SKIPPED_SLOT_RATE_SQL = """
WITH a AS (SELECT DISTINCT slot, leader, CAST(timezone('UTC', slot_timestamp) AS DATE) AS day FROM leader_schedule)
SELECT leader, day, count(*) AS assigned_slots, count(*) FILTER (WHERE slot NOT IN (SELECT slot FROM blocks)) AS skipped_slots,
       100.0 * count(*) FILTER (WHERE slot NOT IN (SELECT slot FROM blocks)) / count(*) AS skipped_pct
FROM a GROUP BY leader, day
"""

COMMISSION_REVENUE_SPLIT_SQL = """
WITH v AS (
  SELECT pubkey AS vote_pubkey, sum(lamports * coalesce(commission, 0)) / 100.0 AS k, sum(lamports) AS l,
         count(DISTINCT CAST(timezone('UTC', block_timestamp) AS DATE)) AS days
  FROM block_rewards WHERE reward_type = 'Voting' AND pubkey IS NOT NULL AND block_timestamp IS NOT NULL GROUP BY pubkey
),
m AS (
  SELECT vote_account AS vote_pubkey, sum(mev_rewards_lamports * mev_commission_bps) / 10000.0 AS k, sum(mev_rewards_lamports) AS l
  FROM jito_mev, (SELECT max(epoch) AS latest FROM jito_mev) WHERE epoch BETWEEN latest - 4 AND latest - 1 GROUP BY vote_account
),
b AS (
  SELECT vote_pubkey, coalesce(v.k / 1e9 / days, 0) AS voting_kept, coalesce((v.l - v.k) / 1e9 / days, 0) AS voting_passed,
         coalesce(m.k / 1e9 / 10, 0) AS mev_kept, coalesce((m.l - m.k) / 1e9 / 10, 0) AS mev_passed
  FROM v FULL JOIN m USING (vote_pubkey)
)
SELECT *, 100 * (voting_kept + mev_kept) / nullif(voting_kept + voting_passed + mev_kept + mev_passed, 0) AS pct_kept FROM b
"""
