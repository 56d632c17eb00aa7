"""How long validators stay, what changes while they do, and who struggles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rewardscope.functions.params import LAMPORTS_PER_SOL, VOTE_COST_SOL
from rewardscope.operators.series import number_runs, numbered_days
from rewardscope.operators.snapshots import together
from rewardscope.plans.rollups import daily_voting_lamports
from rewardscope.sources.tables import read_table

SNAPSHOT_TABLES = ("validator_snapshot_archive", "validator_snapshots")


def validator_history_periods(*snapshots: DataFrame) -> DataFrame:
    """Periods during which a validator kept its node key and commission.

    Each validator present on a snapshot date lies in exactly one period, from
    ``valid_from`` up to but without ``valid_to`` (NULL: still valid), so that a
    join on a date finds the value of that date.  Of several runs on a date the
    latest counts.  A snapshot date that lacks the validator ends its period.
    """
    every = together(snapshots, "node_pubkey", "commission")
    kept = F.struct("node_pubkey", "commission")
    states = every.groupBy("vote_pubkey", "snapshot_date").agg(F.max_by(kept, "at").alias("state"))
    dated = states.join(F.broadcast(numbered_days(every, "snapshot_date")), "snapshot_date")

    by_date = Window.partitionBy("vote_pubkey").orderBy("day_no")
    before = [F.lag(c).over(by_date) for c in ("day_no", "state")]
    starts = before[0].isNull() | (before[0] != F.col("day_no") - 1) | ~before[1].eqNullSafe(F.col("state"))
    periods = number_runs(dated, ["vote_pubkey"], "day_no", starts).groupBy("vote_pubkey", "run").agg(
        F.min("snapshot_date").alias("valid_from"),
        F.max_by("next_day", "day_no").alias("valid_to"),
        F.any_value("state").alias("state"),
    )
    follows = F.lead("valid_from").over(Window.partitionBy("vote_pubkey").orderBy("valid_from"))
    reason = F.when(F.col("valid_to").isNotNull(), F.when(follows == F.col("valid_to"), "changed").otherwise("left"))
    return periods.select("vote_pubkey", "valid_from", "valid_to", "state.node_pubkey", "state.commission", reason.alias("end_reason"))


def validator_retention(*snapshots: DataFrame) -> DataFrame:
    """Of the validators that first appeared in a month, how many are in the
    network on the last snapshot date of each later month.

    Months in which a whole cohort is gone keep their row, with 0 remaining.
    """
    month = F.substring("snapshot_date", 1, 7)
    present = together(snapshots).select("vote_pubkey", "snapshot_date").distinct()
    closing = present.groupBy(month.alias("month")).agg(F.max("snapshot_date").alias("snapshot_date"))
    first = present.groupBy("vote_pubkey").agg(F.min(month).alias("cohort"))

    remaining = (
        present.join(F.broadcast(closing), "snapshot_date").join(first, "vote_pubkey")
        .groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("remaining"))
    )
    months = closing.agg(F.collect_list("month")).scalar()  # one entry per month
    cohorts = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    grid = cohorts.withColumn("month", F.explode(months)).where(F.col("month") >= F.col("cohort"))
    counted = grid.join(remaining, ["cohort", "month"], "left").fillna(0, ["remaining"])
    return counted.select("cohort", "month", "cohort_size", "remaining", (100 * F.col("remaining") / F.col("cohort_size")).alias("pct_remaining"))


def underwater_streaks(rewards: DataFrame, vote_cost: float = VOTE_COST_SOL) -> DataFrame:
    """Per validator, the longest and the current run of rewarded days on which
    its voting rewards stayed below the vote cost.

    Days without rewards neither break nor lengthen a streak.  Of equally long
    streaks the earliest is reported.
    """
    below = F.col("lamports") < F.lit(round(vote_cost * LAMPORTS_PER_SOL))
    # Each day that covers the cost starts a run, so the days below it that follow share its number.
    runs = number_runs(daily_voting_lamports(rewards).withColumn("below", below), ["pubkey"], "reward_date", ~F.col("below"))
    low = F.when(F.col("below"), F.col("reward_date"))
    streaks = runs.groupBy("pubkey", "run").agg(F.count(low).alias("days"), F.min(low).alias("start"), F.max(low).alias("end"))
    longest = F.max_by(F.struct("days", "start", "end"), F.struct("days", -F.col("run")))
    found = streaks.groupBy("pubkey").agg(longest.alias("longest"), F.max_by("days", "run").alias("current_streak"))
    return found.select(
        "pubkey",
        F.col("longest.days").alias("longest_streak"),
        F.col("longest.start").alias("streak_start"),
        F.col("longest.end").alias("streak_end"),
        "current_streak",
    )


def validator_history_periods_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return validator_history_periods(*(read_table(spark, data_dir, t) for t in SNAPSHOT_TABLES))


def validator_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return validator_retention(*(read_table(spark, data_dir, t) for t in SNAPSHOT_TABLES))


def underwater_streaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return underwater_streaks(read_table(spark, data_dir, "block_rewards"))


# Reference SQL (DuckDB) over tables registered under their own names.
VALIDATOR_HISTORY_PERIODS_SQL = """
WITH every AS (
  SELECT snapshot_date, snapshot_timestamp::TIMESTAMP AS run_at, vote_pubkey, node_pubkey, commission FROM validator_snapshots
  UNION ALL
  SELECT snapshot_date, snapshot_timestamp::TIMESTAMP, vote_pubkey, node_pubkey, commission FROM validator_snapshot_archive
),
s AS (
  SELECT vote_pubkey, snapshot_date, arg_max(node_pubkey, run_at) AS node_pubkey, arg_max(commission, run_at) AS commission
  FROM every GROUP BY ALL
),
same AS (
  -- Whether the validator had the same state on the snapshot date before.
  SELECT s.*, d.next_date, b.vote_pubkey IS NOT NULL AS continues
  FROM s
  JOIN (SELECT snapshot_date, lead(snapshot_date) OVER (ORDER BY snapshot_date) AS next_date,
               lag(snapshot_date) OVER (ORDER BY snapshot_date) AS last_date
        FROM (SELECT DISTINCT snapshot_date FROM every)) d USING (snapshot_date)
  LEFT JOIN s b ON b.vote_pubkey = s.vote_pubkey AND b.snapshot_date = d.last_date
    AND b.node_pubkey IS NOT DISTINCT FROM s.node_pubkey AND b.commission IS NOT DISTINCT FROM s.commission
),
p AS (
  SELECT f.vote_pubkey, f.snapshot_date AS valid_from, f.node_pubkey, f.commission,
         (SELECT min(l.next_date) FROM same l WHERE l.vote_pubkey = f.vote_pubkey AND l.snapshot_date >= f.snapshot_date
            AND NOT EXISTS (SELECT 1 FROM same c WHERE c.vote_pubkey = l.vote_pubkey AND c.snapshot_date = l.next_date AND c.continues)) AS valid_to
  FROM same f WHERE NOT continues
)
SELECT p.*, CASE WHEN valid_to IS NULL THEN NULL
                 WHEN EXISTS (SELECT 1 FROM s WHERE s.vote_pubkey = p.vote_pubkey AND s.snapshot_date = p.valid_to) THEN 'changed'
                 ELSE 'left' END AS end_reason
FROM p
"""

VALIDATOR_RETENTION_SQL = """
WITH every AS (
  SELECT DISTINCT snapshot_date, vote_pubkey FROM validator_snapshots
  UNION
  SELECT DISTINCT snapshot_date, vote_pubkey FROM validator_snapshot_archive
),
f AS (SELECT vote_pubkey, strftime(min(snapshot_date)::DATE, '%Y-%m') AS cohort FROM every GROUP BY vote_pubkey),
m AS (SELECT snapshot_date[1:7] AS month, max(snapshot_date) AS closing FROM every GROUP BY 1)
SELECT cohort, month, count(DISTINCT f.vote_pubkey) AS cohort_size, count(DISTINCT e.vote_pubkey) AS remaining,
       100.0 * count(DISTINCT e.vote_pubkey) / count(DISTINCT f.vote_pubkey) AS pct_remaining
FROM f JOIN m ON month >= cohort LEFT JOIN every e ON e.vote_pubkey = f.vote_pubkey AND e.snapshot_date = closing
GROUP BY cohort, month
"""

UNDERWATER_STREAKS_SQL = """
WITH d AS (
  SELECT pubkey, CAST(timezone('UTC', block_timestamp) AS DATE) AS day, sum(lamports) < 1100000000 AS below
  FROM block_rewards WHERE reward_type = 'Voting' AND pubkey IS NOT NULL AND block_timestamp IS NOT NULL GROUP BY 1, 2
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY pubkey ORDER BY day) - row_number() OVER (PARTITION BY pubkey, below ORDER BY day) AS island FROM d
),
s AS (SELECT pubkey, count(*) AS n, min(day) AS first_day, max(day) AS last_day FROM r WHERE below GROUP BY pubkey, island),
b AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY pubkey ORDER BY n DESC, first_day) = 1)
SELECT k.pubkey, coalesce(b.n, 0) AS longest_streak, b.first_day AS streak_start, b.last_day AS streak_end, coalesce(c.n, 0) AS current_streak
FROM (SELECT pubkey, max(day) AS last_rewarded FROM d GROUP BY pubkey) k
LEFT JOIN b USING (pubkey) LEFT JOIN s c ON c.pubkey = k.pubkey AND c.last_day = k.last_rewarded
"""
