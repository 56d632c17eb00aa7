"""Which validators are likely to be gone at the next snapshot."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.pipeline import Pipeline
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rewardscope.functions.columns import exact_sum, sol
from rewardscope.functions.params import CURRENT, VOTE_COST_SOL
from rewardscope.operators.series import numbered_days
from rewardscope.operators.snapshots import together
from rewardscope.plans.history import INCOME_DAYS, merged_daily_lamports
from rewardscope.sources.sinks import store_once
from rewardscope.sources.tables import read_table

SIGNS = ("stake", "stake_change", "commission", "delinquent", "dates_seen", "dates_missed", "income", "underwater", "reward_days", "silent_days")


def signs_of_leaving(snapshots: DataFrame, daily: DataFrame, vote_cost: float = VOTE_COST_SOL) -> DataFrame:
    """One row per snapshot date and validator: ``SIGNS`` as they were known at the
    end of that date, and ``left``, whether the validator was absent on the
    following snapshot date (NULL on the last one).

    ``daily`` holds ``pubkey``, ``reward_date`` and ``lamports``.  A validator has
    one row per date, so its history is a small window.
    """
    every = together([snapshots], "activated_stake_lamports", "commission", "status")
    state = F.max_by(F.struct("activated_stake_lamports", "commission", "status"), "at").alias("s")
    dates = numbered_days(every, "snapshot_date")
    rows = every.groupBy("vote_pubkey", "snapshot_date").agg(state).join(F.broadcast(dates), "snapshot_date")

    end = F.to_date("snapshot_date")
    windows = dates.select("snapshot_date", F.explode(F.sequence(F.date_sub(end, INCOME_DAYS - 1), end)).alias("reward_date"))
    earned = daily.join(F.broadcast(windows), "reward_date").groupBy(F.col("pubkey").alias("vote_pubkey"), "snapshot_date").agg(
        F.count(F.lit(1)).alias("reward_days"),
        (sol(exact_sum("lamports")) / F.count(F.lit(1))).alias("income"),
        F.avg((sol("lamports") < vote_cost).cast("double")).alias("underwater"),
        F.max("reward_date").alias("last_reward"),
    )
    so_far = Window.partitionBy("vote_pubkey").orderBy("day_no")
    stake = F.log1p(sol(F.greatest(F.col("s.activated_stake_lamports"), F.lit(0))))
    seen = F.row_number().over(so_far)
    known = rows.join(earned, ["vote_pubkey", "snapshot_date"], "left").select(
        "vote_pubkey",
        "snapshot_date",
        stake.alias("stake"),
        (stake - F.coalesce(F.lag(stake).over(so_far), stake)).alias("stake_change"),
        F.coalesce("s.commission", F.lit(0)).alias("commission"),
        (F.coalesce("s.status", F.lit("")) != CURRENT).alias("delinquent"),
        F.log1p(seen).alias("dates_seen"),
        (F.col("day_no") - F.first("day_no").over(so_far) + 1 - seen).alias("dates_missed"),
        F.log1p(F.greatest("income", F.lit(0.0))).alias("income"),
        F.coalesce("underwater", F.lit(1.0)).alias("underwater"),
        "reward_days",
        F.coalesce(F.datediff(end, "last_reward"), F.lit(INCOME_DAYS)).alias("silent_days"),
        F.when(F.col("next_day").isNotNull(), ~F.coalesce(F.lead("day_no").over(so_far) == F.col("day_no") + 1, F.lit(False))).alias("left"),
    )
    return known.select("vote_pubkey", "snapshot_date", *(F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in SIGNS), "left")


def validator_exit_risk(snapshots: DataFrame, daily: DataFrame) -> DataFrame:
    """``exit_probability`` of every validator on the last snapshot date: that it's
    absent on the next one.

    A logistic regression learns from all earlier dates which validators were
    absent on the following one.  If these dates don't show both outcomes, every
    validator gets their share of absences, 0 without any earlier date.
    """
    rows = store_once(signs_of_leaving(snapshots, daily))
    past, now = rows.where(F.col("left").isNotNull()), rows.where(F.col("left").isNull())
    outcomes = past.agg(F.count(F.lit(1)).alias("n"), F.count_if("left").alias("left")).first()
    if outcomes["left"] in (0, outcomes["n"]):
        return now.select("vote_pubkey", "snapshot_date", F.lit(outcomes["left"] / max(outcomes["n"], 1)).alias("exit_probability"))
    stages = [
        VectorAssembler(inputCols=list(SIGNS), outputCol="signs"),
        StandardScaler(inputCol="signs", outputCol="features", withMean=True),
        LogisticRegression(labelCol="gone", regParam=0.001),
    ]
    model = Pipeline(stages=stages).fit(past.withColumn("gone", F.col("left").cast("double")))
    return model.transform(now).select("vote_pubkey", "snapshot_date", vector_to_array("probability")[1].alias("exit_probability"))


def validator_exit_risk_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exit risk at the end of the snapshot archive, from the archive alone."""
    rewards = read_table(spark, data_dir, "block_rewards_archive")
    return validator_exit_risk(read_table(spark, data_dir, "validator_snapshot_archive"), merged_daily_lamports(rewards, rewards.limit(0)))
