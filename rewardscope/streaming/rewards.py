"""Incremental vote-reward jobs: staging as files arrive, and per-validator
daily aggregates kept current including late rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType, TimestampType

from rewardscope.functions.columns import sol, utc_date
from rewardscope.plans.staging import is_voting, staged_rewards, voting_rows
from rewardscope.sources.sinks import read_back, warehouse_for
from rewardscope.streaming.changelog import COMPACT_EVERY, ChangelogSink, current_view
from rewardscope.streaming.sources import run_available, table_stream

STAGED_REWARDS = StructType(
    [
        StructField("block_slot", LongType()),
        StructField("block_hash", StringType()),
        StructField("block_timestamp", TimestampType()),
        StructField("pubkey", StringType()),
        StructField("reward_type", StringType()),
        StructField("lamports", LongType()),
        StructField("reward_sol", DoubleType()),
        StructField("post_balance_sol", DoubleType()),
        StructField("commission", LongType()),
        StructField("reward_date", DateType()),
    ]
)

DAILY_STATE = StructType(
    [
        StructField("pubkey", StringType()),
        StructField("reward_date", DateType()),
        StructField("reward_events", LongType()),
        StructField("lamports", LongType()),
    ]
)


def ingest_staged_rewards(stream: DataFrame, sink: str, checkpoint: str, every: str | None = None) -> StreamingQuery | None:
    """Append staged vote-reward rows to the Parquet table at ``sink`` as
    reward files arrive.

    The file sink commits each micro-batch in its metadata log together with
    the source offsets in ``checkpoint``, so every input row lands exactly
    once across stops and restarts, late rows included (no watermark drops
    anything).
    """
    writer = staged_rewards(stream).writeStream.format("parquet").outputMode("append")
    return run_available(writer, checkpoint, sink, every)


def daily_reward_state(stream: DataFrame, late_limit: str | None = None) -> DataFrame:
    """Streaming count and exact lamport sum per (pubkey, UTC day).

    Without ``late_limit`` every row counts however late it arrives, and the
    state keeps every (pubkey, day).  With a limit such as ``"7 days"``, the
    aggregation runs over one-day event-time windows under a watermark: rows
    later than the limit are dropped and the state of closed days is freed.
    """
    if late_limit is None:
        return voting_rows(stream).groupBy("pubkey", "reward_date").agg(
            F.count(F.lit(1)).alias("reward_events"), F.sum("lamports").alias("lamports")
        )
    dated = stream.where(is_voting() & F.col("block_timestamp").isNotNull())
    dated = dated.withWatermark("block_timestamp", late_limit)
    return (
        dated.groupBy("pubkey", F.window("block_timestamp", "1 day").alias("_day"))
        .agg(F.count(F.lit(1)).alias("reward_events"), F.sum("lamports").alias("lamports"))
        .select("pubkey", utc_date("_day.start").alias("reward_date"), "reward_events", "lamports")
    )


def keep_daily_rewards_current(
    stream: DataFrame,
    changelog: str,
    checkpoint: str,
    every: str | None = None,
    late_limit: str | None = None,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery | None:
    """Maintain per-validator daily counts and sums as rows stream in.

    The aggregation runs in update mode: each micro-batch emits the new
    totals of the (pubkey, day) keys it touched, including days that a late
    row reopened, and the changelog sink stores them under the batch id.
    """
    state = daily_reward_state(stream, late_limit)
    sink = ChangelogSink(changelog, DAILY_STATE, ["pubkey", "reward_date"], compact_every)
    writer = state.writeStream.outputMode("update").foreachBatch(sink)
    return run_available(writer, checkpoint, every=every)


def daily_rewards_view(spark: SparkSession, changelog: str) -> DataFrame:
    """The current per-validator daily rewards from the changelog."""
    state = current_view(spark, changelog, DAILY_STATE, ["pubkey", "reward_date"])
    return state.select(
        "pubkey",
        "reward_date",
        "reward_events",
        sol("lamports").alias("total_reward_sol"),
        (sol("lamports") / F.col("reward_events")).alias("avg_reward_sol"),
    )


def _stream_dir(spark: SparkSession, data_dir: str, name: str) -> str:
    return f"{warehouse_for(spark, data_dir)}/streams/{name}"


def rewards_stream_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the reward files of a data folder incrementally; returns the
    staged table as committed so far."""
    base = _stream_dir(spark, data_dir, "rewards_stream_ingest")
    ingest_staged_rewards(table_stream(spark, data_dir, "block_rewards"), f"{base}/table", f"{base}/checkpoint")
    return read_back(spark, f"{base}/table", STAGED_REWARDS)


def stream_validator_daily_rewards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the daily reward aggregates of a data folder current; returns the
    current view."""
    base = _stream_dir(spark, data_dir, "stream_validator_daily_rewards")
    keep_daily_rewards_current(table_stream(spark, data_dir, "block_rewards"), f"{base}/changelog", f"{base}/checkpoint")
    return daily_rewards_view(spark, f"{base}/changelog")
