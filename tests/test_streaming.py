"""Incremental jobs: files arrive in several batches and in shuffled order,
the job is stopped and started between arrivals, and the final result equals
the batch job over the whole table."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F
from rewardscope.plans.rollups import validator_daily_rewards
from rewardscope.plans.staging import staged_rewards
from rewardscope.sources.tables import read_table
from rewardscope.streaming import blocks as stream_blocks
from rewardscope.streaming import rewards as stream_rewards
from rewardscope.streaming.sources import landing_stream


def multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def land_in_parts(df, folder, parts, seed):
    """Write ``df`` into ``folder`` as ``parts`` files, one part per call of
    the returned function, in a shuffled row order."""
    shuffled = df.withColumn("_part", (F.rand(seed) * parts).cast("int"))
    state = {"next": 0}

    def land_next():
        i = state["next"]
        shuffled.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(folder)
        state["next"] += 1

    return land_next


def test_staging_stream_survives_restarts(spark, sf001):
    base = tempfile.mkdtemp(prefix="stream-")
    src = read_table(spark, sf001, "block_rewards")
    land = land_in_parts(src, os.path.join(base, "landing"), 3, 1)
    for _ in range(3):
        land()
        stream_rewards.ingest_staged_rewards(
            landing_stream(spark, os.path.join(base, "landing"), "block_rewards"), os.path.join(base, "table"), os.path.join(base, "ck")
        )
    # A start with nothing new changes nothing.
    stream_rewards.ingest_staged_rewards(
        landing_stream(spark, os.path.join(base, "landing"), "block_rewards"), os.path.join(base, "table"), os.path.join(base, "ck")
    )
    assert multiset(spark.read.parquet(os.path.join(base, "table"))) == multiset(staged_rewards(src))


def test_daily_reward_aggregates_include_late_rows(spark, sf001):
    base = tempfile.mkdtemp(prefix="stream-")
    src = read_table(spark, sf001, "block_rewards")
    land = land_in_parts(src, os.path.join(base, "landing"), 4, 2)
    for _ in range(4):
        land()
        stream_rewards.keep_daily_rewards_current(
            landing_stream(spark, os.path.join(base, "landing"), "block_rewards", max_files_per_trigger=1),
            os.path.join(base, "changes"),
            os.path.join(base, "ck"),
        )
    got = multiset(stream_rewards.daily_rewards_view(spark, os.path.join(base, "changes")))
    assert got == multiset(validator_daily_rewards(src))


def test_leader_counts_stream(spark, sf001):
    base = tempfile.mkdtemp(prefix="stream-")
    src = read_table(spark, sf001, "blocks")
    land = land_in_parts(src, os.path.join(base, "landing"), 2, 3)
    for _ in range(2):
        land()
        stream_blocks.keep_leader_counts_current(
            landing_stream(spark, os.path.join(base, "landing"), "blocks"), os.path.join(base, "changes"), os.path.join(base, "ck")
        )
    got = {(r["block_date"], r["leader"]): r["blocks"] for r in stream_blocks.leader_counts_view(spark, os.path.join(base, "changes")).collect()}
    want = {
        (r["d"], r["leader"]): r["n"]
        for r in stream_blocks.leader_day_counts(src).select(F.col("block_date").alias("d"), "leader", F.col("blocks").alias("n")).collect()
    }
    assert got == want


def test_running_query_picks_up_files_as_they_land(spark, sf001):
    base = tempfile.mkdtemp(prefix="stream-")
    src = read_table(spark, sf001, "block_rewards")
    land = land_in_parts(src, os.path.join(base, "landing"), 2, 4)
    land()
    query = stream_rewards.ingest_staged_rewards(
        landing_stream(spark, os.path.join(base, "landing"), "block_rewards"),
        os.path.join(base, "table"),
        os.path.join(base, "ck"),
        every="1 second",
    )
    try:
        query.processAllAvailable()
        land()
        query.processAllAvailable()
    finally:
        query.stop()
    assert multiset(spark.read.parquet(os.path.join(base, "table"))) == multiset(staged_rewards(src))


def test_lateness_limit_keeps_rows_within_it(spark, sf001):
    base = tempfile.mkdtemp(prefix="stream-")
    src = read_table(spark, sf001, "block_rewards")
    land = land_in_parts(src, os.path.join(base, "landing"), 2, 6)
    for _ in range(2):
        land()
        stream_rewards.keep_daily_rewards_current(
            landing_stream(spark, os.path.join(base, "landing"), "block_rewards"),
            os.path.join(base, "changes"),
            os.path.join(base, "ck"),
            late_limit="3650 days",
        )
    got = multiset(stream_rewards.daily_rewards_view(spark, os.path.join(base, "changes")))
    assert got == multiset(validator_daily_rewards(src))


def test_rows_later_than_the_limit_are_dropped(spark):
    from builders import rewards

    base = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(base, "landing")
    # Made-up rows: a batch in March, then a row from January arriving late.
    rewards(spark, [("v1", "2026-03-01", 5), ("v1", "2026-03-02", 7)]).coalesce(1).write.mode("append").parquet(landing)
    args = (os.path.join(base, "changes"), os.path.join(base, "ck"))
    stream_rewards.keep_daily_rewards_current(landing_stream(spark, landing, "block_rewards"), *args, late_limit="1 day")
    rewards(spark, [("v1", "2026-01-15", 11)]).coalesce(1).write.mode("append").parquet(landing)
    stream_rewards.keep_daily_rewards_current(landing_stream(spark, landing, "block_rewards"), *args, late_limit="1 day")
    days = {r["reward_date"].isoformat() for r in stream_rewards.daily_rewards_view(spark, args[0]).collect()}
    assert "2026-01-15" not in days and {"2026-03-01", "2026-03-02"} <= days


def test_leader_counts_with_a_generous_limit(spark, sf001):
    base = tempfile.mkdtemp(prefix="stream-")
    src = read_table(spark, sf001, "blocks")
    land = land_in_parts(src, os.path.join(base, "landing"), 2, 7)
    for _ in range(2):
        land()
        stream_blocks.keep_leader_counts_current(
            landing_stream(spark, os.path.join(base, "landing"), "blocks"),
            os.path.join(base, "changes"),
            os.path.join(base, "ck"),
            late_limit="3650 days",
        )
    got = multiset(stream_blocks.leader_counts_view(spark, os.path.join(base, "changes")))
    assert got == multiset(stream_blocks.leader_day_counts(src))


def test_compacted_changelog_gives_the_same_view(spark, sf001):
    base = tempfile.mkdtemp(prefix="stream-")
    src = read_table(spark, sf001, "block_rewards")
    land = land_in_parts(src, os.path.join(base, "landing"), 5, 8)
    for _ in range(5):
        land()
    stream_rewards.keep_daily_rewards_current(
        landing_stream(spark, os.path.join(base, "landing"), "block_rewards", max_files_per_trigger=1),
        os.path.join(base, "changes"),
        os.path.join(base, "ck"),
        compact_every=2,
    )
    assert os.path.isdir(os.path.join(base, "changes", "_base", "base_id=4"))
    got = multiset(stream_rewards.daily_rewards_view(spark, os.path.join(base, "changes")))
    assert got == multiset(validator_daily_rewards(src))
