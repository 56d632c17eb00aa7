"""Jobs over tables that are folders of part files, and whose input changes
between runs."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from rewardscope.functions.columns import utc_text
from rewardscope.plans import refresh, rollups, staging
from rewardscope.sources.tables import read_table, table_path
from rewardscope.streaming import blocks as stream_blocks
from rewardscope.streaming import rewards as stream_rewards


def rows(df):
    return sorted(map(repr, df.collect()))


@pytest.fixture
def folder(spark, sf0001):
    """A data folder whose tables are folders of part files."""
    spark.conf.set("rewardscope.warehouse.dir", tempfile.mkdtemp(prefix="wh-change-"))
    return tempfile.mkdtemp(prefix="lake-")


def copy(spark, source, folder, name, keep=None, mode="append", parts=3):
    table = read_table(spark, source, name)
    (table if keep is None else table.where(keep)).repartition(parts).write.mode(mode).parquet(table_path(folder, name))


@pytest.mark.parametrize(
    ("name", "half", "job", "batch"),
    [
        ("block_rewards", "block_slot % 2 = 0", stream_rewards.rewards_stream_ingest_job, lambda t: staging.staged_rewards(t)),
        ("block_rewards", "block_slot % 2 = 0", stream_rewards.stream_validator_daily_rewards_job, lambda t: rollups.validator_daily_rewards(t)),
        ("blocks", "slot % 2 = 0", stream_blocks.stream_block_leader_counts_job, None),
    ],
    ids=["staged", "daily", "leaders"],
)
def test_streams_follow_a_folder_of_part_files(spark, sf0001, folder, name, half, job, batch):
    def expected():
        table = read_table(spark, folder, name)
        if batch:
            return batch(table).count()
        return table.where("leader IS NOT NULL").select("leader", F.to_date("block_timestamp")).distinct().count()

    copy(spark, sf0001, folder, name, half)
    assert job(spark, folder).count() == expected() > 0
    copy(spark, sf0001, folder, name, f"NOT ({half})")
    assert job(spark, folder).count() == expected()


def test_refresh_runs_of_different_dates_do_not_mix(spark, sf0001):
    spark.conf.set("rewardscope.warehouse.dir", tempfile.mkdtemp(prefix="wh-dates-"))

    def counts(**k):
        return {r[0]: r[1] for r in refresh.weekly_refresh(spark, sf0001, **k).collect()}

    late = counts(as_of="2026-04-02")
    stopped = counts(as_of="2026-02-15", stop_after="rewards_extract")
    assert stopped["raw_block_rewards"] < late["raw_block_rewards"]
    assert counts(as_of="2026-04-02") == late
    early = counts(as_of="2026-02-15")
    assert early["raw_block_rewards"] == stopped["raw_block_rewards"]


def test_repair_reads_snapshots_added_since_the_last_run(spark, sf0001, folder):
    dates = [r[0] for r in read_table(spark, sf0001, "validator_snapshots").select("snapshot_date").distinct().orderBy("snapshot_date").collect()]
    copy(spark, sf0001, folder, "validator_snapshots", F.col("snapshot_date") < dates[-1])
    before = rollups.snapshot_rerun_repair_job(spark, folder)
    seen = rows(before)
    copy(spark, sf0001, folder, "validator_snapshots", F.col("snapshot_date") == dates[-1])
    after = rollups.snapshot_rerun_repair_job(spark, folder)
    assert after.select("snapshot_date").distinct().count() == len(dates)
    assert rows(before) == seen  # an earlier result stays readable


def test_a_bad_date_fails_whatever_is_read(spark):
    prices = spark.createDataFrame([("2026-1-05", 1.0)], "date string, sol_price_usd double")
    with pytest.raises(Exception, match="date is not in the form"):
        staging.staged_prices(prices).count()


def test_utc_text_in_the_repeated_hour_of_another_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        at = spark.range(1).select(F.lit("2025-11-02T06:00:00Z").cast("timestamp").alias("t"))
        assert at.select(utc_text("t", "yyyy-MM-dd HH:mm")).first()[0] == "2025-11-02 06:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
