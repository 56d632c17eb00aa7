"""Restarts and reruns of the landing and refresh jobs."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from rewardscope.plans import extracts, refresh, rollups
from rewardscope.sources.tables import read_table


def counts(df):
    return {r[0]: r[1] for r in df.collect()}


def fresh_warehouse(spark):
    spark.conf.set("rewardscope.warehouse.dir", tempfile.mkdtemp(prefix="wh-refresh-"))


def test_stopped_weekly_refresh_resumes_to_the_same_tables(spark, sf001):
    fresh_warehouse(spark)
    whole = counts(refresh.weekly_refresh(spark, sf001))
    assert len(whole) == 8
    fresh_warehouse(spark)
    partial = counts(refresh.weekly_refresh(spark, sf001, stop_after="blocks_extract"))
    assert set(partial) == {"raw_block_rewards", "raw_blocks"}
    resumed = counts(refresh.weekly_refresh(spark, sf001))
    assert resumed == whole
    assert counts(refresh.weekly_refresh(spark, sf001)) == whole


def test_failed_step_stops_the_run(spark, sf001):
    fresh_warehouse(spark)
    missing = tempfile.mkdtemp(prefix="no-data-")
    try:
        refresh.weekly_refresh(spark, missing)
    except Exception:
        pass
    else:
        raise AssertionError("a step over a folder without tables must fail")
    assert counts(refresh.weekly_refresh(spark, sf001, stop_after="rewards_extract"))["raw_block_rewards"] > 0


def test_transform_rerun_is_idempotent(spark, sf001):
    fresh_warehouse(spark)
    first = counts(refresh.transform_run(spark, sf001))
    assert counts(refresh.transform_run(spark, sf001)) == first
    assert len(first) == 10


def test_snapshot_landing_replaces_dates(spark, sf001):
    fresh_warehouse(spark)
    first = sorted(map(tuple, extracts.validator_snapshot_extract_job(spark, sf001).collect()))
    new_dates = sorted({row[0] for row in first})
    rerun = sorted(map(tuple, extracts.validator_snapshot_extract_job(spark, sf001).collect()))
    assert rerun == first
    table = spark.read.parquet(extracts.warehouse_for(spark, sf001) + "/raw_validator_snapshots")
    base = read_table(spark, sf001, "validator_snapshots")
    kept = base.where(~F.col("snapshot_date").isin(new_dates)).count()
    assert table.count() == kept + len(first)


def test_repair_job_is_idempotent(spark, sf001):
    fresh_warehouse(spark)
    once = sorted(map(tuple, rollups.snapshot_rerun_repair_job(spark, sf001).collect()))
    twice = sorted(map(tuple, rollups.snapshot_rerun_repair_job(spark, sf001).collect()))
    assert once == twice
    expected = sorted(map(tuple, rollups.snapshot_rerun_repair(read_table(spark, sf001, "validator_snapshots")).collect()))
    assert once == expected
