"""Writers: lossless round trips, idempotent reruns and partition pruning."""

from __future__ import annotations

import os
import tempfile
import uuid

import pytest

from builders import snapshots
from pyspark.sql import functions as F

from rewardscope.plans import extracts, rollups
from rewardscope.sources.schemas import VALIDATOR_SNAPSHOTS
from rewardscope.sources.sinks import overwrite, read_back, replace_partitions, warehouse_root
from rewardscope.sources.tables import read_table


def scratch_table(spark, name):
    return f"{warehouse_root(spark)}/tests/{name}-{uuid.uuid4().hex}"


def multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_overwrite_round_trip_is_lossless_and_idempotent(spark, sf001):
    path = scratch_table(spark, "raw")
    src = read_table(spark, sf001, "fee_breakdown")
    first = multiset(overwrite(src, path))
    second = multiset(overwrite(src, path))
    assert first == second == multiset(src)


def test_a_result_stays_readable_after_a_rerun(spark):
    path = scratch_table(spark, "rerun")
    first = overwrite(spark.range(3), path)
    second = overwrite(spark.range(5), path)
    assert (first.count(), second.count()) == (3, 5)
    assert read_back(spark, path, first.schema).count() == 5


def test_a_failed_write_leaves_the_table_as_it_was(spark):
    path = scratch_table(spark, "failed")
    kept = overwrite(spark.range(3), path)
    with pytest.raises(Exception, match="made to fail"):
        overwrite(spark.range(5).select(F.when(F.col("id") < 4, F.col("id")).otherwise(F.raise_error(F.lit("made to fail"))).alias("id")), path)
    assert read_back(spark, path, kept.schema).count() == 3


def test_snapshot_written_twice_keeps_one_copy(spark):
    path = scratch_table(spark, "snap")
    day = snapshots(spark, [("v1", "n1", 10.0, "current", "2026-03-30"), ("v2", "n2", 20.0, "current", "2026-03-30")])
    other = snapshots(spark, [("v1", "n1", 10.0, "current", "2026-03-23")])
    overwrite(other.select(*VALIDATOR_SNAPSHOTS.fieldNames()), path, partition_by=["snapshot_date"])
    replace_partitions(day, path, ["snapshot_date"])
    again = replace_partitions(day, path, ["snapshot_date"])
    assert again.count() == 3
    assert again.schema["snapshot_date"].dataType.simpleString() == "string"


def test_rerun_repair_keeps_latest_run(spark):
    runs = snapshots(spark, [
        ("v1", "n1", 1.0, "current", "2026-03-16", "2026-03-16T02:00:00.000000"),
        ("v1", "n1", 2.0, "current", "2026-03-16", "2026-03-16T14:00:00.000000"),
        ("v2", "n2", 3.0, "current", "2026-03-09", "2026-03-09T02:00:00.000000"),
    ])
    once = rollups.snapshot_rerun_repair(runs)
    assert sorted(r["activated_stake_sol"] for r in once.collect()) == [2.0, 3.0]
    assert multiset(rollups.snapshot_rerun_repair(once)) == multiset(once)


def test_month_layout_prunes_partitions(spark, sf001):
    path = scratch_table(spark, "by_month")
    src = read_table(spark, sf001, "block_rewards")
    back = extracts.write_partitioned_layout(src, path)
    assert multiset(back.drop("month")) == multiset(src)
    one_month = back.where(F.col("month") == "2026-02")
    text = one_month._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in text and "= 2026-02)" in text
    nulls = back.where(F.col("month").isNull()).count()
    assert nulls == src.where(F.col("block_timestamp").isNull()).count()


def test_tables_outside_the_warehouse_are_never_replaced(spark, sf001):
    outside = os.path.join(tempfile.mkdtemp(prefix="not-ours-"), "data")
    with pytest.raises(ValueError):
        overwrite(read_table(spark, sf001, "fee_breakdown"), outside)
    assert not os.path.exists(outside)


def test_an_earlier_layout_stays_readable(spark):
    from builders import rewards

    from rewardscope.plans.extracts import write_partitioned_layout

    path = f"{warehouse_root(spark)}/tests/layout-{uuid.uuid4().hex}"
    first = write_partitioned_layout(rewards(spark, [("a", "2026-01-05", 1), ("b", "2026-02-05", 2), ("c", None, 3)]), path)
    second = write_partitioned_layout(rewards(spark, [("d", "2026-03-05", 4)]), path)
    assert {(r["pubkey"], r["month"]) for r in first.collect()} == {("a", "2026-01"), ("b", "2026-02"), ("c", None)}
    assert [(r["pubkey"], r["month"]) for r in second.collect()] == [("d", "2026-03")]
