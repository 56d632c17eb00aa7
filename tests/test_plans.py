"""Plan checks: filters reach the scan, only needed columns are read, no
Python UDF runs, and the top-k steps are limited before their shuffle."""

from __future__ import annotations

from rewardscope.plans import concentration, extracts, rollups
from rewardscope.sources.tables import read_table


def plan(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_voting_filter_and_columns_reach_the_scan(spark, sf001):
    text = plan(rollups.validator_daily_rewards(read_table(spark, sf001, "block_rewards")))
    assert "PushedFilters: [IsNotNull(reward_type), EqualTo(reward_type,Voting), IsNotNull(pubkey)" in text
    assert "ReadSchema: struct<block_timestamp:timestamp,lamports:bigint,pubkey:string,reward_type:string>" in text


def test_window_bounds_are_pushed(spark, sf001):
    text = plan(extracts.rewards_extract(read_table(spark, sf001, "block_rewards"), "2026-04-02", 90))
    assert "GreaterThanOrEqual(block_timestamp" in text and "LessThan(block_timestamp" in text


def test_no_python_udf_in_any_plan(spark, sf001):
    rewards = read_table(spark, sf001, "block_rewards")
    for df in (concentration.reward_concentration(rewards), rollups.daily_network_stats(rewards)):
        text = plan(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_rank_buckets_limit_before_the_single_partition(spark, sf001):
    text = plan(concentration.block_share_buckets(read_table(spark, sf001, "blocks")))
    assert "TakeOrderedAndProject(limit=100" in text or "WindowGroupLimit" in text


def test_daily_aggregation_is_partial_before_shuffle(spark, sf001):
    text = plan(rollups.validator_daily_rewards(read_table(spark, sf001, "block_rewards")))
    assert "partial_sum(lamports" in text and "partial_count(1)" in text


def test_validator_jobs_have_no_python_udfs_or_driver_collects():
    """The text operators (``llm``) may use Arrow functions; nothing else does."""
    import pathlib
    import re

    import rewardscope

    root = pathlib.Path(rewardscope.__file__).parent
    pattern = re.compile(r"\budf\b|pandas_udf|applyInPandas|mapInPandas|\.collect\(\)|toPandas\(|\.rdd\b")
    offenders = [
        f"{path.name}:{n}"
        for path in root.rglob("*.py")
        if "llm" not in path.relative_to(root).parts
        for n, line in enumerate(path.read_text().splitlines(), 1)
        if pattern.search(line)
    ]
    assert offenders == []


def test_landed_pages_are_pruned_to_touched_epochs(spark, sf001):
    import uuid

    from pyspark.sql import functions as F

    from rewardscope.sources.schemas import MEV_EPOCH_PAYLOADS
    from rewardscope.sources.sinks import read_back, replace_partitions, warehouse_root

    path = f"{warehouse_root(spark)}/tests/landed-{uuid.uuid4().hex}"
    pages = read_table(spark, sf001, "mev_epoch_payloads")
    replace_partitions(pages.withColumn("batch_id", F.lit(0).cast("bigint")), path, ["epoch", "batch_id"])
    touched = pages.where(F.col("epoch").isin(940, 945)).select("epoch").distinct()
    landed = read_back(spark, path, MEV_EPOCH_PAYLOADS).join(F.broadcast(touched), "epoch", "left_semi")
    assert "dynamicpruning" in plan(landed).lower()
    assert {r["epoch"] for r in landed.collect()} == {940, 945}


def nodes(df, *kinds) -> list[str]:
    """What the plan says about its operators of the given kinds, with their output columns."""
    text = df._jdf.queryExecution().explainString(df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    return [block for block in text.split("\n\n") if any(f") {kind}" in block.split("\n")[0] for kind in kinds)]


def test_slices_without_a_wanted_rank_are_not_numbered(spark, many_slices):
    from pyspark.sql import functions as F

    from rewardscope.operators.ranking import in_slices, number_slices, slice_totals

    rows = spark.range(8000).select(F.lit("g").alias("g"), F.col("id").alias("e"), (F.col("id") * 7 % 8009).alias("a"))
    sliced = in_slices(rows, ["g"], "a", "e")
    totals = slice_totals(sliced, ["g"])
    held = number_slices(sliced, totals.where("rows_before < 5000 AND 5000 <= rows_before + rows_here"), ["g"], "a", "e")
    assert held.count() < 3000
    assert held.where("position = 5000").select("a").first()[0] == sorted((i * 7 % 8009 for i in range(8000)), reverse=True)[4999]
