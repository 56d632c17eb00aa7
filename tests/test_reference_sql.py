"""Every job that has reference SQL beside it, compared with DuckDB running
that SQL over the same tables, on the regular and the odd data sets."""

from __future__ import annotations

import importlib
import os
import tempfile

import pytest
from oracle import assert_same

MODULES = [
    "rewardscope.plans.staging",
    "rewardscope.plans.rollups",
    "rewardscope.plans.concentration",
    "rewardscope.plans.economics",
    "rewardscope.plans.mev",
    "rewardscope.plans.extracts",
    "rewardscope.plans.activity",
    "rewardscope.plans.lifecycle",
    "rewardscope.plans.statements",
    "rewardscope.plans.repair",
    "rewardscope.plans.history",
    "rewardscope.plans.landing",
    "rewardscope.plans.quality",
    "rewardscope.plans.dashboard",
    "rewardscope.plans.refresh",
    "rewardscope.streaming.blocks",
]

# Incremental jobs whose final result is the batch model's.
STREAM_SQL = {
    "rewards_stream_ingest": ("rewardscope.streaming.rewards", "rewardscope.plans.staging", "STAGED_REWARDS_SQL"),
    "stream_validator_daily_rewards": (
        "rewardscope.streaming.rewards", "rewardscope.plans.rollups", "VALIDATOR_DAILY_REWARDS_SQL"),
}


def pairs():
    found = []
    for name in MODULES:
        module = importlib.import_module(name)
        for attr in dir(module):
            if attr.endswith("_job") and hasattr(module, attr[: -len("_job")].upper() + "_SQL"):
                query = attr[: -len("_job")]
                found.append((query, getattr(module, attr), getattr(module, query.upper() + "_SQL")))
    for query, (job_module, sql_module, sql_name) in STREAM_SQL.items():
        found.append((query, getattr(importlib.import_module(job_module), query + "_job"),
                      getattr(importlib.import_module(sql_module), sql_name)))
    return sorted(found, key=lambda p: p[0])


PAIRS = pairs()


def test_every_module_query_is_covered():
    assert len(PAIRS) >= 60


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,job,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_job_matches_reference_sql(spark, query, job, sql, data):
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    folder = os.path.join(root, data)
    # Each case writes into a warehouse of its own.
    spark.conf.set("rewardscope.warehouse.dir", tempfile.mkdtemp(prefix=f"wh-{query}-"))
    assert_same(job(spark, folder), sql, folder, abs_tol=1e-6)


def all_jobs():
    names = MODULES + ["rewardscope.plans.exit_risk", "rewardscope.streaming.rewards", "rewardscope.streaming.mev"]
    jobs = {}
    for name in names:
        module = importlib.import_module(name)
        for attr in dir(module):
            if attr.endswith("_job") and not attr.startswith("_"):
                jobs[attr[: -len("_job")]] = getattr(module, attr)
    return sorted(jobs.items())


@pytest.fixture(scope="module")
def empty_tables(spark):
    from rewardscope.sources.schemas import TABLES

    folder = tempfile.mkdtemp(prefix="empty-tables-")
    for name, schema in TABLES.items():
        spark.createDataFrame([], schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.mark.parametrize("query,job", all_jobs(), ids=[name for name, _ in all_jobs()])
def test_job_runs_on_empty_tables(spark, empty_tables, query, job):
    spark.conf.set("rewardscope.warehouse.dir", tempfile.mkdtemp(prefix=f"wh-empty-{query}-"))
    job(spark, empty_tables).count()
