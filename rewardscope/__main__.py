"""Run one job over a data folder from the command line.

    python -m rewardscope JOB DATA_DIR [--show N] [--write PATH]
    spark-submit --py-files rewardscope.zip rewardscope/__main__.py JOB DATA_DIR ...

JOB is a job name such as ``reward_concentration`` or ``weekly_refresh``; the
job reads its input tables from DATA_DIR and writes its own result tables to
the warehouse folder.  ``--write`` also stores the returned rows as Parquet at
PATH, which must not exist yet; ``--show`` prints the first N rows.
"""

from __future__ import annotations

import argparse
import importlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

JOB_MODULES = (
    "rewardscope.plans.staging",
    "rewardscope.plans.rollups",
    "rewardscope.plans.concentration",
    "rewardscope.plans.economics",
    "rewardscope.plans.mev",
    "rewardscope.plans.extracts",
    "rewardscope.plans.activity",
    "rewardscope.plans.landing",
    "rewardscope.plans.lifecycle",
    "rewardscope.plans.statements",
    "rewardscope.plans.repair",
    "rewardscope.plans.history",
    "rewardscope.plans.exit_risk",
    "rewardscope.plans.quality",
    "rewardscope.plans.dashboard",
    "rewardscope.plans.refresh",
    "rewardscope.streaming.rewards",
    "rewardscope.streaming.blocks",
    "rewardscope.streaming.mev",
)


def find_job(name: str) -> Callable[[SparkSession, str], DataFrame]:
    """The ``<name>_job`` function of the plan and streaming modules."""
    for module_name in JOB_MODULES:
        job = getattr(importlib.import_module(module_name), f"{name}_job", None)
        if job is not None:
            return job
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m rewardscope", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--write", default=None)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"rewardscope-{args.job}").getOrCreate()
    result = find_job(args.job)(spark, args.data_dir)
    if args.write:
        result.write.mode("errorifexists").parquet(args.write)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
