"""Selecting runs of periodic snapshots.

A snapshot table holds the whole validator set once per run; a day can hold
more than one run when a job was rerun.  Runs are told apart by their capture
time, kept as ISO text and compared as time.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def run_time(c: str = "snapshot_timestamp") -> F.Column:
    """Capture time of a run: ISO text without a zone, read as a timestamp."""
    return F.to_timestamp_ntz(F.col(c))


def together(snapshots: Iterable[DataFrame], *columns: str) -> DataFrame:
    """The date, validator and given columns of several snapshot tables, with
    ``at``: the capture time of the run."""
    rows = [s.select("snapshot_date", "vote_pubkey", run_time().alias("at"), *columns) for s in snapshots]
    return reduce(DataFrame.unionByName, rows)


def latest_run(snapshots: DataFrame, date_col: str = "snapshot_date", time_col: str = "snapshot_timestamp") -> DataFrame:
    """Rows of the latest run of the greatest snapshot date.

    One global aggregate (partial on every task) finds the greatest
    (date, capture time) pair, which is the latest run of the greatest date;
    the filter on it needs no shuffle of snapshot rows and keeps delinquent
    validators.
    """
    latest = snapshots.agg(F.max(F.struct(F.col(date_col).alias("d"), run_time(time_col).alias("t")))).scalar()
    return snapshots.where((F.col(date_col) == latest["d"]) & (run_time(time_col) == latest["t"]))


def latest_run_per_date(
    snapshots: DataFrame, date_col: str = "snapshot_date", time_col: str = "snapshot_timestamp"
) -> DataFrame:
    """Rows of the latest run of every snapshot date.

    The latest capture time per date is an aggregate with one row per date, at
    most one per day of history, joined back by broadcast so that snapshot rows
    are not shuffled.
    """
    runs = snapshots.groupBy(F.col(date_col).alias("_date")).agg(F.max(run_time(time_col)).alias("_latest"))
    return (
        snapshots.join(
            F.broadcast(runs),
            (F.col(date_col) == F.col("_date")) & (run_time(time_col) == F.col("_latest")),
            "left_semi",
        )
    )
