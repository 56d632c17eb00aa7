"""Summaries of a time series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def peak_to_latest(series: DataFrame, time_col: str, value_col: str, time_order: F.Column | None = None) -> DataFrame:
    """One row: the peak value, when it first occurred, the latest value and
    the percentage drop from peak (unrounded, NULL when the peak is <= 0).

    A single global aggregate with partial aggregation on every task; an empty
    series gives no row.  ``time_order`` is a numeric expression increasing
    with time (defaults to the time column itself).
    """
    t = F.col(time_col)
    order = time_order if time_order is not None else t
    v = F.col(value_col)
    summary = series.agg(
        F.count(F.lit(1)).alias("_n"),
        F.max(v).alias("peak"),
        F.min_by(t, F.struct(-v, order)).alias("peak_at"),
        F.max(t).alias("latest_at"),
        F.max_by(v, order).alias("latest"),
    )
    drop = (F.col("peak") - F.col("latest")).cast("double")
    return summary.where(F.col("_n") > 0).select(
        "peak_at",
        "peak",
        "latest_at",
        "latest",
        F.when(F.col("peak") > 0, F.try_divide(drop * 100.0, F.col("peak").cast("double"))).alias("decline_pct"),
    )
