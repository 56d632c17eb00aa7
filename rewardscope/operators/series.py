"""Series by calendar day: values valid at a date, and unbroken runs of rows.

The functions that order all days at once are given one row per calendar day,
so a century of history is 36,500 rows; event rows meet the result by a
broadcast of it.  Runs are found within each key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def valid_on(days: DataFrame, known: DataFrame, day_col: str, value_col: str) -> DataFrame:
    """The value that holds on each of ``days`` (one column, ``day_col``): that
    of the day itself, else of the nearest earlier day in ``known``, else of the
    earliest one.  NULL without any known value.

    ``known`` has one row per day with a value.  Both are at most one row per
    calendar day, which is what the single ordering of all days relies on.
    """
    every = days.select(day_col).distinct().withColumn("_asked", F.lit(True)).join(known.select(day_col, value_col), day_col, "full")
    so_far = Window.orderBy(day_col)
    whole = so_far.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    value = F.coalesce(F.last(value_col, ignorenulls=True).over(so_far), F.first(value_col, ignorenulls=True).over(whole))
    return every.withColumn(value_col, value).where("_asked").select(day_col, value_col)


def numbered_days(rows: DataFrame, day_col: str) -> DataFrame:
    """The distinct days of a table in order: ``day_col``, ``day_no`` (from 1) and
    ``next_day`` (NULL after the last)."""
    in_order = Window.orderBy(day_col)
    return rows.select(day_col).distinct().select(
        day_col, F.row_number().over(in_order).alias("day_no"), F.lead(day_col).over(in_order).alias("next_day")
    )


def number_runs(rows: DataFrame, key_cols: Sequence[str], order_col: str, starts: Column) -> DataFrame:
    """Add ``run``: how many rows of the key, up to this one, start a new run.

    ``starts`` may look at neighbours through ``lag`` over the same order; NULL
    doesn't start one.  A key has at most one row per day here.
    """
    so_far = Window.partitionBy(*key_cols).orderBy(order_col)
    marked = rows.withColumn("_starts", F.coalesce(starts, F.lit(False)).cast("int"))
    return marked.withColumn("run", F.sum("_starts").over(so_far)).drop("_starts")
