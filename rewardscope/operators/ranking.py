"""Positions and running totals in sorted groups of any size.

A window over a whole group sorts it in one task, which a large group (one day
of a large validator set, or no grouping at all) outgrows.  Here the rows are
range-partitioned by group, value and key, so that every task holds one slice
of the overall order, however rows spread over groups and however many of them
tie.  Each slice is numbered on its own; what the earlier slices of the group
hold comes from a table with one row per group and slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewardscope.sources.sinks import store_once


def _order(value_col: str, key_col: str, descending: bool) -> str:
    return f"{value_col} {'DESC' if descending else 'ASC'}, {key_col} ASC NULLS FIRST"


def in_slices(rows: DataFrame, group_cols: Sequence[str], value_col: str, key_col: str, descending: bool = True) -> DataFrame:
    """The rows in ordered slices, numbered by ``_slice``: all of a group's rows in
    a slice come before those in the next one.  Stored, so that later steps see
    the same slices."""
    value = F.desc(value_col) if descending else F.asc(value_col)
    placed = rows.repartitionByRange(*group_cols, value, F.asc_nulls_first(key_col))
    return store_once(placed.withColumn("_slice", F.spark_partition_id()))


def slice_totals(sliced: DataFrame, group_cols: Sequence[str], **sums: str) -> DataFrame:
    """One row per group and slice: ``rows_here``, ``rows_before`` in earlier
    slices of the group and ``group_rows``; for every further aggregate ``x`` (as
    SQL text) also ``x_here``, ``x_before`` and ``group_x``."""
    named = {"rows": "count(1)"} | sums
    group = f"PARTITION BY {', '.join(group_cols) or '1'}"
    earlier = f"({group} ORDER BY _slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    totals = sliced.groupBy(*group_cols, "_slice").agg(*(F.expr(f"{a} AS {n}_here") for n, a in named.items()))
    around = [f"coalesce(sum({n}_here) OVER {earlier}, 0) AS {n}_before" for n in named]
    return totals.selectExpr("*", *around, *(f"sum({n}_here) OVER ({group}) AS group_{n}" for n in named))


def number_slices(
    sliced: DataFrame, totals: DataFrame, group_cols: Sequence[str], value_col: str, key_col: str, descending: bool = True, running: bool = False
) -> DataFrame:
    """Add ``position`` in the group to the rows of the slices that ``totals``
    lists, and with ``running`` the ``running_total`` of values up to the row.
    Rows of other slices are left out before anything is sorted."""
    keys = [*group_cols, "_slice"]
    named = totals.withColumnsRenamed({c: f"_of_{c}" for c in keys})
    inside = f"(PARTITION BY {', '.join(keys)} ORDER BY {_order(value_col, key_col, descending)} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    added = [f"rows_before + count(1) OVER {inside} AS position"]
    if running:
        added.append(f"values_before + coalesce(sum({value_col}) OVER {inside}, 0) AS running_total")
    return sliced.join(named, F.expr(" AND ".join(f"{c} <=> _of_{c}" for c in keys))).selectExpr("*", *added)


def positions(rows: DataFrame, group_cols: Sequence[str], value_col: str, key_col: str, descending: bool = True) -> DataFrame:
    """Add ``position`` (from 1) of each row in its group by value, then by
    ``key_col``, and ``group_rows``.

    NULL values come last in descending order and first in ascending order;
    NULL group columns form a group.  Rows equal in value and key get distinct
    positions.
    """
    sliced = in_slices(rows, group_cols, value_col, key_col, descending)
    totals = slice_totals(sliced, group_cols)
    return number_slices(sliced, totals, group_cols, value_col, key_col, descending).select(*rows.columns, "position", "group_rows")


def global_row_number(df: DataFrame, value_col: str, key_col: str, out_col: str = "rank") -> DataFrame:
    """Add ``out_col``: the 1-based position of each row ordered by
    ``value_col`` descending, then ``key_col`` ascending (binary text order)."""
    return positions(df, [], value_col, key_col).withColumnRenamed("position", out_col).drop("group_rows")


def nearest_rank_quantiles(
    rows: DataFrame, group_cols: Sequence[str], key_col: str, value_col: str, quantiles: Sequence[tuple[int, int]]
) -> DataFrame:
    """Per group and quantile q = num / den: the value at 1-based position
    ceil(q x n) of the group's n known values sorted ascending.

    Output: the group columns and one column ``q<num>_<den>`` per quantile.
    """
    known = rows.select(*group_cols, key_col, value_col).where(F.col(value_col).isNotNull())
    sliced = in_slices(known, group_cols, value_col, key_col, descending=False)
    places = [f"ceil(group_rows * {num} / {den})" for num, den in quantiles]
    held = " OR ".join(f"(rows_before < {p} AND {p} <= rows_before + rows_here)" for p in places)
    placed = number_slices(sliced, slice_totals(sliced, group_cols).where(held), group_cols, value_col, key_col, descending=False)
    at = [F.expr(f"max({value_col}) FILTER (WHERE position = {p}) AS q{num}_{den}") for p, (num, den) in zip(places, quantiles)]
    return placed.groupBy(*group_cols).agg(*at)
