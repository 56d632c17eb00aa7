"""Concentration measures over (group, entity, amount) tables.

The inputs are already aggregated to one row per entity and group (a validator
on a day, a leader on a day, a vote account over a range), so a group holds one
row per validator however many raw events feed it.  Groups of any size are
ranked in slices by ``rewardscope.operators.ranking``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rewardscope.functions.columns import rank_bucket
from rewardscope.functions.params import CONTROL_PCT, RANK_BUCKET_ELSE, RANK_BUCKETS, TOP_N
from rewardscope.operators.ranking import in_slices, number_slices, slice_totals
from rewardscope.sources.sinks import store_once


def share_profile(
    df: DataFrame,
    group_cols: Sequence[str],
    entity_col: str,
    amount_col: str,
    top_n: Sequence[int] = TOP_N,
    control_pct: int | None = CONTROL_PCT,
) -> DataFrame:
    """Per group: entity count, exact total, sum of the N largest amounts, and
    the Nakamoto coefficient.

    The coefficient is the smallest k whose k largest amounts reach
    ``control_pct`` percent of the group's total, compared exactly on integer
    amounts; it is NULL when the total is 0.  Sums of the N largest never
    depend on how ties fall.

    ``df`` holds one row per entity and group.  Output columns: the group
    columns, ``entities``, ``total``, ``top_<N>`` for each N and, when
    ``control_pct`` is given, ``nakamoto_coefficient``.  Totals are
    ``decimal(38,0)``.
    """
    g = list(group_cols)
    sliced = in_slices(df.selectExpr(*g, entity_col, f"CAST({amount_col} AS DECIMAL(38,0)) AS _amount"), g, "_amount", entity_col)
    # The running total of a slice peaks after its last positive amount, or at its first row.
    slices = slice_totals(sliced, g, values="sum(_amount)", peak="greatest(sum(greatest(_amount, 0)), max(_amount))")

    # Only slices that hold one of the wanted ranks are numbered, and a group's first slice, which
    # carries its totals; slices that lie wholly above a rank add their sum.
    group = f"OVER (PARTITION BY {', '.join(g) or '1'})"
    ends = "rows_before + rows_here"
    above = [f"sum(if({ends} <= {n}, values_here, null)) {group} AS above_{n}" for n in top_n]
    wanted = ["rows_before = 0", *(f"(rows_before < {n} AND {ends} > {n})" for n in top_n)]
    aggs = ["any_value(group_rows) AS entities", "any_value(group_values) AS total"]
    for n in top_n:
        single = f"sum(_amount) FILTER (WHERE {ends} > {n} AND position <= {n})"
        aggs.append(f"coalesce(any_value(above_{n}) + {single}, any_value(above_{n}), {single}) AS top_{n}")
    if control_pct is not None:
        enough = f"* 100 >= group_values * {control_pct} AND group_values != 0"
        above.append(f"min(if((values_before + peak_here) {enough}, _slice, null)) {group} AS reached_in")
        wanted.append("_slice <=> reached_in")
        aggs.append(f"min(position) FILTER (WHERE running_total {enough}) AS nakamoto_coefficient")
    numbered = number_slices(sliced, slices.selectExpr("*", *above).where(" OR ".join(wanted)), g, "_amount", entity_col, running=True)
    return numbered.groupBy(*g).agg(*map(F.expr, aggs))


def rank_bucket_totals(
    totals: DataFrame,
    entity_col: str,
    amount_col: str,
    buckets: Sequence[tuple[int, str]] = RANK_BUCKETS,
    otherwise: str = RANK_BUCKET_ELSE,
) -> DataFrame:
    """Sum of amounts per rank bucket (Top 10, Top 11-20, ... and the rest).

    ``totals`` holds one row per entity.  Only the entities inside the last
    bucket's rank are ranked, through a global top-k that each map task
    pre-limits; the catch-all bucket is the grand total minus the ranked part,
    so no task ever sorts every entity.  ``totals`` is materialized first, so
    the ranking and the grand totals do not each recompute it.

    Output: ``group_name``, ``bucket_order``, ``entities``, ``amount`` (sum of
    the bucket, in the amount's type) and ``grand_total``, one row per
    non-empty bucket.
    """
    totals = store_once(totals)
    limit = max(upper for upper, _ in buckets)
    ordered = Window.orderBy(F.col(amount_col).desc(), F.col(entity_col).asc())
    top = totals.select(amount_col, F.row_number().over(ordered).alias("_rank")).where(F.col("_rank") <= limit)
    ranked = top.groupBy(rank_bucket("_rank", buckets, otherwise).alias("group_name")).agg(
        F.min("_rank").alias("_first"), F.count(F.lit(1)).alias("entities"), F.sum(amount_col).alias("amount")
    )
    entities_all = totals.agg(F.count(F.lit(1))).scalar()
    grand_total = totals.agg(F.sum(amount_col)).scalar()
    rest = ranked.agg(
        F.lit(otherwise).alias("group_name"),
        F.lit(limit + 1).alias("_first"),
        (entities_all - F.coalesce(F.sum("entities"), F.lit(0))).alias("entities"),
        (grand_total - F.coalesce(F.sum("amount"), F.lit(0))).alias("amount"),
    ).where(F.col("entities") > 0)
    return ranked.unionByName(rest).select(
        "group_name",
        F.row_number().over(Window.orderBy("_first")).cast("int").alias("bucket_order"),
        F.col("entities").cast("bigint").alias("entities"),
        "amount",
        grand_total.alias("grand_total"),
    )
