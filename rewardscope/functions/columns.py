"""Column expressions shared by the jobs.

All helpers return built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from rewardscope.functions.params import LAMPORTS_PER_SOL


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_wall(ts: str | Column) -> Column:
    """Wall-clock time in UTC of an instant, as ``timestamp_ntz``.

    Dates and text derived from it do not depend on the session time zone.
    """
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    seconds = F.unix_micros(col(ts)).cast("decimal(20,0)") / 1_000_000
    return epoch + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col(ts)) / 86_400).cast("int"))


def utc_text(ts: str | Column, fmt: str) -> Column:
    """An instant formatted as UTC wall-clock text."""
    return F.date_format(utc_wall(ts), fmt)


def utc_midnight(day: str) -> Column:
    """The instant of 00:00 UTC on a ``yyyy-MM-dd`` day, as a foldable literal
    that Parquet filters can take."""
    return F.lit(f"{day}T00:00:00Z").cast("timestamp")


def millis_utc_date(ms: str | Column) -> Column:
    """UTC date of epoch milliseconds."""
    return F.date_from_unix_date(F.floor(col(ms) / 86_400_000).cast("int"))


def millis_utc_text(ms: str | Column, fmt: str = "yyyy-MM-dd") -> Column:
    """Epoch milliseconds formatted as UTC wall-clock text."""
    return utc_text(F.timestamp_millis(col(ms)), fmt)


def sol(lamports: str | Column) -> Column:
    """Lamports (an exact integer or decimal) as a double amount of SOL."""
    return col(lamports).cast("double") / LAMPORTS_PER_SOL


def round_half_away(c: str | Column, digits: int) -> Column:
    """Round a double half away from zero to ``digits`` decimals.

    Written as ``round(x * 10^n) / 10^n`` so that the result matches SQL
    engines that round the binary value.
    """
    scale = 10.0**digits
    return F.round(col(c) * scale) / scale


def exact_sum(c: str | Column) -> Column:
    """Sum of integers that cannot overflow: widened to ``decimal(38,0)``."""
    return F.sum(col(c).cast("decimal(38,0)"))


def exact_sum_sol(c: str | Column, scale: int = 9) -> Column:
    """Exact sum of a SOL amount already rounded to at most ``scale`` places."""
    return F.sum(col(c).cast(f"decimal(38,{scale})"))


def pct(part: str | Column, whole: str | Column, digits: int = 1) -> Column:
    """``100 x part / whole`` rounded; NULL when ``whole`` is 0 or NULL."""
    return round_half_away(F.try_divide(col(part).cast("double") * 100.0, col(whole).cast("double")), digits)


def ladder(value: str | Column, steps: Iterable[tuple[float, str]], otherwise: str) -> Column:
    """First label whose threshold ``value >= t`` holds; NULL falls through."""
    v = col(value)
    expr = None
    for threshold, label in steps:
        expr = F.when(v >= F.lit(threshold), F.lit(label)) if expr is None else expr.when(v >= F.lit(threshold), F.lit(label))
    return F.lit(otherwise) if expr is None else expr.otherwise(F.lit(otherwise))


def rank_bucket(rank: str | Column, buckets: Iterable[tuple[int, str]], otherwise: str) -> Column:
    """Name of the first bucket whose inclusive upper rank holds ``rank``."""
    r = col(rank)
    expr = None
    for upper, label in buckets:
        expr = F.when(r <= upper, F.lit(label)) if expr is None else expr.when(r <= upper, F.lit(label))
    return expr.otherwise(F.lit(otherwise))


def bucket_order(name: str | Column, buckets: Iterable[tuple[int, str]], otherwise: str) -> Column:
    """Position of a bucket name in report order (the catch-all last)."""
    buckets = list(buckets)
    n = col(name)
    expr = None
    for i, (_, label) in enumerate(buckets):
        expr = F.when(n == label, F.lit(i)) if expr is None else expr.when(n == label, F.lit(i))
    return expr.when(n == otherwise, F.lit(len(buckets))).otherwise(F.lit(None))
