"""Compare a Spark job with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "block_rewards",
    "blocks",
    "validator_snapshots",
    "validator_snapshot_archive",
    "leader_schedule",
    "vote_account_payloads",
    "mev_epoch_payloads",
    "jito_mev",
    "network_mev_payloads",
    "sol_prices",
    "price_chart_payloads",
    "price_chart_archive",
    "block_rewards_archive",
    "fee_breakdown",
]


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, bool) or isinstance(b, bool):
            return a == b
        fa, fb = float(a), float(b)
        if math.isnan(fa) and math.isnan(fb):
            return True
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same(spark_df, sql: str, data_dir: str, rel=1e-9, abs_tol=1e-9, ignore_cols=()) -> int:
    """Rows of both sides, as multisets over the Spark column order."""
    cols = [c for c in spark_df.columns if c not in ignore_cols]
    got = [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]
    dcols, drows = duckdb_rows(sql, data_dir)
    missing = [c for c in cols if c not in dcols]
    assert not missing, f"reference SQL lacks columns {missing}"
    idx = [dcols.index(c) for c in cols]
    want = [tuple(_norm(r[i]) for i in idx) for r in drows]
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    got.sort(key=_sort_key)
    want.sort(key=_sort_key)
    for g, w in zip(got, want):
        ok = all(close(x, y, rel, abs_tol) for x, y in zip(g, w))
        assert ok, f"row differs:\n spark  {g}\n duckdb {w}\n columns {cols}"
    return len(got)
