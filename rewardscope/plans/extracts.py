"""Landing raw tables: trailing-window extracts, payload flattening and layout.

Each extract writes its raw table and reads it back under the declared
schema.  Whole-table writes replace the table, and snapshot writes replace
only the dates they carry, so a rerun with the same parameters leaves the
same rows and a stopped run can simply be started again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardscope.functions.columns import millis_utc_date, millis_utc_text, round_half_away, sol, utc_midnight, utc_text
from rewardscope.functions.params import BASE_FEES, CURRENT, DELINQUENT, EXTRACT_AS_OF, EXTRACT_DAYS, PRIORITY_FEES
from rewardscope.sources.schemas import (
    BLOCK_REWARDS,
    BLOCKS,
    PRICE_CHART_BODY,
    RAW_SOL_PRICE,
    VALIDATOR_SNAPSHOTS,
    VOTE_ACCOUNTS_BODY,
)
from rewardscope.sources.sinks import overwrite, read_back, replace_partitions, store_once, table_exists, warehouse_for
from rewardscope.sources.tables import read_table

SNAPSHOT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def _as_date(day: str | dt.date) -> dt.date:
    return day if isinstance(day, dt.date) else dt.date.fromisoformat(day)


def window_scan(df: DataFrame, ts_col: str, as_of: str | dt.date = EXTRACT_AS_OF, days: int = EXTRACT_DAYS) -> DataFrame:
    """Rows whose timestamp lies in the half-open UTC range
    [as_of - days, as_of) at 00:00; NULL timestamps are dropped.

    The bounds are literals, so both reach the Parquet scan as pushed filters
    and row groups outside the range are skipped.
    """
    hi = _as_date(as_of)
    lo = hi - dt.timedelta(days=days)
    return df.where((F.col(ts_col) >= utc_midnight(lo.isoformat())) & (F.col(ts_col) < utc_midnight(hi.isoformat())))


def rewards_extract(rewards: DataFrame, as_of: str | dt.date = EXTRACT_AS_OF, days: int = EXTRACT_DAYS) -> DataFrame:
    """Reward events of the trailing window, the eight export columns as they
    are (NULL keys, every type spelling and any amount stay)."""
    return window_scan(rewards, "block_timestamp", as_of, days).select(*BLOCK_REWARDS.fieldNames())


def blocks_extract(blocks: DataFrame, as_of: str | dt.date = EXTRACT_AS_OF, days: int = EXTRACT_DAYS) -> DataFrame:
    """Blocks of the trailing window, the eight export columns as they are."""
    return window_scan(blocks, "block_timestamp", as_of, days).select(*BLOCKS.fieldNames())


def latest_good_price_payload(payloads: DataFrame) -> DataFrame:
    """The one price-chart response with the greatest fetch time among those
    with status 200 whose body holds a ``prices`` array; others are ignored."""
    parsed = payloads.where(F.col("http_status") == 200).select(
        "fetched_at", F.from_json("body", PRICE_CHART_BODY, {"mode": "PERMISSIVE"})["prices"].alias("prices")
    )
    good = parsed.where(F.col("prices").isNotNull())
    latest = good.agg(F.max("fetched_at")).scalar()
    return good.where(F.col("fetched_at") == latest)


def flatten_price_ticks(payloads: DataFrame) -> DataFrame:
    """One row per [ms, price] pair of the latest good payload: the UTC date as
    ``yyyy-MM-dd`` text and the price at 2 decimals.  Nothing is
    deduplicated; the fetch-time tick repeats a date."""
    ticks = latest_good_price_payload(payloads).select(F.explode("prices").alias("pair"))
    ms = F.col("pair")[0].cast("bigint")
    return ticks.select(
        ms.alias("tick_ms"),
        millis_utc_text(ms).alias("date"),
        round_half_away(F.col("pair")[1], 2).alias("sol_price_usd"),
    )


def _accounts(list_col: str, status: str) -> F.Column:
    return F.transform(F.col(list_col), lambda a: F.struct(a.alias("a"), F.lit(status).alias("status")))


def flatten_vote_accounts(payloads: DataFrame) -> DataFrame:
    """Snapshot rows from landed vote-account responses.

    A response counts if its status is 200 and its body holds both account
    lists; RPC error objects and non-JSON bodies are skipped.  Of the counting
    responses of one UTC date only the latest is used.  Both lists become rows
    tagged 'current' or 'delinquent', with stake in SOL at 2 decimals and credits
    kept as compact JSON text.

    Bodies are parsed once, where they are read; the accounts are stored, and
    one row per date then says which of them count.
    """
    parsed = payloads.where(F.col("http_status") == 200).select(
        "fetched_at", F.from_json("body", VOTE_ACCOUNTS_BODY, {"mode": "PERMISSIVE"})["result"].alias("r")
    )
    counting = parsed.where(F.col("r.current").isNotNull() & F.col("r.delinquent").isNotNull())
    # A response without accounts keeps one row, as it may be the latest of its date.
    listed = store_once(counting.select(
        utc_text("fetched_at", "yyyy-MM-dd").alias("snapshot_date"),
        "fetched_at",
        F.inline_outer(F.concat(_accounts("r.current", CURRENT), _accounts("r.delinquent", DELINQUENT))),
    ))
    latest = listed.groupBy("snapshot_date").agg(F.max("fetched_at").alias("fetched_at"))
    accounts = listed.join(F.broadcast(latest), ["snapshot_date", "fetched_at"], "left_semi").where(F.col("status").isNotNull())
    return accounts.select(
        "snapshot_date",
        utc_text("fetched_at", SNAPSHOT_TIME_FORMAT).alias("snapshot_timestamp"),
        F.col("a.votePubkey").alias("vote_pubkey"),
        F.col("a.nodePubkey").alias("node_pubkey"),
        F.col("a.activatedStake").alias("activated_stake_lamports"),
        round_half_away(sol("a.activatedStake"), 2).alias("activated_stake_sol"),
        F.col("a.commission").alias("commission"),
        F.col("a.lastVote").alias("last_vote"),
        F.col("a.rootSlot").alias("root_slot"),
        F.col("a.epochVoteAccount").alias("epoch_vote_account"),
        "status",
        F.to_json(F.col("a.epochCredits")).alias("epoch_credits"),
    )


def with_month(rewards: DataFrame) -> DataFrame:
    """Reward events plus ``month``: the UTC ``yyyy-MM`` of the timestamp."""
    return rewards.select(*BLOCK_REWARDS.fieldNames(), utc_text("block_timestamp", "yyyy-MM").alias("month"))


def write_partitioned_layout(rewards: DataFrame, path: str) -> DataFrame:
    """Store reward events partitioned by month and clustered by key.

    Rows are range-partitioned on (month, pubkey, slot), so one hot month or
    one hot key spreads over many tasks, and sorted within each task, so every
    file covers a narrow key range and Parquet min/max statistics skip the
    rest.  A query for one month reads only that partition; a NULL month has
    its own.  A rerun writes a new version; what was read from an earlier one
    stays readable.
    """
    keys = ["month", "pubkey", "block_slot"]
    laid_out = with_month(rewards).repartitionByRange(*keys).sortWithinPartitions(*keys)
    return overwrite(laid_out, path, partition_by=["month"])


def fee_breakdown_scan(fees: DataFrame) -> DataFrame:
    """Every fee row with its epoch milliseconds turned into a UTC date."""
    return fees.select("series", millis_utc_date("date").alias("fee_date"), F.col("value").alias("value_sol"))


def fee_series_shares(fees: DataFrame, base: str = BASE_FEES, priority: str = PRIORITY_FEES) -> DataFrame:
    """Per fee series: mean SOL per day, the mean of its daily percentage
    shares (not the pooled share), and the base share of base plus priority
    fees.

    Days are the dates present in the table; a series missing on a day counts
    0 there.  Only (series, day) sums and day totals are formed, one row per
    day, so no series-by-day grid is built.
    """
    daily = fee_breakdown_scan(fees).groupBy("series", "fee_date").agg(F.sum("value_sol").alias("v"))
    day_totals = daily.groupBy("fee_date").agg(F.sum("v").alias("t"))
    n_days = day_totals.agg(F.count(F.lit(1))).scalar()
    n_positive = day_totals.agg(F.count_if(F.col("t") > 0)).scalar()
    shares = daily.join(day_totals, "fee_date").groupBy("series").agg(
        F.sum("v").alias("_sum"),
        F.sum(F.when(F.col("t") > 0, F.col("v") * 100.0 / F.col("t"))).alias("_share_sum"),
    )
    per_series = shares.select(
        "series",
        (F.col("_sum") / n_days).alias("avg_daily_sol"),
        F.try_divide(F.coalesce(F.col("_share_sum"), F.lit(0.0)), n_positive.cast("double")).alias("mean_daily_pct"),
    )
    base_pct = per_series.where(F.col("series") == base).select("mean_daily_pct").scalar()
    priority_pct = per_series.where(F.col("series") == priority).select("mean_daily_pct").scalar()
    return per_series.select("*", F.try_divide(base_pct, base_pct + priority_pct).alias("block_fee_split"))


# --- jobs over a data folder -------------------------------------------------------------------


def land_rewards(
    spark: SparkSession, data_dir: str, out_dir: str, as_of: str = EXTRACT_AS_OF, days: int = EXTRACT_DAYS
) -> DataFrame:
    """Replace ``out_dir/raw_block_rewards`` with the trailing window and read it back."""
    out = rewards_extract(read_table(spark, data_dir, "block_rewards"), as_of, days)
    return overwrite(out, f"{out_dir}/raw_block_rewards")


def land_blocks(
    spark: SparkSession, data_dir: str, out_dir: str, as_of: str = EXTRACT_AS_OF, days: int = EXTRACT_DAYS
) -> DataFrame:
    """Replace ``out_dir/raw_blocks`` with the trailing window and read it back."""
    out = blocks_extract(read_table(spark, data_dir, "blocks"), as_of, days)
    return overwrite(out, f"{out_dir}/raw_blocks")


def land_prices(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Replace ``out_dir/raw_sol_price`` with the ticks of the latest good payload."""
    out = flatten_price_ticks(read_table(spark, data_dir, "price_chart_payloads"))
    return overwrite(out.select(*RAW_SOL_PRICE.fieldNames()), f"{out_dir}/raw_sol_price")


def land_snapshots(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Add the flattened captures to ``out_dir/raw_validator_snapshots``.

    The table starts as a copy of ``validator_snapshots`` partitioned by
    date.  New rows replace the partitions of their dates, so a date that is
    already present is replaced rather than duplicated, and a rerun after a
    stop leaves one copy per date.  Returns the rows of the dates written.
    """
    path = f"{out_dir}/raw_validator_snapshots"
    if not table_exists(spark, path):
        overwrite(read_table(spark, data_dir, "validator_snapshots"), path, partition_by=["snapshot_date"])
    new = flatten_vote_accounts(read_table(spark, data_dir, "vote_account_payloads"))
    if not new.isEmpty():
        replace_partitions(new.select(*VALIDATOR_SNAPSHOTS.fieldNames()), path, ["snapshot_date"])
    dates = new.select("snapshot_date").distinct()
    return read_back(spark, path, VALIDATOR_SNAPSHOTS).join(F.broadcast(dates), "snapshot_date", "left_semi").select(
        *VALIDATOR_SNAPSHOTS.fieldNames()
    )


def rewards_extract_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return land_rewards(spark, data_dir, warehouse_for(spark, data_dir))


def blocks_extract_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return land_blocks(spark, data_dir, warehouse_for(spark, data_dir))


def price_extract_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return land_prices(spark, data_dir, warehouse_for(spark, data_dir))


def validator_snapshot_extract_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return land_snapshots(spark, data_dir, warehouse_for(spark, data_dir))


def rewards_partitioned_layout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    path = f"{warehouse_for(spark, data_dir)}/block_rewards_by_month"
    return write_partitioned_layout(read_table(spark, data_dir, "block_rewards"), path)


def fee_breakdown_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fee_breakdown_scan(read_table(spark, data_dir, "fee_breakdown"))


def fee_series_shares_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fee_series_shares(read_table(spark, data_dir, "fee_breakdown"))


# Reference SQL (DuckDB) over tables registered under their own names.
REWARDS_EXTRACT_SQL = """
SELECT * FROM block_rewards
WHERE block_timestamp >= TIMESTAMPTZ '2026-01-02 00:00:00+00' AND block_timestamp < TIMESTAMPTZ '2026-04-02 00:00:00+00'
"""

BLOCKS_EXTRACT_SQL = """
SELECT * FROM blocks
WHERE block_timestamp >= TIMESTAMPTZ '2026-01-02 00:00:00+00' AND block_timestamp < TIMESTAMPTZ '2026-04-02 00:00:00+00'
"""

PRICE_EXTRACT_SQL = """
WITH good AS (
  SELECT fetched_at, CAST(json_extract(body, '$.prices') AS DOUBLE[][]) AS prices
  FROM price_chart_payloads
  WHERE http_status = 200 AND json_valid(body) AND json_type(body, '$.prices') = 'ARRAY'
),
latest AS (SELECT prices FROM good ORDER BY fetched_at DESC LIMIT 1),
t AS (SELECT unnest(prices) AS pair FROM latest)
SELECT CAST(pair[1] AS BIGINT) AS tick_ms,
       strftime(timezone('UTC', epoch_ms(CAST(pair[1] AS BIGINT))), '%Y-%m-%d') AS date,
       ROUND(pair[2] * 100) / 100 AS sol_price_usd
FROM t
"""

VALIDATOR_SNAPSHOT_EXTRACT_SQL = """
WITH counting AS (
  SELECT fetched_at, body FROM vote_account_payloads
  WHERE http_status = 200 AND json_valid(body) AND json_type(body, '$.result.current') = 'ARRAY'
    AND json_type(body, '$.result.delinquent') = 'ARRAY'
),
per_day AS (
  SELECT strftime(timezone('UTC', fetched_at), '%Y-%m-%d') AS snapshot_date, arg_max(body, fetched_at) AS body,
         max(fetched_at) AS fetched_at
  FROM counting GROUP BY 1
),
acc AS (
  SELECT snapshot_date, fetched_at, unnest(CAST(json_extract(body, '$.result.current') AS JSON[])) AS a, 'current' AS status
  FROM per_day
  UNION ALL
  SELECT snapshot_date, fetched_at, unnest(CAST(json_extract(body, '$.result.delinquent') AS JSON[])), 'delinquent'
  FROM per_day
)
SELECT snapshot_date, strftime(timezone('UTC', fetched_at), '%Y-%m-%dT%H:%M:%S.%f') AS snapshot_timestamp,
       a->>'votePubkey' AS vote_pubkey, a->>'nodePubkey' AS node_pubkey,
       CAST(a->>'activatedStake' AS BIGINT) AS activated_stake_lamports,
       ROUND(CAST(a->>'activatedStake' AS BIGINT) / 1e9 * 100) / 100 AS activated_stake_sol,
       CAST(a->>'commission' AS BIGINT) AS commission, CAST(a->>'lastVote' AS BIGINT) AS last_vote,
       CAST(a->>'rootSlot' AS BIGINT) AS root_slot, CAST(a->>'epochVoteAccount' AS BOOLEAN) AS epoch_vote_account,
       status, CAST(to_json(CAST(a->'epochCredits' AS BIGINT[][])) AS VARCHAR) AS epoch_credits
FROM acc
"""

REWARDS_PARTITIONED_LAYOUT_SQL = """
SELECT *, strftime(timezone('UTC', block_timestamp), '%Y-%m') AS month FROM block_rewards
"""

FEE_BREAKDOWN_SCAN_SQL = """
SELECT series, CAST(timezone('UTC', epoch_ms(date)) AS DATE) AS fee_date, value AS value_sol FROM fee_breakdown
"""

FEE_SERIES_SHARES_SQL = """
WITH d AS (
  SELECT series, CAST(timezone('UTC', epoch_ms(date)) AS DATE) AS fee_date, SUM(value) AS v FROM fee_breakdown GROUP BY 1, 2
),
t AS (SELECT fee_date, SUM(v) AS t FROM d GROUP BY 1),
s AS (
  SELECT series, SUM(v) / (SELECT COUNT(*) FROM t) AS avg_daily_sol,
         COALESCE(SUM(CASE WHEN t.t > 0 THEN v * 100.0 / t.t END), 0)
           / NULLIF((SELECT COUNT(*) FROM t WHERE t > 0), 0) AS mean_daily_pct
  FROM d JOIN t USING (fee_date) GROUP BY series
)
SELECT *, (SELECT mean_daily_pct FROM s WHERE series = 'Base Fees')
          / NULLIF((SELECT mean_daily_pct FROM s WHERE series = 'Base Fees')
                 + (SELECT mean_daily_pct FROM s WHERE series = 'Priority Fees'), 0) AS block_fee_split
FROM s
"""
