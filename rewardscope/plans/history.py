"""Histories that outlast the raw tables, and what they say about the network.

The raw reward table and each price chart reach back about 90 days.  Older
extracts and payloads are merged here into one row per validator and day, and
one price per day; the reports below read these.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardscope.functions.columns import exact_sum, millis_utc_date, round_half_away, sol
from rewardscope.functions.params import CONTROL_PCT, LAMPORTS_PER_SOL, VOTE_COST_SOL
from rewardscope.operators.concentration import share_profile
from rewardscope.operators.snapshots import together
from rewardscope.plans.staging import voting_rows
from rewardscope.sources.schemas import PRICE_CHART_BODY
from rewardscope.sources.sinks import overwrite, store_once, warehouse_for
from rewardscope.sources.tables import read_table

SNAPSHOT_TABLES = ("validator_snapshot_archive", "validator_snapshots")
#: Days of rewards before a snapshot that make up a validator's income.
INCOME_DAYS = 30


def merged_daily_lamports(archive: DataFrame, rewards: DataFrame) -> DataFrame:
    """``pubkey``, ``reward_date``, ``reward_events`` and ``lamports`` over all
    extracts of the reward table.

    Extracts overlap and can be incomplete at their end, so each date counts from
    one source: the current table if it has the date, else the latest extract that
    does.  Events are summed per source first; one row per date then picks the
    source.
    """

    # The current table's source is NULL in this text column, and counts first.
    events = voting_rows(rewards.withColumn("extract_date", F.lit(None).cast("string")), "extract_date").unionByName(
        voting_rows(archive, "extract_date")
    )
    daily = store_once(
        events.groupBy("extract_date", "pubkey", "reward_date").agg(F.count(F.lit(1)).alias("reward_events"), F.sum("lamports").alias("lamports"))
    )
    chosen = daily.groupBy(F.col("reward_date").alias("day")).agg(
        F.max(F.struct(F.col("extract_date").isNull().alias("current"), "extract_date")).alias("source")
    )
    same = (F.col("reward_date") == F.col("day")) & F.col("extract_date").eqNullSafe(F.col("source.extract_date"))
    return daily.join(F.broadcast(chosen), same, "left_semi").drop("extract_date")


def reward_history(daily: DataFrame) -> DataFrame:
    """The merged daily history in SOL."""
    return daily.select("pubkey", "reward_date", "reward_events", sol("lamports").alias("total_reward_sol"))


def price_history_merge(payloads: Iterable[DataFrame]) -> DataFrame:
    """One price per UTC date from all landed price charts: of the date's ticks,
    that of the latest fetch, then of the latest time, then the highest.

    Charts that failed or don't parse are passed over; a date that the latest
    chart lacks keeps its price from an earlier one.
    """
    ticks = None
    for landed in payloads:
        prices = F.from_json("body", PRICE_CHART_BODY, {"mode": "PERMISSIVE"})["prices"]
        part = landed.where(F.col("http_status") == 200).select("fetched_at", F.explode(prices).alias("tick"))
        ticks = part if ticks is None else ticks.unionByName(part)
    ms, price = F.col("tick")[0].cast("bigint"), F.col("tick")[1]
    best = ticks.where(ms.isNotNull() & price.isNotNull()).groupBy(millis_utc_date(ms).alias("price_date")).agg(
        F.max(F.struct("fetched_at", ms.alias("ms"), price.alias("price"))).alias("best")
    )
    return best.select("price_date", round_half_away("best.price", 2).alias("sol_price_usd"), "best.fetched_at")


def network_history_report(
    daily: DataFrame, prices: DataFrame, snapshots: Iterable[DataFrame], vote_cost: float = VOTE_COST_SOL, control_pct: int = CONTROL_PCT
) -> DataFrame:
    """The network month by month: validators on the last snapshot date, rewards
    and how few validators earn ``control_pct`` percent of them, reward days below
    the vote cost, and the mean price.

    ``daily`` are rows of ``merged_daily_lamports``, ``prices`` those of
    ``price_history_merge``.
    """
    month = F.date_format("reward_date", "yyyy-MM").alias("month")
    below = F.col("lamports") < round(vote_cost * LAMPORTS_PER_SOL)
    days = daily.groupBy(month).agg(F.count(F.lit(1)).alias("days"), F.count_if(below).alias("low"))
    earned = share_profile(daily.groupBy(month, "pubkey").agg(exact_sum("lamports").alias("lamports")), ["month"], "pubkey", "lamports", (), control_pct)

    present = together(snapshots).select("snapshot_date", "vote_pubkey").distinct()
    closing = present.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("n")).groupBy(F.substring("snapshot_date", 1, 7).alias("month")).agg(
        F.max_by("n", "snapshot_date").alias("closing_validators")
    )
    priced = prices.groupBy(F.date_format("price_date", "yyyy-MM").alias("month")).agg(F.avg("sol_price_usd").alias("avg_price_usd"))
    return days.join(earned, "month").join(closing, "month", "left").join(priced, "month", "left").select(
        "month",
        "closing_validators",
        sol("total").alias("total_reward_sol"),
        F.when(F.col("total") > 0, F.col("nakamoto_coefficient")).alias("reward_nakamoto"),
        (100 * F.col("low") / F.col("days")).alias("pct_underwater"),
        "avg_price_usd",
    )


def recent_income(dates: DataFrame, daily: DataFrame, days: int = INCOME_DAYS) -> DataFrame:
    """``pubkey``, ``snapshot_date`` and the mean ``income_sol`` of the rewarded
    days among the ``days`` up to each of ``dates``, its own date included.

    A reward day belongs to few snapshot dates.  Which ones is a table of
    calendar dates, so rewards meet it by broadcast instead of a range join.
    """
    end = F.to_date("snapshot_date")
    windows = dates.select("snapshot_date", F.explode(F.sequence(F.date_sub(end, days - 1), end)).alias("reward_date"))
    return daily.join(F.broadcast(windows), "reward_date").groupBy("pubkey", "snapshot_date").agg(
        (sol(exact_sum("lamports")) / F.count(F.lit(1))).alias("income_sol")
    )


def departure_economics(daily: DataFrame, snapshots: Iterable[DataFrame], vote_cost: float = VOTE_COST_SOL) -> DataFrame:
    """Income of the validators that left after a snapshot date for good, against
    those that stayed, per date; without rewards it counts as 0."""
    present = store_once(together(snapshots).select("snapshot_date", "vote_pubkey").distinct())
    last_seen = present.groupBy("vote_pubkey").agg(F.max("snapshot_date").alias("last_seen"))
    income = recent_income(present.select("snapshot_date").distinct(), daily).withColumnRenamed("pubkey", "vote_pubkey")
    rows = (
        present.where(F.col("snapshot_date") < present.agg(F.max("snapshot_date")).scalar())
        .join(last_seen, "vote_pubkey").join(income, ["vote_pubkey", "snapshot_date"], "left").fillna(0.0, ["income_sol"])
    )
    outcome = F.when(F.col("snapshot_date") == F.col("last_seen"), "left").otherwise("stayed")
    counted = rows.groupBy("snapshot_date", outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("validators"), F.count_if(F.col("income_sol") < vote_cost).alias("underwater"), F.avg("income_sol").alias("avg_income_sol")
    )
    return counted.select(
        "snapshot_date", "outcome", "validators", "underwater", (100 * F.col("underwater") / F.col("validators")).alias("pct_underwater"), "avg_income_sol"
    )


# --- jobs over a data folder --------------------------------------------------------------


def _daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return merged_daily_lamports(read_table(spark, data_dir, "block_rewards_archive"), read_table(spark, data_dir, "block_rewards"))


def _prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_history_merge(read_table(spark, data_dir, t) for t in ("price_chart_archive", "price_chart_payloads"))


def _snapshots(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, t) for t in SNAPSHOT_TABLES]


def reward_history_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the merged history, and the number of rewarded validators on each of
    its days."""
    out = warehouse_for(spark, data_dir)
    history = overwrite(reward_history(_daily(spark, data_dir)), f"{out}/reward_history")
    overwrite(history.groupBy("reward_date").agg(F.count(F.lit(1)).alias("validators")), f"{out}/reward_history_validators")
    return history


def price_history_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return overwrite(_prices(spark, data_dir), f"{warehouse_for(spark, data_dir)}/price_history")


def network_history_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return network_history_report(_daily(spark, data_dir), _prices(spark, data_dir), _snapshots(spark, data_dir))


def departure_economics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return departure_economics(_daily(spark, data_dir), _snapshots(spark, data_dir))


# Reference SQL (DuckDB) over tables registered under their own names.
_HISTORY = """
WITH e AS (
  SELECT pubkey, CAST(timezone('UTC', block_timestamp) AS DATE) AS reward_date, lamports, '9' AS source FROM block_rewards
  WHERE reward_type = 'Voting' AND pubkey IS NOT NULL AND block_timestamp IS NOT NULL
  UNION ALL
  SELECT pubkey, CAST(timezone('UTC', block_timestamp) AS DATE), lamports, extract_date FROM block_rewards_archive
  WHERE reward_type = 'Voting' AND pubkey IS NOT NULL AND block_timestamp IS NOT NULL
),
h AS (
  SELECT pubkey, reward_date, count(*) AS reward_events, sum(lamports) / 1e9 AS total_reward_sol
  FROM e WHERE source = (SELECT max(source) FROM e o WHERE o.reward_date = e.reward_date) GROUP BY 1, 2
),
s AS (
  SELECT DISTINCT snapshot_date, vote_pubkey FROM validator_snapshots
  UNION
  SELECT DISTINCT snapshot_date, vote_pubkey FROM validator_snapshot_archive
),
t AS (
  SELECT fetched_at, unnest(CAST(json_extract(body, '$.prices') AS DOUBLE[][])) AS tick
  FROM (SELECT * FROM price_chart_archive UNION ALL SELECT * FROM price_chart_payloads)
  WHERE http_status = 200 AND json_valid(body) AND json_type(body, '$.prices') = 'ARRAY'
),
p AS (
  SELECT CAST(timezone('UTC', epoch_ms(CAST(tick[1] AS BIGINT))) AS DATE) AS price_date, round(tick[2] * 100) / 100 AS sol_price_usd, fetched_at
  FROM t WHERE tick[2] IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY price_date ORDER BY fetched_at DESC, tick[1] DESC, tick[2] DESC) = 1
)
"""

REWARD_HISTORY_MERGE_SQL = _HISTORY + "SELECT * FROM h"

PRICE_HISTORY_MERGE_SQL = _HISTORY + "SELECT * FROM p"

NETWORK_HISTORY_REPORT_SQL = _HISTORY + """,
m AS (SELECT strftime(reward_date, '%Y-%m') AS month, pubkey, sum(total_reward_sol) AS v FROM h GROUP BY 1, 2),
k AS (SELECT month, sum(v) OVER (PARTITION BY month ORDER BY v DESC, pubkey) AS so_far, sum(v) OVER (PARTITION BY month) AS total FROM m)
SELECT month,
       (SELECT count(*) FROM s WHERE snapshot_date = (SELECT max(snapshot_date) FROM s WHERE snapshot_date[1:7] = month) HAVING count(*) > 0) AS closing_validators,
       any_value(total) AS total_reward_sol,
       CASE WHEN any_value(total) > 0 THEN 1 + count(*) FILTER (WHERE so_far * 100 < total * 33) END AS reward_nakamoto,
       (SELECT 100.0 * count(*) FILTER (WHERE total_reward_sol < 1.1) / count(*) FROM h WHERE strftime(reward_date, '%Y-%m') = month) AS pct_underwater,
       (SELECT avg(sol_price_usd) FROM p WHERE strftime(price_date, '%Y-%m') = month) AS avg_price_usd
FROM k GROUP BY month
"""

DEPARTURE_ECONOMICS_SQL = _HISTORY + """,
i AS (
  SELECT s.snapshot_date, vote_pubkey, max(snapshot_date) OVER (PARTITION BY vote_pubkey) AS last_seen,
         coalesce((SELECT avg(total_reward_sol) FROM h WHERE pubkey = vote_pubkey
                     AND reward_date BETWEEN CAST(snapshot_date AS DATE) - 29 AND CAST(snapshot_date AS DATE)), 0) AS income
  FROM s
)
SELECT snapshot_date, CASE WHEN last_seen = snapshot_date THEN 'left' ELSE 'stayed' END AS outcome, count(*) AS validators,
       count(*) FILTER (WHERE income < 1.1) AS underwater, 100.0 * count(*) FILTER (WHERE income < 1.1) / count(*) AS pct_underwater,
       avg(income) AS avg_income_sol
FROM i WHERE snapshot_date < (SELECT max(snapshot_date) FROM s) GROUP BY 1, 2
"""
