"""Incremental daily block counts per leader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from rewardscope.functions.columns import utc_date
from rewardscope.sources.sinks import warehouse_for
from rewardscope.streaming.changelog import COMPACT_EVERY, ChangelogSink, current_view
from rewardscope.streaming.sources import run_available, table_stream

LEADER_COUNTS = StructType(
    [
        StructField("block_date", DateType()),
        StructField("leader", StringType()),
        StructField("blocks", LongType()),
    ]
)


def leader_day_counts(stream: DataFrame, late_limit: str | None = None) -> DataFrame:
    """Streaming block count per (UTC day, leader); rows without a leader or
    a timestamp are left out, repeated rows count each time.

    With ``late_limit`` the counts run over one-day event-time windows under a
    watermark, so rows later than the limit are dropped and closed days leave
    the state; without it every row counts.
    """
    rows = stream.where(F.col("leader").isNotNull() & F.col("block_timestamp").isNotNull())
    if late_limit is None:
        return rows.groupBy(utc_date("block_timestamp").alias("block_date"), "leader").agg(
            F.count(F.lit(1)).alias("blocks")
        )
    return (
        rows.withWatermark("block_timestamp", late_limit)
        .groupBy(F.window("block_timestamp", "1 day").alias("_day"), "leader")
        .agg(F.count(F.lit(1)).alias("blocks"))
        .select(utc_date("_day.start").alias("block_date"), "leader", "blocks")
    )


def keep_leader_counts_current(
    stream: DataFrame,
    changelog: str,
    checkpoint: str,
    every: str | None = None,
    late_limit: str | None = None,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery | None:
    """Maintain daily leader counts as block rows stream in; a late row
    updates its own day."""
    sink = ChangelogSink(changelog, LEADER_COUNTS, ["block_date", "leader"], compact_every)
    writer = leader_day_counts(stream, late_limit).writeStream.outputMode("update").foreachBatch(sink)
    return run_available(writer, checkpoint, every=every)


def leader_counts_view(spark: SparkSession, changelog: str) -> DataFrame:
    return current_view(spark, changelog, LEADER_COUNTS, ["block_date", "leader"])


def stream_block_leader_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    base = f"{warehouse_for(spark, data_dir)}/streams/stream_block_leader_counts"
    keep_leader_counts_current(table_stream(spark, data_dir, "blocks"), f"{base}/changelog", f"{base}/checkpoint")
    return leader_counts_view(spark, f"{base}/changelog")


# Reference SQL (DuckDB) over tables registered under their own names.
STREAM_BLOCK_LEADER_COUNTS_SQL = """
SELECT CAST(timezone('UTC', block_timestamp) AS DATE) AS block_date, leader, COUNT(*) AS blocks
FROM blocks WHERE leader IS NOT NULL AND block_timestamp IS NOT NULL GROUP BY 1, 2
"""
