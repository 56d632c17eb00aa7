"""Flattening MEV pages as payloads land.

Each micro-batch appends its payload rows to a landed table partitioned by
epoch and batch id (a replayed batch replaces its own partitions), then
re-derives only the epochs that the batch touched: their counted pages are
read from the landed table, pruned to those epochs' partitions, each epoch is
assessed whole, and the epoch partitions of the check and row tables are
replaced.  A page fetched again later repairs its epoch on the next batch; an
epoch that turns bad is hidden by its check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rewardscope.plans.mev import attach_network_totals, check_and_flatten
from rewardscope.sources.schemas import JITO_MEV, MEV_EPOCH_PAYLOADS
from rewardscope.sources.sinks import has_data, read_back, replace_partitions, warehouse_for
from rewardscope.sources.tables import read_table
from rewardscope.streaming.sources import run_available, table_stream


class EpochRebuild:
    """``foreachBatch`` target: land the batch, rebuild the epochs it touched."""

    def __init__(self, out_dir: str):
        self.out = out_dir.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        landed_path = f"{self.out}/landed"
        # Landed pages are partitioned by epoch and batch; a replayed batch
        # replaces exactly the partitions it wrote before.
        stamped = batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        replace_partitions(stamped, landed_path, ["epoch", "batch_id"])
        touched = batch.select("epoch").distinct()
        if touched.isEmpty():
            return
        # Partition pruning on the touched epochs: only their pages are read.
        landed = read_back(spark, landed_path, MEV_EPOCH_PAYLOADS).join(F.broadcast(touched), "epoch", "left_semi")
        checks, rows = check_and_flatten(landed)
        replace_partitions(checks.select("reason", "epoch"), f"{self.out}/checks", ["epoch"])
        if not rows.isEmpty():
            replace_partitions(rows.repartitionByRange("epoch", "vote_account"), f"{self.out}/rows", ["epoch"])


def flatten_mev_stream(
    stream: DataFrame, out_dir: str, checkpoint: str, every: str | None = None
) -> StreamingQuery | None:
    """Flatten MEV pages as they land (all landed so far, or continuously
    with ``every``)."""
    return run_available(stream.writeStream.foreachBatch(EpochRebuild(out_dir)), checkpoint, every=every)


def flattened_mev_view(spark: SparkSession, out_dir: str, network: DataFrame) -> DataFrame:
    """Rows of every epoch whose latest check is good, with the network totals
    known now: a total that lands after its pages shows at the next read."""
    if not has_data(spark, f"{out_dir}/rows"):
        return spark.createDataFrame([], JITO_MEV)
    checks = spark.read.parquet(f"{out_dir}/checks")
    good = checks.where(F.col("reason").isNull()).select("epoch")
    stored = StructType([f for f in JITO_MEV.fields if not f.name.startswith("total_network_mev")])
    rows = read_back(spark, f"{out_dir}/rows", stored).join(F.broadcast(good), "epoch", "left_semi")
    return attach_network_totals(rows, network).select(*JITO_MEV.fieldNames())


def mev_payload_stream_flatten_job(spark: SparkSession, data_dir: str) -> DataFrame:
    base = f"{warehouse_for(spark, data_dir)}/streams/mev_payload_stream_flatten"
    network = read_table(spark, data_dir, "network_mev_payloads")
    flatten_mev_stream(table_stream(spark, data_dir, "mev_epoch_payloads"), f"{base}/out", f"{base}/checkpoint")
    return flattened_mev_view(spark, f"{base}/out", network)
