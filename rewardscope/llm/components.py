"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewardscope.sources.sinks import store_once


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest id that each linked id can reach.

    ``links`` has columns ``a`` and ``b`` in either direction; the result has
    one row per id that is not the smallest of its component: ``node`` and
    ``component``.  Every pass moves the links of a component towards its
    smallest id (first those of larger neighbours, then those of smaller ones),
    so long chains shrink by a multiple each time.  Passes are stored, and only
    a row count and a checksum come back to the driver.
    """
    ends = [F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")]
    stars = store_once(links.where(F.col("a") != F.col("b")).select(*ends).distinct())
    state = _checksum(stars)
    while state["links"]:
        both = stars.unionByName(stars.select(F.col("low").alias("node"), F.col("node").alias("low")))
        lowest = both.groupBy("node").agg(F.min("low").alias("lowest"))
        raised = (
            both.join(lowest, "node")
            .where(F.col("low") > F.col("node"))
            .select(F.col("low").alias("node"), F.least("lowest", "node").alias("low"))
            .distinct()
        )
        lowest = raised.groupBy("node").agg(F.min("low").alias("lowest"))
        settled = (
            raised.join(lowest, "node")
            .select(F.when(F.col("low") == F.col("lowest"), F.col("node")).otherwise(F.col("low")).alias("node"), F.col("lowest").alias("low"))
            .unionByName(lowest.select("node", F.col("lowest").alias("low")))
            .distinct()
        )
        stars = store_once(settled)
        previous, state = state, _checksum(stars)
        if state == previous:
            break
    return stars.select("node", F.col("low").alias("component"))


def _checksum(links: DataFrame):
    mixed = F.xxhash64("node", "low").cast("decimal(20,0)")
    return links.agg(F.count(F.lit(1)).alias("links"), F.sum(mixed).alias("sum")).first()
