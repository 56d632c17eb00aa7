"""Reading the input tables under their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rewardscope.sources.schemas import TABLES


def table_path(root: str, name: str) -> str:
    """Location of a named input table under ``root`` (one Parquet dataset each)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read an input table with its declared schema; nothing is inferred.

    Parquet scans prune to the columns a job uses and take its filters, so a
    job that reads three columns of the reward events reads only those.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


class Tables:
    """The input tables of one data folder, read lazily by name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
