"""An idempotent changelog sink for streaming aggregates.

Update-mode aggregations emit, per micro-batch, the new value of every key
the batch touched.  ``ChangelogSink`` writes those rows under the batch id,
replacing whatever an earlier attempt of the same batch wrote, so a replayed
batch never counts twice.  Every ``compact_every`` batches it also stores the
current value of every key as a base, so readers combine the latest base with
the batches after it instead of reading the whole history.  ``current_view``
takes the latest value per key with an aggregate (partial aggregation), so no
key's history is gathered in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

COMPACT_EVERY = 100


class ChangelogSink:
    """``foreachBatch`` target writing one folder per micro-batch, and a
    compacted base every ``compact_every`` batches when the value schema and
    keys are given."""

    def __init__(
        self, path: str, schema: StructType | None = None, keys: Sequence[str] = (), compact_every: int = COMPACT_EVERY
    ):
        self.path = path.rstrip("/")
        self.schema = schema
        self.keys = list(keys)
        self.compact_every = compact_every

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")
        if self.schema is not None and self.keys and batch_id > 0 and batch_id % self.compact_every == 0:
            view = current_view(batch.sparkSession, self.path, self.schema, self.keys, upto=batch_id)
            view.write.mode("overwrite").parquet(f"{self.path}/_base/base_id={batch_id}")


def _read(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return None


def current_view(
    spark: SparkSession, path: str, schema: StructType, keys: Sequence[str], upto: int | None = None
) -> DataFrame:
    """The latest value of every key in a changelog written by
    ``ChangelogSink`` (counting batches up to ``upto`` when given); empty
    before the first batch."""
    values = [f.name for f in schema.fields if f.name not in keys]
    changes = _read(spark, path, StructType(list(schema.fields) + [StructField("batch_id", LongType())]))
    if changes is None:
        return spark.createDataFrame([], schema)
    if upto is not None:
        changes = changes.where(F.col("batch_id") <= upto)
    bases = _read(spark, f"{path}/_base", StructType(list(schema.fields) + [StructField("base_id", LongType())]))
    if bases is not None:
        if upto is not None:
            bases = bases.where(F.col("base_id") <= upto)
        latest = bases.agg(F.max("base_id")).scalar()
        base_rows = bases.where(F.col("base_id") == latest).withColumnRenamed("base_id", "batch_id")
        changes = base_rows.unionByName(changes.where(F.col("batch_id") > F.coalesce(latest, F.lit(-1))))
    newest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return newest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])
