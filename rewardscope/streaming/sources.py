"""Streaming sources and the run helper shared by the incremental jobs.

Inputs arrive as Parquet files in a landing folder and are read under the
declared schema.  Progress (which files were read, the aggregation state and
which micro-batches were committed) lives in the query's checkpoint folder on
shared storage, so a stopped job started again resumes where it stopped and a
micro-batch that is replayed after a failure rewrites exactly what it wrote
before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rewardscope.sources.schemas import TABLES
from rewardscope.sources.tables import table_path


def landing_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Files of table ``name`` as they land in ``folder`` (any file names)."""
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The files of an input table as a stream, be it one file or a folder of
    part files that more are added to.

    The path is given as a pattern: Spark takes a plain path for a folder."""
    return landing_stream(spark, f"{table_path(root, name)[:-1]}[t]", name, max_files_per_trigger)


def run_available(
    writer: DataStreamWriter, checkpoint: str, sink: str | None = None, every: str | None = None
) -> StreamingQuery | None:
    """Run a streaming write from its checkpoint.

    Without ``every``, process everything that has landed so far, in as many
    micro-batches as the source allows, then stop; starting again later picks
    up new files.  With ``every`` (such as ``"1 minute"``), start a query that
    keeps running with that trigger interval and return it.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    query = writer.start(sink) if sink else writer.start()
    if every:
        return query
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
    return None
