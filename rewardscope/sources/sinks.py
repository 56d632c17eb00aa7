"""Writing result tables and reading them back.

Tables live under a warehouse folder on shared storage.  Its root is the
session setting ``rewardscope.warehouse.dir`` or, when that is unset, a folder
inside the cluster's ``spark.checkpoint.dir``; there is no machine-local
fallback, because executors on other hosts must see the same files.  Each data
folder gets its own sub-folder, so results of different inputs never mix.

Every write replaces what it owns, so rerunning a step after a failure leaves
one copy of each row.  A whole table is replaced by writing a new version beside
the old one: readers see the latest version whose write has committed, a failed
write changes nothing, and results read from an older version stay readable.
Old versions are kept; whoever runs the warehouse decides when to delete them.
"""

from __future__ import annotations

import hashlib
import os
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rewardscope import __version__

WAREHOUSE_CONF = "rewardscope.warehouse.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from the session."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared folder for results: set spark.checkpoint.dir or " + WAREHOUSE_CONF + " on the session"
        )
    return root.rstrip("/")


def warehouse_root(spark: SparkSession) -> str:
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    return configured.rstrip("/") if configured else f"{checkpoint_root(spark)}/rewardscope"


def warehouse_for(spark: SparkSession, data_dir: str) -> str:
    """Result folder for the tables derived from one input folder.

    The library version is part of the path, so tables, stream checkpoints
    and step markers written by another version are never picked up.
    """
    absolute = data_dir if "://" in data_dir else os.path.abspath(data_dir)
    digest = hashlib.sha1(absolute.encode()).hexdigest()[:12]
    name = os.path.basename(absolute.rstrip("/")) or "data"
    return f"{warehouse_root(spark)}/v{__version__}/{name}-{digest}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared checkpoint folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def store_once(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a new Parquet folder under the shared
    checkpoint folder and continue from the stored copy.

    Later steps read only the columns they use, a lost executor re-reads the
    copy instead of recomputing the plan, and every call gets its own folder,
    so concurrent or repeated jobs never see each other's rows.
    """
    path = f"{checkpoint_root(df.sparkSession)}/rewardscope-stored/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def owned_path(spark: SparkSession, path: str) -> str:
    """``path`` if it lies inside the warehouse folder, where every table was
    written by this library; anything else is refused, so replacing a table
    can never remove data the library did not write."""
    root = warehouse_root(spark) + "/"
    if not path.startswith(root):
        raise ValueError(f"refusing to replace {path}: tables are only replaced inside {root}")
    return path


def current_version(spark: SparkSession, path: str) -> str:
    """Folder of the latest committed version of the table at ``path``;
    ``path`` itself for a table that was written without versions."""
    committed = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/version-*/_SUCCESS")
    found = committed.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(committed)
    return max((f.getPath().getParent().toString() for f in found), default=path)


def new_version(spark: SparkSession, path: str) -> str:
    """A new folder for the next version of the table or files at ``path``, which
    lies inside the warehouse folder."""
    return f"{owned_path(spark, path)}/version-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def overwrite(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Make ``df`` the current version of the table at ``path`` (inside the
    warehouse folder) and return it as read back."""
    version = new_version(df.sparkSession, path)
    df.write.partitionBy(*partition_by or []).parquet(version)
    return df.sparkSession.read.schema(df.schema).parquet(version).select(*df.columns)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> DataFrame:
    """Write ``df`` into the current version of the partitioned table at
    ``path``, replacing only the partitions that ``df`` holds rows for.  ``path``
    lies inside the warehouse folder."""
    owned_path(df.sparkSession, path)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(current_version(df.sparkSession, path))
    )
    return read_back(df.sparkSession, path, df.schema)


def read_back(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a written table under its declared schema, columns in schema order.

    Partition columns keep their declared type (a ``yyyy-MM-dd`` text stays
    text instead of being inferred as a date).
    """
    return spark.read.schema(schema).parquet(current_version(spark, path)).select(*schema.fieldNames())


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a finished table exists at ``path``: Spark writes its success
    marker only after every file of the write is committed, so a write that
    was stopped half-way does not count."""
    try:
        spark.read.text(f"{current_version(spark, path)}/_SUCCESS").schema
    except AnalysisException:
        return False
    return True


def has_data(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet dataset (possibly written partition by partition)
    exists at ``path``."""
    try:
        spark.read.parquet(path).schema
    except AnalysisException:
        return False
    return True
