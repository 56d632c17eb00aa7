"""Centroid clustering of embeddings in exact whole numbers.

Components are scaled and floored to integers, so only few different values
occur in a dimension.  In every round each task tabulates, per dimension, the
squared difference between each occurring value and each centroid; the distance
of a vector is then the sum of its entries in these tables.  Every step is exact,
so the clusters don't depend on how the vectors are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewardscope.llm.vectors import finite, whole_numbers
from rewardscope.sources.sinks import store_once
from rewardscope.sources.tables import table_path

CLUSTERS = 16
ROUNDS = 3
SIZE = 64
SCALE = 64
#: Larger components could make a squared distance overflow.
LARGEST = 1 << 27


def _integers(vectors: pa.Array, scale: int, size: int) -> np.ndarray:
    rows = whole_numbers(vectors, scale, size)
    if rows.size and np.abs(rows).max() > LARGEST:
        raise ValueError(f"a component is beyond {LARGEST // scale}: its squared distances don't fit in a long")
    return rows.astype(np.int64)


def nearest(rows: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each row (the smaller one on ties) and
    the squared distance to it."""
    distances = np.zeros((len(rows), len(centroids)), np.int64)
    for column, of_centroids in zip(rows.T, centroids.T, strict=True):
        values, place = np.unique(column, return_inverse=True)
        table = (values[:, None] - of_centroids) ** 2
        distances += table[place]
    return distances.argmin(axis=1), distances.min(axis=1)


def first_centroids(vectors: DataFrame, key: str, vector: str, clusters: int, scale: int, size: int, seed: int) -> np.ndarray:
    """The vectors whose keys have the smallest hashes: a choice at random that
    every run repeats."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    chosen = vectors.select(vector, drawn.alias("_drawn")).orderBy("_drawn", vector).limit(clusters).select(vector).toArrow()
    return _integers(chosen.column(0).combine_chunks(), scale, size)


def moved(vectors: DataFrame, centroids: np.ndarray, scale: int) -> np.ndarray:
    """Centroids after one round: the floored mean of the vectors nearest to
    each.  One without vectors stays.

    Tasks hand on one sum per centroid and dimension, and as many come back.
    """
    clusters, size = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros((clusters, size), np.int64), np.zeros(clusters, np.int64)
        for batch in batches:
            rows = _integers(batch.column(0), scale, size)
            if not len(rows):
                continue
            cluster, _ = nearest(rows, centroids)
            order = np.argsort(cluster, kind="stable")
            found, starts = np.unique(cluster[order], return_index=True)
            totals[found] += np.add.reduceat(rows[order], starts)
            counts += np.bincount(cluster, minlength=clusters)
        used = np.flatnonzero(counts)
        sums = pa.array(list(totals[used]), pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(counts[used]), sums], ["cluster", "n", "totals"])

    partial = vectors.mapInArrow(add_up, "cluster int, n long, totals array<long>")
    whole = partial.select("cluster", "n", F.posexplode("totals")).groupBy("cluster", "pos").agg(
        F.sum("n").alias("n"), F.sum(F.col("col").cast("decimal(38,0)")).alias("total")
    )
    after = centroids.copy()
    for cluster, place, n, total in whole.collect():
        after[cluster, place] = int(total) // n
    return after


def cluster_vectors(
    vectors: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    clusters: int = CLUSTERS,
    rounds: int = ROUNDS,
    size: int = SIZE,
    scale: int = SCALE,
    seed: int = 1,
) -> DataFrame:
    """The cluster of every vector with exactly ``size`` finite components;
    others get no row.

    Columns: ``key``, ``cluster``, ``distance`` (squared, to its centroid),
    ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and
    over all), ``centroid_sha256`` (of the centroid's components joined by
    commas).  Repeated rows count each time, a null key stays null, fewer vectors
    than ``clusters`` make fewer clusters, and no vectors an empty result.
    The driver holds ``clusters`` x ``size`` numbers and no vectors but the first
    centroids.
    """
    kept = vectors.select(key, vector).where((F.size(vector) == size) & finite(vector))
    centroids = first_centroids(kept, key, vector, clusters, scale, size, seed)
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved(kept.select(vector), centroids, scale)

    @F.arrow_udf("struct<cluster: int, distance: long>")
    def assign(column: pa.Array) -> pa.Array:
        cluster, distance = nearest(_integers(column, scale, size), centroids)
        return pa.StructArray.from_arrays([pa.array(cluster, pa.int32()), pa.array(distance)], ["cluster", "distance"])

    if not len(centroids):
        kept = kept.limit(0)
    assigned = store_once(kept.select(key, assign(vector).alias("_to")).select(key, "_to.*"))
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    named = vectors.sparkSession.createDataFrame(list(enumerate(digests)), "cluster int, centroid_sha256 string")
    per_cluster = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).join(named, "cluster")
    # One row per cluster.
    joined = assigned.join(F.broadcast(per_cluster), "cluster").withColumn("inertia", assigned.agg(F.sum("distance")).scalar())
    return joined.select(key, "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def clusters_job(spark, data_dir: str) -> DataFrame:
    """Clusters of all embeddings."""
    return cluster_vectors(spark.read.parquet(table_path(data_dir, "embeddings")))
