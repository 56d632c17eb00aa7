"""Exact search for the vectors with the largest inner products.

Candidates are dealt into shards, and each shard is searched through a tree of
nested balls.  The largest inner product that a ball can hold follows from its
centre and radius, so a query enters the more promising ball first and leaves
out those that can't beat the k-th score it already has.  The first shard is
searched ahead of the others; the k-th scores found there are shared with all
of them.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rewardscope.llm.vectors import finite, whole_numbers
from rewardscope.sources.sinks import store_once
from rewardscope.sources.tables import table_path

SCALE = 256
#: Rows that one task searches, and queries that it answers, at most.
TOGETHER = 1 << 17
#: Balls of at most so many vectors aren't divided further.
LEAF = 1024
#: Queries of a task that go through the tree at once.
AT_ONCE = 4096


@dataclass
class Ball:
    """The vectors in rows ``start`` to ``end`` of a shard."""

    start: int
    end: int
    centre: np.ndarray
    radius: float
    least_id: int
    halves: tuple[Ball, Ball] | None = None

    def bound(self, queries: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """A whole number that no inner product with a vector inside exceeds."""
        rounding = 1e-9 * (self.radius + np.linalg.norm(self.centre))
        return np.floor(queries @ self.centre + norms * (self.radius + rounding))


class Shard:
    """Vectors arranged so that every ball is one slice of rows."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        self.ids, self.rows = ids.copy(), rows.copy()
        self.top = self._ball(0, len(ids)) if len(ids) else None

    def _ball(self, start: int, end: int) -> Ball:
        rows = self.rows[start:end]
        centre = rows.mean(axis=0)
        apart = np.linalg.norm(rows - centre, axis=1)
        ball = Ball(start, end, centre, float(apart.max()), int(self.ids[start:end].min()))
        if end - start > LEAF:
            # Halves along the line between two vectors that lie far apart.
            one = rows[apart.argmax()]
            other = rows[np.linalg.norm(rows - one, axis=1).argmax()]
            order = np.argpartition(rows @ (other - one), len(rows) // 2)
            self.rows[start:end], self.ids[start:end] = rows[order], self.ids[start:end][order]
            middle = start + len(rows) // 2
            ball.halves = self._ball(start, middle), self._ball(middle, end)
        return ball


class Search:
    """The best ``k`` candidates of some queries, best first."""

    def __init__(self, shard: Shard, ids: np.ndarray, queries: np.ndarray, floor: np.ndarray, floor_id: np.ndarray, k: int):
        self.shard, self.query_ids, self.queries, self.k = shard, ids, queries, k
        self.norms = np.linalg.norm(queries, axis=1)
        self.floor, self.floor_id = floor.copy(), floor_id.copy()
        self.scores = np.full((len(ids), k), -np.inf, queries.dtype)
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max)
        if shard.top:
            self.visit(shard.top, np.arange(len(ids)))

    def visit(self, ball: Ball, asking: np.ndarray) -> None:
        bound = ball.bound(self.queries[asking], self.norms[asking])
        floor = self.floor[asking]
        # At the k-th score itself, only a smaller id can still get in.
        asking = asking[(bound > floor) | ((bound == floor) & (ball.least_id < self.floor_id[asking]))]
        if not len(asking):
            return
        if not ball.halves:
            self.offer(ball, asking)
            return
        left, right = ball.halves
        queries, norms = self.queries[asking], self.norms[asking]
        left_first = left.bound(queries, norms) >= right.bound(queries, norms)
        self.visit(left, asking[left_first])
        self.visit(right, asking)
        self.visit(left, asking[~left_first])

    def offer(self, ball: Ball, asking: np.ndarray) -> None:
        """Score all vectors of a ball and keep the best ``k`` of each query."""
        ids = self.shard.ids[ball.start : ball.end]
        scores = self.queries[asking] @ self.shard.rows[ball.start : ball.end].T
        scores[self.query_ids[asking][:, None] == ids] = -np.inf
        least = self.floor[asking]
        if len(ids) > self.k:
            least = np.maximum(least, np.partition(scores, -self.k, axis=1)[:, -self.k])
        query, place = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
        query = np.r_[np.repeat(np.arange(len(asking)), self.k), query]
        score = np.r_[self.scores[asking].ravel(), scores[query[len(asking) * self.k :], place]]
        found = np.r_[self.found[asking].ravel(), ids[place]]
        order = np.lexsort((found, -score, query))
        starts = np.searchsorted(query[order], np.arange(len(asking)))
        best = order[starts[:, None] + np.arange(self.k)]
        self.scores[asking], self.found[asking] = score[best], found[best]
        last, last_id = self.scores[asking, -1], self.found[asking, -1]
        better = (last > self.floor[asking]) | ((last == self.floor[asking]) & (last_id < self.floor_id[asking]))
        self.floor[asking[better]], self.floor_id[asking[better]] = last[better], last_id[better]


def _search_shard(candidates: pa.Table, queries: pa.Table, scale: int, size: int, k: int) -> pa.Table:
    """The best of one shard for each query, as lists of scores and ids."""
    rows = whole_numbers(candidates.column("vector").combine_chunks(), scale, size)
    parts = []
    longest = math.sqrt(float((rows**2).sum(axis=1).max(initial=0)))
    shard = Shard(candidates.column("id").to_numpy(), rows)
    for at in range(0, max(queries.num_rows, 1), AT_ONCE):
        part = queries.slice(at, AT_ONCE)
        asked = whole_numbers(part.column("vector").combine_chunks(), scale, size)
        # Doubles hold whole numbers up to 2**53 exactly, long doubles up to 2**64.
        largest = longest * math.sqrt(float((asked**2).sum(axis=1).max(initial=0)))
        if largest >= 2**63:
            raise ValueError("an inner product doesn't fit in a long")
        asked = asked.astype(np.float64 if largest < 2**53 else np.longdouble)
        floor = part.column("floor").to_numpy().astype(asked.dtype)
        floor[part.column("floor_id").is_null().to_numpy()] = -np.inf
        floor_id = part.column("floor_id").fill_null(np.iinfo(np.int64).max).to_numpy()
        search = Search(shard, part.column("query_id").to_numpy(), asked, floor, floor_id, k)
        hits = [np.isfinite(s) for s in search.scores]
        part = part.select(["query_id", "vector"])
        part = part.append_column("scores", pa.array([s[h].astype(np.int64) for s, h in zip(search.scores, hits, strict=True)], pa.list_(pa.int64())))
        parts.append(part.append_column("ids", pa.array([f[h] for f, h in zip(search.found, hits, strict=True)], pa.list_(pa.int64()))))
    return pa.concat_tables(parts)


def top_products(
    vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = SCALE, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """For each row of ``queries``, the ``k`` rows of ``vectors`` with the largest
    inner products of floor(scale * x): ``query_id``, ``rank``, ``vec_id``,
    ``score``.  Ties go to the smaller id, and a row isn't compared with its own id.

    Rows with a null key, and null vectors or those with a component that is
    null or not finite, take no part.  A shorter vector counts as if zeros followed.
    Repeated candidates count each time, a repeated query id once.
    """
    spark = vectors.sparkSession
    usable = F.col(key).isNotNull() & finite(vector)
    named = [F.col(key).cast("long").alias("id"), F.col(vector).alias("vector")]
    candidates = vectors.where(usable).select(*named)
    asked = queries.where(usable).select(*named).groupBy(F.col("id").alias("query_id")).agg(F.min("vector").alias("vector"))
    asked = store_once(asked)
    size, rows = candidates.agg(F.coalesce(F.max(F.size("vector")), F.lit(0)), F.count(F.lit(1))).first()
    size = max(size, asked.agg(F.max(F.size("vector"))).first()[0] or 0)
    shards = max(spark.sparkContext.defaultParallelism, math.ceil(rows / TOGETHER))
    blocks = math.ceil(asked.count() / TOGETHER)

    # Dealt by position, so that neither repeated ids nor repeated vectors gather in a shard.
    dealt = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(shards)).cast("int")
    candidates = store_once(candidates.withColumn("shard", dealt))

    def search(candidates: DataFrame, queries: DataFrame) -> DataFrame:
        element = dict(candidates.dtypes)["vector"]
        return candidates.groupBy("shard", "block").cogroup(queries.groupBy("shard", "block")).applyInArrow(
            lambda c, q: _search_shard(c, q, scale, size, k), f"query_id long, vector {element}, scores array<long>, ids array<long>"
        )

    def each(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(max(n, 1) - 1)))

    def block(n: int):
        return F.pmod(F.xxhash64("query_id"), F.lit(max(n, 1))).cast("int").alias("block")

    # The first shard is small; it meets the queries in many blocks.
    many = max(shards, blocks)
    unknown = [F.lit(None).cast("long").alias("floor"), F.lit(None).cast("long").alias("floor_id")]
    first = store_once(search(
        candidates.where("shard = 0").select("*", each(many).alias("block")),
        asked.select("*", F.lit(0).alias("shard"), block(many), *unknown),
    ))
    # A full list's last entry is what candidates of other shards have to beat.
    full = F.size("ids") == k
    floors = [F.when(full, F.element_at("scores", -1)).alias("floor"), F.when(full, F.element_at("ids", -1)).alias("floor_id")]
    others = F.explode(F.sequence(F.lit(1), F.lit(shards - 1))) if shards > 1 else F.explode(F.array().cast("array<int>"))
    rest = search(
        candidates.where("shard > 0").select("*", each(blocks).alias("block")),
        first.select("query_id", "vector", others.alias("shard"), block(blocks), *floors),
    )
    hits = first.unionByName(rest).select("query_id", F.inline(F.arrays_zip("scores", "ids")))
    best = Window.partitionBy("query_id").orderBy(F.desc("scores"), "ids")
    ranked = hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("ids").alias("vec_id"), F.col("scores").alias("score"))


def top_products_job(spark, data_dir: str) -> DataFrame:
    """The 5 best matches of every 50th embedding among all others."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    return top_products(vectors, vectors.where("vec_id % 50 = 0"))
