"""Quality classifier: naive Bayes weights under a linear support vector machine.

A text is the set of hashed n-grams it holds.  Each n-gram is scaled by how
much more often good texts hold it than poor ones (its log-count ratio), and a
linear model with hinge loss is fitted on these features by dual coordinate
descent.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rewardscope.sources.sinks import store_once
from rewardscope.sources.tables import table_path

#: Slots for hashed n-grams.
SLOTS = 1 << 17
#: The model learns from at most so many labelled texts.
TRAINING_ROWS = 6000
_MIX = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)


def features(text: str | None) -> np.ndarray:
    """Slots of the n-grams in a text, each once.

    Two kinds: one to three neighbouring bytes, and three neighbouring words
    written as how far back each one last stood, which shows repetition in any
    language.
    """
    data = (text or "").encode("utf-8", "surrogatepass")
    octets = np.frombuffer(data, np.uint8).astype(np.uint32)
    seen = np.zeros(SLOTS, bool)
    hashed = np.full(len(octets), 1, np.uint32)
    for n, mix in enumerate(_MIX):
        hashed = hashed[: len(octets) - n] * np.uint32(mix) + octets[n:] + np.uint32(n)
        seen[(hashed ^ (hashed >> np.uint32(15))) % SLOTS] = True
    last: dict[bytes, int] = {}
    back = []
    for i, word in enumerate(data.split()):
        back.append(i - last.get(word, -1_000_000))
        last[word] = i
    if len(back) > 2:
        # 1, 2, 3-4, 5-8, ... words back; never before: 20
        steps = np.ceil(np.log2(np.minimum(np.array(back), 1 << 20))).astype(np.int64)
        seen[((steps[:-2] * 21 + steps[1:-1]) * 21 + steps[2:]) * 7919 % SLOTS] = True
    return np.flatnonzero(seen).astype(np.int32)


@dataclass(frozen=True)
class QualityModel:
    """``score = 1 / (1 + exp(-(slope * margin + offset)))``, where the margin is
    the mean weight of a text's n-grams times the root of their number."""

    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def margin(self, slots: np.ndarray) -> float:
        return float(self.weights[slots].sum()) / math.sqrt(max(len(slots), 1)) + self.bias

    def score(self, slots: np.ndarray) -> float:
        z = self.slope * self.margin(slots) + self.offset
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, z))))


def fit(texts: list[np.ndarray], good: np.ndarray, cost: float = 1.0, passes: int = 15, seed: int = 7) -> QualityModel:
    """Fit on the slots of each text and whether it is good.

    With labels of one class, or none, every text scores its share of good ones
    (0.5 without labels).
    """
    share = (good.sum() + 1) / (len(good) + 2)
    if not 0 < good.sum() < len(good):
        return QualityModel(np.zeros(SLOTS, np.float32), 0.0, 0.0, math.log(share / (1 - share)))
    counts = np.ones((2, SLOTS))
    for slots, label in zip(texts, good, strict=True):
        counts[int(label), slots] += 1
    ratio = np.log(counts[1] / (good.sum() + 2)) - np.log(counts[0] / ((~good).sum() + 2))

    # Dual coordinate descent: one multiplier per text, between 0 and its class's cost.
    rows = [ratio[s] / math.sqrt(max(len(s), 1)) for s in texts]
    squares = np.array([r @ r + 1 for r in rows])
    limit = np.where(good, cost * len(good) / (2 * good.sum()), cost * len(good) / (2 * (~good).sum()))
    sign = np.where(good, 1.0, -1.0)
    weights, bias, dual = np.zeros(SLOTS), 0.0, np.zeros(len(rows))
    order = np.random.default_rng(seed)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            gradient = sign[i] * (weights[texts[i]] @ rows[i] + bias) - 1
            moved = min(max(dual[i] - gradient / squares[i], 0.0), limit[i]) - dual[i]
            if moved:
                dual[i] += moved
                weights[texts[i]] += moved * sign[i] * rows[i]
                bias += moved * sign[i]
    model = QualityModel((weights * ratio).astype(np.float32), float(bias), 1.0, 0.0)
    return _calibrated(model, np.array([model.margin(s) for s in texts]), good)


def _calibrated(model: QualityModel, margins: np.ndarray, good: np.ndarray) -> QualityModel:
    """Slope of the score by likelihood; a margin of 0 stays at 0.5."""
    sign = np.where(good, 1.0, -1.0)
    loss = {s: np.logaddexp(0, -s * sign * margins).mean() for s in (0.5, 1, 2, 3, 4, 6)}
    return QualityModel(model.weights, model.bias, min(loss, key=loss.get), 0.0)


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def _features(texts: pa.Array) -> pa.Array:
    return pa.array([features(t.as_py()) for t in texts], pa.list_(pa.int32()))


def train(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "quality", rows: int = TRAINING_ROWS) -> QualityModel:
    """Fit on the documents that ``labels`` marks as 1 (good) or 0.

    Learns from at most ``rows`` different texts, half of each class, those
    with the smallest hashes.  Only hashes meet the labels, and only the
    features of the chosen texts come to the driver.
    """
    marks = labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("key"), (F.col(label) == 1).alias("good"))
    hashed = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("hash"))
    known = hashed.join(marks, "key").select("good", "hash").distinct()
    halves = [known.where(F.col("good") == side).orderBy("hash").limit(rows // 2) for side in (True, False)]
    chosen = store_once(halves[0].unionByName(halves[1]))
    texts = docs.select(F.col(text).alias("text"), F.xxhash64(text).alias("hash")).join(F.broadcast(chosen), "hash").dropDuplicates(["hash", "good"])
    sample = texts.select(_features("text").alias("slots"), "good").toArrow()
    good = np.array(sample.column("good").to_pylist(), bool)
    return fit([s.values.to_numpy() for s in sample.column("slots")], good)


def quality_score(text: Column, model: QualityModel) -> Column:
    """Probability-like score of each text; null and empty texts get one too."""

    @F.arrow_udf("double")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(features(t.as_py())) for t in texts], pa.float64())

    return of(text)


def quality_scores_job(spark, data_dir: str) -> DataFrame:
    """Quality score of every document; a third of them, by the checksum of
    their id, is held out from learning."""
    docs, labels = (spark.read.parquet(table_path(data_dir, t)) for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = train(docs.where(~held_out), labels)
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
