"""Language of a text by rank-order profiles.

A profile lists the most frequent letter n-grams of a language in order.  A
document's own list is compared to each profile: every n-gram costs as many
points as it is out of place, or the profile's length if it is missing there.
The language with the fewest points wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rewardscope.sources.sinks import store_once
from rewardscope.sources.tables import table_path

PROFILE_NGRAMS = 400
#: Profiles are learned from at most so many texts of each language.
TEXTS_PER_LANGUAGE = 1000
#: Parts in which the texts of a language are searched for the smallest hashes.
SHARES = 64
UNKNOWN = "und"
_SPACE = 32


@cache
def _letters() -> np.ndarray:
    """For every code point, itself if it is a letter, else a space."""
    return np.array([c if chr(c).isalpha() else _SPACE for c in range(0x110000)], np.int64)


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """N-grams of one to three letters and how often each occurs.

    An n-gram is a number with 21 bits for each letter.  Words start and end
    with a space; letter case doesn't matter.  A text without letters has none.
    """
    codes = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = _letters()[codes]
    gap = letters == _SPACE
    pairs = (letters[:-1] << 21) | letters[1:]
    triples = (pairs[:-1] << 21) | letters[2:]
    grams = np.concatenate([letters[~gap], pairs[~(gap[:-1] & gap[1:])], triples[~gap[1:-1]]])
    grams.sort()
    starts = np.flatnonzero(np.r_[True, grams[1:] != grams[:-1]]) if len(grams) else grams
    return grams[starts], np.diff(np.r_[starts, len(grams)])


def most_frequent(grams: np.ndarray, counts: np.ndarray, size: int = PROFILE_NGRAMS) -> np.ndarray:
    """The ``size`` most frequent n-grams in order; equal counts by n-gram."""
    return grams[np.lexsort((grams, -counts))[:size]]


@dataclass(frozen=True)
class Profiles:
    """``places[i, j]``: where language ``i`` has n-gram ``grams[j]``; the last
    column stands for n-grams in no profile."""

    languages: list[str]
    grams: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, ranked: dict[str, list[int]]) -> Profiles:
        languages = sorted(ranked)
        grams = np.array(sorted({g for order in ranked.values() for g in order}), np.int64)
        places = np.full((len(languages), len(grams) + 1), PROFILE_NGRAMS)
        for i, language in enumerate(languages):
            order = np.array(ranked[language], np.int64)
            places[i, np.searchsorted(grams, order)] = np.arange(len(order))
        return cls(languages, grams, places)

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and a score: the runner-up's share of both distances, 0.5
        for a tie and 1 for a perfect match.  ``und`` without letters."""
        own = most_frequent(*ngram_counts(text))
        if not len(own) or not self.languages:
            return UNKNOWN, 0.0
        at = np.minimum(np.searchsorted(self.grams, own), len(self.grams) - 1)
        at = np.where(self.grams[at] == own, at, len(self.grams))
        there = self.places[:, at]
        distance = np.where(there < PROFILE_NGRAMS, np.abs(there - np.arange(len(own))), PROFILE_NGRAMS).sum(axis=1)
        first, *others = np.argsort(distance, kind="stable")[:2]
        if not others:
            return self.languages[first], 1.0
        best, second = int(distance[first]), int(distance[others[0]])
        return self.languages[first], second / (best + second) if second else 0.5


def learn_profiles(labelled: DataFrame, text: str = "text", lang: str = "lang", per_language: int = TEXTS_PER_LANGUAGE) -> Profiles:
    """Profiles from texts with a language label; rows without one are ignored.

    Of each language, the ``per_language`` different texts with the smallest
    hashes are read.  Tasks count their n-grams; only the profiles come to the driver.
    """
    known = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    # Copies count once, or a large group of them could fill the sample.
    hashed = known.select("lang", F.xxhash64("text").alias("hash")).distinct()
    # First the smallest hashes of every share of a language, then of all shares:
    # a language with most of the texts is not sorted in one task.
    chosen = hashed.withColumn("share", F.pmod("hash", F.lit(SHARES)))
    for within in (["lang", "share"], ["lang"]):
        in_order = Window.partitionBy(*within).orderBy("hash")
        chosen = chosen.withColumn("n", F.row_number().over(in_order)).where(F.col("n") <= per_language)
    # At most ``per_language`` hashes a language, so these go to the texts.
    chosen = F.broadcast(store_once(chosen.select("lang", "hash")))
    sample = known.withColumn("hash", F.xxhash64("text")).join(chosen, ["lang", "hash"]).dropDuplicates(["lang", "hash"]).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language, body in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                grams, counts = ngram_counts(body)
                yield pa.RecordBatch.from_arrays([pa.array([language] * len(grams), pa.string()), pa.array(grams), pa.array(counts)], ["lang", "gram", "n"])

    counts = sample.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    by_count = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("place", F.row_number().over(by_count)).where(F.col("place") <= PROFILE_NGRAMS)
    ranked: dict[str, list[int]] = {}
    for row in sorted(top.collect(), key=lambda r: (r["lang"], r["place"])):
        ranked.setdefault(row["lang"], []).append(row["gram"])
    return Profiles.of(ranked)


def language(text: Column, profiles: Profiles) -> Column:
    """Struct of ``lang_pred`` and ``score`` for a text column."""

    @F.arrow_udf(T.StructType().add("lang_pred", T.StringType()).add("score", T.DoubleType()))
    def of(texts: pa.Array) -> pa.Array:
        found = [profiles.predict(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], ["lang_pred", "score"])

    return of(text)


def languages_job(spark, data_dir: str) -> DataFrame:
    """Language of every document; a fifth of them, by the checksum of their
    id, is held out from learning."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    profiles = learn_profiles(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language(F.col("text"), profiles).alias("found")).select("doc_id", "held_out", "found.*")
