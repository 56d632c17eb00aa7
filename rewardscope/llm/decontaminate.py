"""Finding benchmark passages in training documents, edited ones included.

Spaced seeds: a mask picks some of the words in a short span and ignores the
rest, so a copy keeps its hash when an ignored word is replaced.  Training
positions are joined to benchmark positions with the same hash, and around
every hit the two texts are laid over each other and compared word by word.
Everything is built from Spark's own expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rewardscope.llm.columns import let
from rewardscope.sources.sinks import store_once
from rewardscope.sources.tables import table_path

#: Word offsets that each mask compares.  Together they hit every copy of
#: 13 words of which 2 were replaced, wherever these stand.
MASKS = ((0, 1, 2, 4, 8, 9), (0, 1, 3, 6, 7, 8), (0, 1, 2, 5, 7, 8))
#: An overlap counts when so many of this many aligned words in a row agree.
OVERLAP_WORDS = 13
MIN_AGREEING = 11
#: Items too short for a mask are found as exact copies from so many words on;
#: fewer words stand in many texts by chance.
LEAST_WORDS = 5
#: Up to so many benchmark positions (about 50 MB) are sent to every executor.
BROADCAST_POSITIONS = 1_000_000


def word_hashes(text: Column) -> Column:
    """A hash for every word of a text; letter case and ASCII punctuation
    don't matter.  Null and blank texts have no words."""
    plain = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.transform(F.array_remove(plain, ""), lambda w: F.xxhash64(w))


def seeds(hashes: Column, lengths: Sequence[int]) -> Column:
    """Every masked position of a text, and every span of ``lengths`` words: an
    array of ``position`` and ``seed``."""

    def of(h: Column, number: int, mask: Sequence[int]) -> Column:
        starts = F.sequence(F.lit(0), F.size(h) - 1 - max(mask))
        picked = F.transform(starts, lambda i: F.struct(i.alias("position"), F.xxhash64(F.lit(number), *(F.get(h, i + k) for k in mask)).alias("seed")))
        return F.when(F.size(h) > max(mask), picked).otherwise(F.array().cast("array<struct<position:int,seed:bigint>>"))

    spans = [(-n, range(n)) for n in lengths]
    return let(hashes, lambda h: F.concat(*(of(h, n, mask) for n, mask in [*enumerate(MASKS), *spans])))


def overlaps(docs: DataFrame, benchmark: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Benchmark items found in documents.

    ``benchmark`` has ``item_id`` and ``text``.  Returns one row per document
    and item: ``key``, ``item_id``, ``position`` (the document's word where the
    item starts, negative if its start is cut off), ``agreeing`` and
    ``item_words``.  Items with the same text count as the smallest of their
    ids, null texts match nothing, and rows with the same key count as one
    document.  Items of fewer than 13 words must agree in as large a share of
    all their words.  Those shorter than a mask (9 words) are found as exact copies,
    and those of fewer than ``LEAST_WORDS`` words not at all.
    """
    items = store_once(
        benchmark.groupBy(word_hashes(F.col("text")).alias("item")).agg(F.min("item_id").alias("item_id"))
    )
    words = F.size("item")
    short = [n for (n,) in items.where((words >= LEAST_WORDS) & (words <= min(map(max, MASKS)))).select(words).distinct().collect()]
    parts = [items.select("item_id", seeds(F.col("item"), ()).alias("s"))]
    parts += [items.where(words == n).select("item_id", seeds(F.col("item"), [n]).alias("s")) for n in short]
    item_seeds = reduce(DataFrame.unionByName, parts).select("item_id", F.inline("s")).select("item_id", F.col("position").alias("at"), "seed")
    if item_seeds.count() <= BROADCAST_POSITIONS:
        item_seeds = F.broadcast(item_seeds)
    doc_seeds = docs.select(F.col(key).alias("key"), F.explode(seeds(word_hashes(F.col(text)), short)).alias("s")).select("key", "s.position", "s.seed")
    # A copied passage hits at many positions, all with the same distance between the two texts.
    # Stored, their size is known: if small they go to the texts, else the texts meet them by key.
    aligned = store_once(doc_seeds.join(item_seeds, "seed").select("key", "item_id", (F.col("position") - F.col("at")).alias("shift")).distinct())

    compared = (
        docs.select(F.col(key).alias("doc"), F.col(text).alias("text"))
        .join(aligned, F.col("doc").eqNullSafe(F.col("key")))
        .select("key", "item_id", "shift", word_hashes(F.col("text")).alias("words"))
        .join(items, "item_id")
        .select("key", "item_id", "shift", F.size("item").alias("item_words"), agreement(F.col("words"), F.col("item"), F.col("shift")).alias("agree"))
    )
    best = F.max(F.struct(F.size(F.filter("agree", lambda x: x == 1)).alias("agreeing"), F.col("shift").alias("position"), "item_words"))
    found = compared.where(long_overlap(F.col("agree"))).groupBy("key", "item_id").agg(best.alias("best"))
    return found.select(F.col("key").alias(key), "item_id", "best.position", "best.agreeing", "best.item_words")


def agreement(words: Column, item: Column, shift: Column) -> Column:
    """For every word of ``item``, 1 if the document has it in its place, else 0."""
    return let(
        F.struct(words.alias("words"), shift.alias("shift")),
        lambda d: F.transform(item, lambda w, i: F.when(F.get(d["words"], i + d["shift"]) == w, 1).otherwise(0)),
    )


def long_overlap(agree: Column) -> Column:
    """Whether some run of 13 places (or all, if fewer) agrees in 11 of 13."""

    def of(a: Column) -> Column:
        run = F.least(F.size(a), F.lit(OVERLAP_WORDS))
        starts = F.sequence(F.lit(1), F.size(a) - run + 1)
        return F.exists(starts, lambda i: OVERLAP_WORDS * F.size(F.filter(F.slice(a, i, run), lambda x: x == 1)) >= MIN_AGREEING * run)

    return let(agree, of)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage."""
    found = store_once(overlaps(docs, benchmark, text, key).select(F.col(key).alias("found")).distinct())
    return docs.join(found, docs[key].eqNullSafe(found["found"]), "left_anti")


def benchmark_overlaps_job(spark, data_dir: str) -> DataFrame:
    """Every benchmark item found in the corpus, with the document that holds it."""
    return overlaps(*(spark.read.parquet(table_path(data_dir, t)) for t in ("documents", "benchmark")))
