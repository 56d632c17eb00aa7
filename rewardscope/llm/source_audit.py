"""How the words of each source differ from the rest of its language.

Tasks look at the bytes of a batch where Arrow holds them: pointers to the
starts of all words are sorted by the words that they point to, so that equal
words form runs, and only the run lengths per source leave the task.  Everything
after that works on one row per language, source and word, in exact whole
numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rewardscope.sources.sinks import store_once
from rewardscope.sources.tables import table_path

#: A word is compared between sources if so many documents of its language hold it.
LEAST_DOCS = 10
#: Words listed for a source.
TOP_TERMS = 10
#: Frequencies are whole numbers of so many parts.
PARTS = 1_000_000_000
#: Text that a task sorts at once, in bytes; a longer single text is sorted alone.
AT_ONCE = 1 << 23

#: What each byte of a word reads as, with A-Z in lower case; 0 for bytes between words.
_LETTERS = np.array([b + 32 * (65 <= b <= 90) if b >= 128 or chr(b).isalpha() else 0 for b in range(256)], np.uint8)


def word_slices(text: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words in lower-cased bytes; no word crosses a break."""
    inside = np.r_[False, text > 0, False]
    starts = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    both = breaks[inside[breaks] & inside[breaks + 1]]
    starts[both] = ends[both] = True
    return np.flatnonzero(starts), np.flatnonzero(ends)


def sort_pointers(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the words that the pointers show, and the number of each one's
    run of equal words in that order.

    Multikey quicksort with eight bytes as one key: words are sorted by their
    next eight bytes only, and those that are still equal and not at their end
    go on with the following eight.
    """
    order = np.arange(len(starts))
    run = np.zeros(len(starts), np.int64)
    padded = np.r_[text, np.zeros(8, np.uint8)]
    open_at = order.copy()
    depth = 0
    while len(open_at):
        words = order[open_at]
        at, left = starts[words] + depth, ends[words] - starts[words] - depth
        key = np.zeros(len(words), np.uint64)
        for i in range(8):
            key = key << np.uint64(8) | np.where(i < left, padded[np.minimum(at + i, len(text))], 0).astype(np.uint64)
        # Words that end here come before those that go on with the same bytes.
        longer = left > 8
        within = np.lexsort((longer, key, run[open_at]))
        order[open_at] = words[within]
        key, longer, old = key[within], longer[within], run[open_at]
        # Runs split where neighbours differ; numbers stay those of the first place.
        differs = np.r_[True, (key[1:] != key[:-1]) | (longer[1:] != longer[:-1]) | (old[1:] != old[:-1])]
        first = np.flatnonzero(differs)
        length = np.diff(np.r_[first, len(words)])
        run[open_at] = np.repeat(open_at[first], length)
        open_at = open_at[longer & np.repeat(length > 1, length)]
        depth += 8
    return order, run


def count_terms(texts: pa.Array, group: np.ndarray) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
    """For every word and group of texts that holds it: the word, the group,
    the number of texts, and how often it occurs."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32 if texts.type == pa.string() else np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    text, offsets = _LETTERS[raw], (offsets - offsets[0]).astype(np.int64)
    starts, ends = word_slices(text, offsets)
    order, run = sort_pointers(text, starts, ends)
    if not len(order):
        return [], run, run, run
    doc = np.searchsorted(offsets, starts[order], side="right") - 1
    # Places by word, group and text: each change starts a new text, group or word.
    place = np.lexsort((doc, group[doc], run))
    run, doc = run[place], doc[place]
    new_doc = np.r_[True, (run[1:] != run[:-1]) | (doc[1:] != doc[:-1])]
    new_group = np.r_[True, (run[1:] != run[:-1]) | (group[doc[1:]] != group[doc[:-1]])]
    first = np.flatnonzero(new_group)
    words = order[place[first]]
    spelled = text.tobytes()
    terms = [spelled[s:e] for s, e in zip(starts[words].tolist(), ends[words].tolist(), strict=True)]
    return terms, group[doc[first]], np.add.reduceat(new_doc.astype(np.int64), first), np.diff(np.r_[first, len(run)])


def term_counts(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """``lang``, ``source``, ``term``, ``docs`` and ``n``: the texts of a source
    that hold a word, and how often they do.  Words are runs of ASCII letters and
    of all characters beyond ASCII, with A-Z in lower case.  Null texts, languages
    and sources count as empty."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.cumsum(pa.compute.binary_length(batch.column(2)).to_numpy(zero_copy_only=False).astype(np.int64))
            at = 0
            while at < len(batch):
                end = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + AT_ONCE)))
                part = batch.slice(at, end - at)
                at = end
                keys = pa.StructArray.from_arrays([part.column(0), part.column(1)], ["lang", "source"])
                pairs, group = np.unique([f"{len(k['lang'])} {k['lang']}{k['source']}" for k in keys.to_pylist()], return_inverse=True)
                first = np.zeros(len(pairs), np.int64)
                first[group[::-1]] = np.arange(len(group))[::-1]
                terms, of, n_docs, n = count_terms(part.column(2), group)
                of = pa.array(first[of])
                columns = [part.column(0).take(of), part.column(1).take(of), pa.array(terms, pa.binary()).cast(pa.string())]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(n_docs), pa.array(n)], ["lang", "source", "term", "docs", "n"])

    whole = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(f"c{i}") for i, c in enumerate((lang, source, text))))
    counted = whole.mapInArrow(count, "lang string, source string, term string, docs long, n long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"))


def _frequency(n: Column, all_words: str, terms: str) -> Column:
    """Share of a word in ``PARTS``, with two added to every count."""
    whole = F.greatest(F.col(all_words) + 2 * F.col(terms), F.lit(1))
    return 1 + F.call_function("div", F.lit(PARTS).cast("decimal(10,0)") * (n + 2).cast("decimal(20,0)"), whole.cast("decimal(20,0)"))


def _apart(p: str, q: str) -> Column:
    """floor((p - q)^2 / (p + q)): how far one word sets two frequencies apart."""
    difference = F.col(p) - F.col(q)
    return F.call_function("div", difference * difference, F.col(p) + F.col(q))


def source_divergence(
    docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", least_docs: int = LEAST_DOCS, top: int = TOP_TERMS
) -> DataFrame:
    """How far apart the sources of a language are, and by which words.

    Columns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.
    Part 'pair' has a row for every other source (``item``) of the language, with
    the divergence summed over all words that ``least_docs`` documents of the
    language hold.  Part 'term' lists the ``top`` words that a source uses more
    often than its language does.  Ties go to the smaller ``item``.

    Null texts, languages and sources count as empty; repeated rows count each
    time.  A source without words has its pairs too; they are 0 where no word of
    the language is in enough documents.  No rows give an empty result.
    """
    found = term_counts(docs, text, lang, source)
    by_term = Window.partitionBy("lang", "term")
    in_lang = found.withColumn("lang_n", F.sum("n").over(by_term)).withColumn("lang_docs", F.sum("docs").over(by_term))
    kept = store_once(in_lang.where(F.col("lang_docs") >= least_docs).select("lang", "source", "term", "n", "lang_n"))

    # One row per source.
    names = [F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((lang, "lang"), (source, "source"))]
    words = kept.groupBy("lang", "source").agg(F.sum("n").alias("words"))
    vocabulary = kept.groupBy("lang").agg(F.countDistinct("term").alias("terms"), F.sum("n").alias("lang_words"))
    sources = docs.select(*names).distinct().join(words, ["lang", "source"], "left").join(vocabulary, "lang", "left")
    sources = sources.fillna(0, ["words", "terms", "lang_words"]).withColumn("unused", _frequency(F.lit(0), "words", "terms"))
    sources = store_once(sources)

    rated = kept.join(sources, ["lang", "source"]).select(
        "lang", "source", "term", "unused",
        _frequency(F.col("n"), "words", "terms").alias("p"), _frequency(F.col("lang_n"), "lang_words", "terms").alias("q"),
    )
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    own = rated.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _apart("p", "q").alias("value"))
    own = own.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return source_pairs(rated, sources).withColumn("rank", F.row_number().over(best)).unionByName(own)


def source_pairs(rated: DataFrame, sources: DataFrame) -> DataFrame:
    """Divergence of every two sources of a language, over all its words.

    All words that a source lacks have the same frequency there (``unused``).  So
    the sum starts as if both lacked every word, then corrects it for the words
    of either source, told apart only by frequency, and at last for those that
    both hold.
    """
    one = sources.select("lang", F.col("source").alias("a"), F.col("unused").alias("no_a"), "terms")
    two = sources.select("lang", F.col("source").alias("b"), F.col("unused").alias("no_b"))
    pairs = one.join(two, "lang")
    nothing = pairs.where("a < b").select("lang", "a", "b", (F.col("terms") * _apart("no_a", "no_b")).alias("value"))

    levels = rated.groupBy("lang", F.col("source").alias("a"), "p").agg(F.count(F.lit(1)).alias("n"))
    either = levels.join(pairs.where("a != b"), ["lang", "a"]).select(
        "lang", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), (F.col("n") * (_apart("p", "no_b") - _apart("no_a", "no_b"))).alias("value")
    )

    here = rated.select("lang", "term", F.col("source").alias("a"), F.col("p").alias("p_a"), F.col("unused").alias("no_a"))
    there = rated.select("lang", "term", F.col("source").alias("b"), F.col("p").alias("p_b"), F.col("unused").alias("no_b"))
    correction = _apart("p_a", "p_b") - _apart("p_a", "no_b") - _apart("no_a", "p_b") + _apart("no_a", "no_b")
    both = here.join(there, ["lang", "term"]).where("a < b").select("lang", "a", "b", correction.alias("value"))

    total = nothing.unionByName(either).unionByName(both).groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    ways = F.inline(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")), F.struct(F.col("b").alias("source"), F.col("a").alias("item"))))
    return total.select("lang", "value", ways).select("lang", "source", F.lit("pair").alias("part"), "item", "value")


def source_divergence_job(spark, data_dir: str) -> DataFrame:
    """Divergence of the sources of all documents."""
    return source_divergence(spark.read.parquet(table_path(data_dir, "documents")))
