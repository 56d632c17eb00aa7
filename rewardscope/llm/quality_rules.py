"""Document quality by weak supervision.

Each rule looks at one signal of a text and votes for "good", votes for "poor"
or abstains.  Texts are poor in different ways, and a noisy one need not repeat
itself: each kind of poor text is told from good ones by several rules of its own.
How often these agree shows how far each can be trusted: expectation-maximisation
over all documents estimates how common each kind is and how its rules vote.  A
document is kept if its posterior probability of being good is high enough, so a
single objection of a weak rule doesn't drop it.

Votes of all documents collapse into one row per distinct vote pattern (at
most ``3 ** len(RULES)``), so the estimation reads a table whose size does not
depend on the corpus.  Everything is built from Spark's own expressions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rewardscope.llm.columns import let, words
from rewardscope.sources.sinks import store_once
from rewardscope.sources.tables import table_path

#: Words in a window that counts as repeated when it is found twice in a text.
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30


def signals(text: Column) -> Column:
    """Counts that the rules look at, as a struct.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``
    (characters of ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal
    an earlier line), ``n_repeat_words`` (words inside an eight-word window
    that the text holds at least twice), ``n_distinct`` words, ``n_stuck`` words
    (equal to the word before), ``n_symbol_runs``, ``n_letters`` and ``n_capitals``.
    A null text counts as an empty one: every count is 0.
    """
    text = F.coalesce(text, F.lit(""))
    letters = F.regexp_replace(text, r"\P{L}+", "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(
        words(text),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            repeated_words(w).cast("long").alias("n_repeat_words"),
            F.size(F.array_distinct(w)).cast("long").alias("n_distinct"),
            F.size(F.filter(w, lambda x, i: x == F.get(w, i - 1))).cast("long").alias("n_stuck"),
            F.regexp_count(text, F.lit(r"[#*$%&|<>]+")).cast("long").alias("n_symbol_runs"),
            let(letters, lambda x: F.struct(F.length(x).cast("long").alias("all"), F.length(F.regexp_replace(x, r"\P{Lu}+", "")).cast("long").alias("capitals"))).alias("letters"),
        ),
    )


def repeated_words(w: Column) -> Column:
    """How many words lie in a window of ``WINDOW`` words found at least twice.

    Windows are compared by 64-bit hash.  Sorting puts equal windows side by
    side, so the work is ``n log n`` in the length of the text, and texts
    without a repeated window stop after one count.
    """

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = let(
            placed,
            lambda s: F.filter(s, lambda x, k: (F.get(s, k - 1)["h"] == x["h"]) | (F.get(s, k + 1)["h"] == x["h"])),
        )
        starts = F.sort_array(F.transform(repeated, lambda x: x["i"]))
        # Each window adds the words up to the next repeated window, at most all of its own.
        return let(
            starts,
            lambda s: F.aggregate(
                F.transform(s, lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get(s, k + 1) - p, F.lit(WINDOW)))),
                F.lit(0),
                lambda total, x: total + x,
            ),
        )

    windows = F.transform(F.sequence(F.lit(1), F.size(w) - WINDOW + 1), lambda i: F.xxhash64(F.slice(w, i, WINDOW)))
    return F.when(
        F.size(w) > WINDOW,
        let(windows, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0)),
    ).otherwise(0)


def base_failed(s: Column) -> Column:
    """Texts too short or too repetitive to judge: these are never kept."""
    return (s["n_words"] < MIN_WORDS) | (100 * s["n_repeat_words"] > MAX_REPEATED_PERCENT * s["n_words"])


def rules(s: Column) -> dict[str, Column]:
    """The vote of each rule on the signals ``s``: 1 good, -1 poor, 0 abstain.

    Limits are shares of the text's words or characters, so they suit any length.
    """

    def share(part: Column, whole: Column) -> Column:
        return part / F.greatest(whole, F.lit(1))

    def vote(measure: Column, good: float, poor: float) -> Column:
        """Good up to one limit, poor beyond the other, whichever way they lie."""
        sign = 1 if good < poor else -1
        return F.when(sign * measure > sign * poor, -1).when(sign * measure <= sign * good, 1).otherwise(0)

    n, chars = s["n_words"], s["word_chars"]
    mean_length = share(chars, n)
    return {
        "symbols": vote(share(s["n_symbols"], chars), 0.01, 0.05),
        "symbol_runs": vote(share(s["n_symbol_runs"], n), 0.05, 0.2),
        "letters": vote(share(s["letters"]["all"], chars), 0.9, 0.75),
        "repeats": vote(share(s["n_repeat_words"], n), 0.0, 0.15),
        "lines": vote(share(s["n_dup_lines"], n), 0.0, 0.02),
        "richness": vote(s["n_distinct"] / F.sqrt(F.greatest(n, F.lit(1)).cast("double")), 4.0, 2.5),
        "stuck": vote(share(s["n_stuck"], n), 0.01, 0.05),
        "short_words": vote(mean_length, 3.0, 2.0),
        "long_words": vote(mean_length, 10.0, 15.0),
        "capitals": vote(share(s["letters"]["capitals"], s["letters"]["all"]), 0.2, 0.5),
    }


#: Kinds of poor texts, and the rules that tell each from good ones.
KINDS = {
    "noise": ("symbols", "symbol_runs", "letters"),
    "repetition": ("repeats", "lines", "richness", "stuck"),
    "odd words": ("short_words", "long_words", "capitals"),
}
RULES = tuple(r for kind in KINDS.values() for r in kind)


#: Probabilities of a rule's votes where it doesn't abstain: poor (-1), good (1).
Votes = dict[int, float]


@dataclass(frozen=True)
class VoteModel:
    """Shares of good documents and of each kind of poor ones, and how each rule
    votes on good documents and on those of its kind.  On other kinds it votes
    as on good ones."""

    good_share: float
    poor_shares: dict[str, float]
    on_good: dict[str, Votes]
    on_poor: dict[str, Votes]

    def ratio(self, rule: str, vote: int) -> float:
        """How much more often the rule votes so on its kind than on good documents,
        where it votes; an abstention says nothing."""
        return 1.0 if vote == 0 else self.on_poor[rule][vote] / self.on_good[rule][vote]

    def odds(self, kind: str, votes: dict[str, int]) -> float:
        """Odds of a document being of this poor kind against being good."""
        return self.poor_shares[kind] / self.good_share * math.prod(self.ratio(r, votes[r]) for r in KINDS[kind])

    def probability(self, votes: dict[str, Column]) -> Column:
        """Posterior probability that a document with these votes is good."""
        against = F.lit(1.0)
        for kind, names in KINDS.items():
            odds = F.lit(self.poor_shares[kind] / self.good_share)
            for r in names:
                odds = odds * F.when(votes[r] > 0, self.ratio(r, 1)).when(votes[r] < 0, self.ratio(r, -1)).otherwise(1.0)
            against = against + odds
        return 1 / against


#: Before any document is read: most documents are good, and nine votes of ten are right.
START = VoteModel(
    0.8,
    {kind: 0.2 / len(KINDS) for kind in KINDS},
    {r: {-1: 0.1, 1: 0.9} for r in RULES},
    {r: {-1: 0.9, 1: 0.1} for r in RULES},
)


def fit(votes: DataFrame) -> VoteModel:
    """Estimate the rules' accuracies from ``votes``, one column per rule.

    Spark counts the documents of each vote pattern; the estimation works on
    these counts, of which there are at most ``3 ** len(RULES)``.
    """
    counts = votes.groupBy(*RULES).agg(F.count(F.lit(1)).alias("n")).collect()
    return estimate([({r: row[r] for r in RULES}, row["n"]) for row in counts])


def estimate(patterns: list[tuple[dict[str, int], int]], rounds: int = 50, start_weight: float = 0.05) -> VoteModel:
    """Expectation-maximisation over vote patterns and their document counts.

    The starting model counts as ``start_weight`` times as many documents as
    there are, so "good" and "poor" keep their meaning; without documents it
    comes back as it is.
    """
    total, model = sum(n for _, n in patterns), START
    weight = start_weight * total
    for _ in range(rounds if total else 0):
        n_good, n_poor = weight * START.good_share, {k: weight * share for k, share in START.poor_shares.items()}
        good = {r: {v: n_good * p for v, p in START.on_good[r].items()} for r in RULES}
        poor = {r: {v: n_poor[k] * p for v, p in START.on_poor[r].items()} for k, names in KINDS.items() for r in names}
        for pattern, n in patterns:
            odds = {k: model.odds(k, pattern) for k in KINDS}
            share = n / (1 + sum(odds.values()))
            n_good += share
            for kind, names in KINDS.items():
                n_poor[kind] += share * odds[kind]
                for r in names:
                    if pattern[r]:
                        poor[r][pattern[r]] += share * odds[kind]
                        good[r][pattern[r]] += n - share * odds[kind]
        everything = n_good + sum(n_poor.values())
        model = VoteModel(
            n_good / everything,
            {k: n / everything for k, n in n_poor.items()},
            {r: {v: n / sum(votes.values()) for v, n in votes.items()} for r, votes in good.items()},
            {r: {v: n / sum(votes.values()) for v, n in votes.items()} for r, votes in poor.items()},
        )
    return model


def _votes(counted: DataFrame) -> DataFrame:
    """Votes on the documents that the fixed limits leave to the rules."""
    return counted.where(~base_failed(F.col("signals"))).select(*(v.alias(r) for r, v in rules(F.col("signals")).items()))


def judge(docs: DataFrame, text: str = "text", key: str = "doc_id", threshold: float = 0.5) -> DataFrame:
    """Signals, verdict and probability of every document.

    Returns ``key``, the first counts of :func:`signals`, ``base_failed``,
    ``quality`` (posterior probability of being good) and ``kept``.  One row
    per input row, repeated rows included; an empty table gives an empty one.
    """
    counted = store_once(docs.select(key, signals(F.col(text)).alias("signals")))
    s = F.col("signals")
    quality = fit(_votes(counted)).probability(rules(s))
    counts = [s[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_distinct")]
    return counted.select(key, *counts, base_failed(s).alias("base_failed"), quality.alias("quality")).withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= threshold)
    )


def keep_good(docs: DataFrame, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that :func:`judge` would keep, with all columns.

    The signals are counted once and stored beside the rows; estimating the rules
    reads only them.
    """
    counted = store_once(docs.select(F.struct(*docs.columns).alias("row"), signals(F.col(text)).alias("signals")))
    model, s = fit(_votes(counted)), F.col("signals")
    return counted.where(~base_failed(s) & (model.probability(rules(s)) >= threshold)).select("row.*")


def quality_rules_job(spark, data_dir: str) -> DataFrame:
    """Signals and verdict for every document of the corpus."""
    return judge(spark.read.parquet(table_path(data_dir, "documents")))
