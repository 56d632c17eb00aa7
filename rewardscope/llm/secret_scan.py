"""Finding leaked credentials, with a random forest against false alarms.

Patterns pick strings that could be a key or a token, and whatever is assigned
to a name such as ``password``.  Most are not secret: card
numbers, file names, commit ids and plain long words look alike.  A random
forest, trained on labelled findings, decides from what the string looks like
(length, character transitions, how much of it ordinary words cover) and where
it stands (the words next to it, the path of its document).
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rewardscope.sources.sinks import store_once
from rewardscope.sources.tables import table_path

#: Strings of key-like characters; only those with a digit are candidates wherever they stand.
KEY_LIKE = re.compile(r"[A-Za-z0-9+/_\-]{16,}={0,2}")
#: A quoted value assigned to the name of a credential, of any length and characters.
ASSIGNED = re.compile(
    r"""(?:token|secret|passphrase|passw(?:or)?d|pwd|credential|(?:api|access|auth|private|signing|encryption)[_-]?key)\w{0,40}["']?"""
    r"""\s{0,20}[=:]\s{0,20}(?P<quote>["'])(?P<value>(?:\\.|(?!(?P=quote))[^\\\r\n])+)(?P=quote)""",
    re.IGNORECASE,
)
#: The body of a private key in PEM form.
PRIVATE_KEY = re.compile(r"-----BEGIN [A-Z0-9 ]{0,40}PRIVATE KEY-----\s*(?P<value>(?:[^-]|-(?!----))*[^-\s])")
#: Keys that their own form gives away: AWS, GitHub, GitLab, Slack, Google, Stripe and npm.
KNOWN_FORMS = (
    r"^(A(KI|SI)A[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36,}|glpat-[A-Za-z0-9_\-]{20,}|xox[abprs]-[A-Za-z0-9\-]{10,}"
    r"|AIza[0-9A-Za-z_\-]{35}|[sr]k_live_[0-9A-Za-z]{16,}|npm_[A-Za-z0-9]{36})$"
)
#: Characters kept on either side of a candidate.
CONTEXT = 60
CANDIDATES = T.ArrayType(
    T.StructType()
    .add("value", T.StringType())
    .add("start", T.IntegerType())
    .add("before", T.StringType())
    .add("after", T.StringType())
)
#: The forest learns from at most so many labelled findings.
TRAINING_ROWS = 20_000
MASK = "[SECRET]"


def candidate_spans(text: str) -> list[tuple[int, int]]:
    """Where candidates start and end, in text order.  A key-like string inside
    an assigned value or a private key is part of it."""
    spans: list[tuple[int, int]] = []
    for span in sorted(m.span("value") for form in (ASSIGNED, PRIVATE_KEY) for m in form.finditer(text)):
        if not spans or span[0] >= spans[-1][1]:
            spans.append(span)
    ends = [b for _, b in spans]
    for m in KEY_LIKE.finditer(text):
        at = bisect_left(ends, m.end())
        if (any(c.isdigit() for c in m.group()) or re.match(KNOWN_FORMS, m.group())) and not (at < len(ends) and spans[at][0] <= m.start()):
            spans.append(m.span())
    return sorted(spans)


@F.arrow_udf(CANDIDATES)
def _candidates(texts: pa.Array) -> pa.Array:
    rows = []
    for text in texts:
        text = text.as_py() or ""
        rows.append([
            {"value": text[a:b], "start": a, "before": text[max(0, a - CONTEXT) : a], "after": text[b : b + CONTEXT]}
            for a, b in candidate_spans(text)
        ])
    return pa.array(rows, pa.list_(pa.struct({"value": pa.string(), "start": pa.int32(), "before": pa.string(), "after": pa.string()})))


def candidates(docs: DataFrame, text: str = "text", key: str = "doc_id", path: str = "source") -> DataFrame:
    """Every string that could be a secret: ``key``, ``path``, ``value``,
    ``start`` (code points before it) and the text ``before`` and ``after``.
    Null and empty texts have none."""
    found = docs.select(F.col(key).alias("key"), F.col(path).cast("string").alias("path"), F.explode(_candidates(F.col(text))).alias("c"))
    return found.select("key", "path", "c.*")


def _neighbours(before: str, after: str) -> list[str]:
    """The nearest two words before and the nearest one after, marked by side."""
    left, right = re.findall(r"\w+|[=:]", before.lower())[-3:], re.findall(r"\w+", after.lower())[:1]
    return ["<" + w for w in left] + [">" + w for w in right]


def _path_parts(path: str | None) -> list[str]:
    return ["/" + p for p in re.findall(r"[a-z0-9]+", (path or "").lower())]


@dataclass(frozen=True)
class Surroundings:
    """What ordinary text around findings looks like, and how its words bear
    on a finding being real."""

    words: frozenset[str]
    transitions: dict[str, float]
    hints: dict[str, float]

    @classmethod
    def learn(cls, findings: list) -> Surroundings:
        """From labelled findings: words and letter pairs seen at least three
        times, and log-odds of being a secret next to each word or path part."""
        words, pairs, seen, real = Counter(), Counter(), Counter(), Counter()
        for f in findings:
            near = [w for w in re.findall(r"[^\W\d_]+", (f["before"] + " " + f["after"]).lower()) if len(w) > 2]
            words.update(near)
            pairs.update(a + b for w in near for a, b in zip(w, w[1:]))
            marks = {*_neighbours(f["before"], f["after"]), *_path_parts(f["path"])}
            seen.update(marks)
            real.update(marks if f["is_secret"] else ())
        total = sum(pairs.values()) + 1
        return cls(
            frozenset(w for w, n in words.items() if n >= 3),
            {p: math.log(n / total) for p, n in pairs.items() if n >= 3},
            {w: math.log((real[w] + 1) / (n - real[w] + 1)) for w, n in seen.items() if n >= 3},
        )

    def features(self, value: str, before: str, after: str, path: str | None) -> list[float]:
        lower, n = value.lower(), len(value)
        kinds = ["d" if c.isdigit() else "u" if c.isupper() else "l" if c.islower() else "s" for c in value]
        unseen = min(self.transitions.values(), default=-12.0) - 1
        steps = [self.transitions.get(a + b, unseen) for a, b in zip(lower, lower[1:])]
        covered = sum(len(w) for w in re.findall(r"[a-z]+", lower) if w in self.words)
        near = [self.hints.get(w, 0.0) for w in _neighbours(before, after)]
        where = [self.hints.get(p, 0.0) for p in _path_parts(path)]
        return [
            float(n),
            kinds.count("d") / n,
            kinds.count("u") / n,
            sum(a != b for a, b in zip(kinds, kinds[1:])) / n,
            len(set(value)) / n,
            sum(steps) / max(len(steps), 1),
            covered / n,
            max(near, default=0.0),
            min(near, default=0.0),
            sum(where) / max(len(where), 1),
        ]


@dataclass(frozen=True)
class SecretModel:
    """``forest`` is None when the labels held one class only; every candidate
    then gets ``share``."""

    surroundings: Surroundings
    forest: RandomForestClassificationModel | None
    share: float

    def features(self) -> Column:
        learned = self.surroundings

        @F.arrow_udf("array<double>")
        def of(value: pa.Array, before: pa.Array, after: pa.Array, path: pa.Array) -> pa.Array:
            rows = zip(value.to_pylist(), before.to_pylist(), after.to_pylist(), path.to_pylist())
            return pa.array([learned.features(*row) for row in rows], pa.list_(pa.float64()))

        return array_to_vector(of("value", "before", "after", "path")).alias("features")

    def score(self, found: DataFrame) -> DataFrame:
        """``found`` with ``score``, the forest's probability of a real secret."""
        if self.forest is None:
            return found.withColumn("score", F.lit(self.share))
        scored = self.forest.transform(found.select("*", self.features()))
        return scored.select(*found.columns, vector_to_array("probability")[1].alias("score"))


def train(labelled: DataFrame, trees: int = 40, depth: int = 8, rows: int = TRAINING_ROWS, seed: int = 7) -> SecretModel:
    """Fit on findings with a boolean ``is_secret``.  At most ``rows`` of them
    are used, those with the smallest hash of value and context."""
    usable = labelled.where(F.col("is_secret").isNotNull()).withColumn("hash", F.xxhash64("value", "before", "after", "key"))
    # Hashes are spread evenly: twice the wanted share of them is sure to hold the smallest ones.
    share = min(1.0, 2 * rows / max(usable.count(), 1))
    chosen = usable.where(F.col("hash") <= int((share - 0.5) * 2**64) if share < 1 else F.lit(True)).orderBy("hash").limit(rows)
    sample = store_once(chosen.select("value", "before", "after", "path", "is_secret"))
    collected = sample.collect()
    surroundings = Surroundings.learn(collected)
    share = sum(r["is_secret"] for r in collected) / max(len(collected), 1)
    if share in (0.0, 1.0):
        return SecretModel(surroundings, None, share)
    untrained = SecretModel(surroundings, None, share)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, labelCol="label")
    return SecretModel(surroundings, forest.fit(sample.select(untrained.features(), F.col("is_secret").cast("double").alias("label"))), share)


def gives_itself_away() -> Column:
    """Whether a finding is a private key or has the form of a known service's keys."""
    return F.col("value").rlike(KNOWN_FORMS) | F.col("before").rlike(r"PRIVATE KEY-----\s*$")


def label_by_assignment(found: DataFrame) -> DataFrame:
    """Labels for findings where no reviewed ones exist.

    A string in quotes, not of digits alone, that is assigned to a name such as ``token`` or
    ``api_key`` is a secret; digits alone, and strings that nothing is assigned
    to, are not.  Other findings stay unlabelled, as do keys that their form gives
    away: the forest isn't asked about them.
    """
    assigned = F.col("before").rlike(r"""(?i)(token|secret|passphrase|passw(or)?d|pwd|key|credential)\w*["']?\s*[=:]\s*["']$""")
    return found.withColumn(
        "is_secret",
        F.when(gives_itself_away(), None).when(F.col("value").rlike(r"^[0-9_+/\-]+$"), False).when(assigned, True).when(~F.col("before").rlike(r"""[=:]\s*["']?$"""), False),
    )


def scan(docs: DataFrame, labelled: DataFrame | None = None, text: str = "text", key: str = "doc_id", path: str = "source", threshold: float = 0.5) -> DataFrame:
    """Candidates of all documents with ``score`` and ``is_secret``.

    ``labelled`` holds reviewed findings (``key``, ``value``, ``before``,
    ``after``, ``path``, ``is_secret``); without it, the candidates that
    :func:`label_by_assignment` is sure of train the forest.  Keys that their form
    gives away are secrets whatever stands around them, with a score of 1.
    """
    found = store_once(candidates(docs, text, key, path))
    model = train(label_by_assignment(found) if labelled is None else labelled)
    scored = model.score(found).withColumn("score", F.when(gives_itself_away(), 1.0).otherwise(F.col("score")))
    return scored.withColumn("is_secret", F.col("score") >= threshold)


def mask_secrets(docs: DataFrame, found: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` with every secret in ``found`` replaced by ``[SECRET]``.

    Secrets are matched by their value within the documents of their key, so
    rows that share a key each lose what they hold.  Those that aren't key-like
    may be ordinary words and go only where they stand in quotes.  Other columns
    stay.
    """
    key_like = F.col("value").rlike(f"^{KEY_LIKE.pattern}$") & F.col("value").rlike("[0-9]")
    last = F.right("before", F.lit(1))
    quote = F.when(~key_like & last.isin('"', "'"), last).otherwise("")
    secret = F.struct(F.length("value").alias("length"), F.concat(quote, "value", quote).alias("value"), F.concat(quote, F.lit(MASK), quote).alias("mask"))
    per_doc = store_once(found.where("is_secret").groupBy(F.col("key").alias("found_in")).agg(F.collect_set(secret).alias("found_values")))
    # Longest first: a secret may contain a shorter one.
    longest_first = F.sort_array(per_doc["found_values"], asc=False)
    masked = F.when(per_doc["found_values"].isNull(), docs[text]).otherwise(
        F.aggregate(longest_first, docs[text], lambda left, found: F.replace(left, found["value"], found["mask"]))
    )
    joined = docs.join(per_doc, docs[key].eqNullSafe(per_doc["found_in"]), "left")
    return joined.select(*(masked.alias(c) if c == text else docs[c] for c in docs.columns))


def secret_scan_job(spark, data_dir: str) -> DataFrame:
    """Every candidate of the corpus with its score and verdict; the strings
    themselves stay out of the result."""
    found = scan(spark.read.parquet(table_path(data_dir, "documents")))
    return found.select(F.col("key").alias("doc_id"), "start", F.length("value").alias("length"), "score", "is_secret")
