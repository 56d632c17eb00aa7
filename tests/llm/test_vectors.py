"""Clusters, nearest vectors and source audits against plain versions.

All vectors and texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from rewardscope.llm import centroids, nearest_vectors, source_audit

VECTORS = "vec_id long, embedding array<float>, cluster string, rank string, score string, query_id long"


def vectors(spark, rows):
    """Rows with extra columns whose names clash with the operators' own."""
    return spark.createDataFrame([(i, v, "own", "own", "own", 7) for i, v in rows], VECTORS)


def random_vectors(n, size, seed=3):
    return np.random.default_rng(seed).normal(0, 0.3, (n, size)).astype(np.float32).tolist()


def test_clusters_match_a_plain_version(spark):
    size = 8
    same = [0.25] * size
    plain = list(enumerate(random_vectors(120, size) + [same] * 60 + [[-x for x in same]] * 3))
    unusable = [(900, None), (901, []), (902, [0.1] * 7), (903, [None] + [0.1] * 7), (904, [float("nan")] * 8), (905, [float("inf")] * 8)]
    got = {r["vec_id"]: r for r in centroids.cluster_vectors(vectors(spark, plain + unusable), clusters=5, size=size).collect()}
    assert set(got) == {i for i, _ in plain}

    rows = np.floor(np.array([v for _, v in plain]) * 64).astype(int)
    first = sorted(range(len(rows)), key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:5]
    centres = [rows[i].tolist() for i in first]
    for turn in range(4):
        apart = [[sum((int(a) - b) ** 2 for a, b in zip(row, c)) for c in centres] for row in rows]
        cluster = [d.index(min(d)) for d in apart]
        if turn < 3:
            for c in range(5):
                members = [row for row, of in zip(rows, cluster) if of == c]
                centres[c] = [int(sum(x)) // len(members) for x in zip(*members)] if members else centres[c]
    inertia = [sum(min(d) for d, of in zip(apart, cluster) if of == c) for c in range(5)]
    for i, (c, d) in enumerate(zip(cluster, apart)):
        digest = hashlib.sha256(",".join(map(str, centres[c])).encode()).hexdigest()
        assert got[i][1:] == (c, min(d), inertia[c], sum(inertia), digest)


def test_clusters_of_few_or_no_vectors(spark):
    two = vectors(spark, [(None, [1.0, 2.0]), (4, [1.0, 2.0]), (4, [1.0, 2.0])])
    assert sorted((r["vec_id"] or 0, r["distance"]) for r in centroids.cluster_vectors(two, size=2).collect()) == [(0, 0), (4, 0), (4, 0)]
    none = centroids.cluster_vectors(two.limit(0), size=2)
    assert none.count() == 0 and none.columns[:3] == ["vec_id", "cluster", "distance"]


def best_products(rows, asked, k, scale=256):
    """(query, rank, id, score) by comparing with every row."""
    found = []
    whole = {i: [int(np.floor(np.float64(x) * scale)) for x in v] for i, v in asked}
    for q, query in whole.items():
        scores = [(-sum(a * int(np.floor(np.float64(b) * scale)) for a, b in zip(query, v)), i) for i, v in rows if i != q]
        found += [(q, place, i, -s) for place, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("leaf,together", [(1024, 1 << 17), (4, 40)])
def test_top_products_match_all_pairs(spark, monkeypatch, leaf, together):
    monkeypatch.setattr(nearest_vectors, "TOGETHER", together)
    monkeypatch.setattr(nearest_vectors, "LEAF", leaf)
    rows = np.float32(random_vectors(150, 6)).tolist()
    # A third of the rows are equal, some are shorter, and one is very long.
    rows = list(enumerate(rows + [rows[0]] * 70 + [[0.5, 0.5], []] + [[3e5] * 6]))
    unusable = [(None, [0.1] * 6), (800, None), (850, [None] * 6), (900, [float("nan")] + [0.1] * 5)]
    table = vectors(spark, rows + unusable)
    got = nearest_vectors.top_products(table, table.where("vec_id % 10 = 0 or vec_id is null"), k=5)
    assert sorted(map(tuple, got.collect())) == best_products(rows, [r for r in rows if r[0] % 10 == 0], 5)


def test_balls_never_leave_out_a_better_vector(monkeypatch):
    monkeypatch.setattr(nearest_vectors, "LEAF", 2)
    rows = np.floor(np.array(random_vectors(200, 3)) * 20)
    shard = nearest_vectors.Shard(np.arange(200), rows)
    queries = np.floor(np.array(random_vectors(30, 3, seed=5)) * 20)

    def check(ball):
        inside = queries @ shard.rows[ball.start : ball.end].T
        assert (ball.bound(queries, np.linalg.norm(queries, axis=1)) >= inside.max(axis=1)).all()
        for half in ball.halves or ():
            check(half)

    check(shard.top)


def test_top_products_of_few_or_no_vectors(spark):
    one = vectors(spark, [(0, [1.0])])
    assert nearest_vectors.top_products(one, one).count() == 0
    assert nearest_vectors.top_products(one.limit(0), one).count() == 0
    assert nearest_vectors.top_products(one, one.limit(0)).count() == 0
    three = vectors(spark, [(0, [1.0]), (1, [1.0]), (2, [2.0])])
    assert [tuple(r) for r in nearest_vectors.top_products(three, one).orderBy("rank").collect()] == [(0, 1, 2, 131072), (0, 2, 1, 65536)]


WORD = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return re.findall(WORD, (text or "").translate(LOWER))


def test_sorted_pointers_count_words(spark):
    pick = random.Random(4)
    texts = ["", "a", "Ab aB", "É é éÉ", "x" * 30_000, *(" ".join("ab"[pick.random() < 0.1] * pick.randrange(1, 40) for _ in range(50)) for _ in range(40))]
    array = pa.array(["skipped first", *texts]).slice(1)
    words, _, docs, n = source_audit.count_terms(array, np.zeros(len(texts), np.int64))
    every, holding = Counter(w for t in texts for w in terms(t)), Counter(w for t in texts for w in set(terms(t)))
    assert {w.decode(): (d, c) for w, d, c in zip(words, docs.tolist(), n.tolist())} == {w: (holding[w], every[w]) for w in every}
    assert len(words) == len(every)


def plain_divergence(rows, least_docs, top):
    rows = [(t or "", lang or "", source or "") for t, lang, source in rows]
    result = []
    for lang in {r[1] for r in rows}:
        here = [r for r in rows if r[1] == lang]
        holding = Counter(w for t, _, _ in here for w in set(terms(t)))
        kept = [w for w, n in holding.items() if n >= least_docs]
        counts = {s: Counter(w for t, _, of in here if of == s for w in terms(t)) for s in {r[2] for r in here}}

        def shares(count):
            whole = sum(count[w] for w in kept) + 2 * len(kept)
            return {w: 1 + 10**9 * (count[w] + 2) // whole for w in kept}

        def apart(p, q):
            return (p - q) ** 2 // (p + q)

        of_lang, of = shares(sum(counts.values(), Counter())), {s: shares(c) for s, c in counts.items()}
        for s in counts:
            pairs = sorted((-sum(apart(of[s][w], of[o][w]) for w in kept), o.encode()) for o in counts if o != s)
            own = sorted((-apart(of[s][w], of_lang[w]), w.encode()) for w in kept if counts[s][w] and of[s][w] > of_lang[w])[:top]
            for part, listed in (("pair", pairs), ("term", own)):
                result += [(lang, s, part, item.decode(), -v, i) for i, (v, item) in enumerate(listed, 1)]
    return sorted(result)


def test_source_divergence_matches_a_plain_version(spark, monkeypatch):
    monkeypatch.setattr(source_audit, "AT_ONCE", 400)
    pick = random.Random(8)
    rows = [
        (" ".join(pick.choice("The the cat Dog é É日本 sat-on mat9x ran far away".split()) for _ in range(pick.randrange(30))), pick.choice(["en", "de", None]), pick.choice(["a", "b", "B", "é", None]))
        for _ in range(150)
    ]
    rows += [(None, "en", "empty"), ("", "fr", "only"), ("rare", "fr", "other"), ("cat " * 5000, "en", "a"), *[("same words again", "en", "b")] * 80]
    docs = spark.createDataFrame([(*r, 1, 2, 3) for r in rows], "text string, lang string, source string, n int, term int, value int")
    got = source_audit.source_divergence(docs, least_docs=3, top=4)
    assert sorted(map(tuple, got.select("lang", "source", "part", "item", "value", "rank").collect())) == plain_divergence(rows, 3, 4)
    assert source_audit.source_divergence(docs.limit(0)).count() == 0
