"""Near-duplicate documents by SimHash fingerprints.

A 64-bit fingerprint takes the majority of each bit over the hashes of a
text's word shingles, so similar texts differ in few bits.  Two fingerprints
are linked at ``max_distance`` or fewer differing bits, and documents are
grouped by chains of links.

Links are found with the generalised pigeonhole principle.  The 64 bits are
split into parts, each with its own threshold ``t`` of 0 or 1 bits, or -1 for
a part that is not searched.  If the thresholds plus one add up to
``max_distance + 1``, any two linked fingerprints differ by at most ``t`` bits
in some part, so only fingerprints that meet there are compared.  Bits that
tend to be set together go into the same part, and the thresholds come from
dynamic programming over the estimated number of comparisons.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rewardscope.llm.components import connected_components
from rewardscope.sources.sinks import store_once
from rewardscope.sources.tables import table_path

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
#: Fingerprints that meet in one place are compared in blocks of at most this many.
BLOCK = 4096


def fingerprint_of(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of one text: 0 if it has no word, and of its whole word
    sequence if that is shorter than a shingle."""
    joined = b" ".join((text or "").encode().lower().split())
    if not joined:
        return 0
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = [0, *(gaps + 1).tolist()]
    ends = [*gaps.tolist(), len(joined)][shingle_words - 1 :] or [len(joined)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends)], np.uint64)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        octets = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Fingerprint column: the 64 bits as a long."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        prints = np.array([fingerprint_of(x.as_py(), shingle_words) for x in texts], np.uint64)
        return pa.array(prints.view(np.int64))

    return of(text)


@dataclass(frozen=True)
class Part:
    """Bits searched together, and by how many of them a match may differ."""

    bits: tuple[int, ...]
    threshold: int

    @property
    def mask(self) -> int:
        return _signed(sum(1 << b for b in self.bits))


def _signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def co_occurrence(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and how many of them have bits ``i`` and ``j``
    both set.  Each task sends one 64 x 64 table."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros((BITS, BITS)), 0
        for batch in batches:
            octets = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(octets, axis=1, bitorder="little").astype(np.float32)
            total += bits.T @ bits
            rows += len(bits)
        cells = np.append(total.ravel(), rows)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(cells))), pa.array(cells)], ["cell", "n"])

    summed = prints.select("print").mapInArrow(count, "cell long, n double").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    cells = np.zeros(BITS * BITS + 1)
    for row in summed:
        cells[row["cell"]] = row["n"]
    return int(cells[-1]), cells[:-1].reshape(BITS, BITS)


def plan_parts(n: int, together: np.ndarray, max_distance: int = MAX_DISTANCE) -> list[Part]:
    """Parts and thresholds with the least estimated work for ``n`` fingerprints.

    A comparison is taken to cost a hundredth of a row that is moved.
    """
    share = together / max(n, 1)
    one = np.diag(share)
    # Probability that two random fingerprints agree in bits i and j.
    only_i, only_j = one[:, None] - share, one[None, :] - share
    agree = share**2 + only_i**2 + only_j**2 + (1 - share - only_i - only_j) ** 2
    alone = one**2 + (1 - one) ** 2
    spread = np.sqrt(np.maximum(one * (1 - one), 1e-9))
    related = np.abs(share - np.outer(one, one)) / np.outer(spread, spread)

    def cost(bits: list[int], threshold: int) -> float:
        if threshold < 0:
            return 0.0
        same = alone[bits[0]]
        for before, bit in zip(bits, bits[1:]):
            same *= agree[before, bit] / alone[before]
        rows = 1.0
        if threshold:
            same *= 1 + sum((1 - alone[b]) / alone[b] for b in bits)
            rows += sum(1 - one[b] for b in bits)
        return n * rows + n * n / 2 * same / 100

    best: tuple[float, list[Part]] = (float("inf"), [])
    for count in range((max_distance + 2) // 2, max_distance + 3):
        groups = _related_groups(related, count)
        # best_with[k]: cheapest thresholds of the groups so far whose (threshold + 1) add up to k.
        best_with: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for bits in groups:
            step: dict[int, tuple[float, list[int]]] = {}
            for used, (spent, chosen) in best_with.items():
                for t in (-1, 0, 1):
                    total = (spent + cost(bits, t), [*chosen, t])
                    if used + t + 1 <= max_distance + 1 and total < step.get(used + t + 1, (float("inf"), [])):
                        step[used + t + 1] = total
            best_with = step
        if max_distance + 1 in best_with:
            spent, chosen = best_with[max_distance + 1]
            best = min(best, (spent, [Part(tuple(b), t) for b, t in zip(groups, chosen, strict=True) if t >= 0]), key=lambda x: x[0])
    return best[1]


def _related_groups(related: np.ndarray, count: int) -> list[list[int]]:
    """All bits in ``count`` groups of near equal size, most related bits together."""
    left, groups = list(range(BITS)), []
    for k in range(count, 0, -1):
        size = -(-len(left) // k)
        group = [max(left, key=lambda b: related[b, left].sum())]
        left.remove(group[0])
        while len(group) < size:
            group.append(max(left, key=lambda b: related[b, group].sum()))
            left.remove(group[-1])
        groups.append(group)
    return groups


def meeting_places(prints: DataFrame, parts: list[Part]) -> DataFrame:
    """Every fingerprint at each place where a linked one can meet it.

    A place is a part and its bits.  With a threshold of 1, a fingerprint also
    visits the places reached by setting one of its zero bits, so two that
    differ in one bit meet once.  A place with many fingerprints is cut into
    blocks, and each pair of blocks becomes a place of its own: no task has to
    take all of a large group.
    """
    keys = []
    for i, part in enumerate(parts):
        own = F.col("print").bitwiseAND(F.lit(part.mask))
        keys.append(F.array(F.xxhash64(F.lit(i), own)))
        if part.threshold:
            flips = [F.when(own.bitwiseAND(F.lit(_signed(1 << b))) == 0, F.xxhash64(F.lit(i), own.bitwiseXOR(F.lit(_signed(1 << b))))) for b in part.bits]
            keys.append(F.array_compact(F.array(*flips)))
    met = prints.select("print", "id", F.explode(F.flatten(F.array(*keys))).alias("place"))
    crowded = met.groupBy("place").count().where(F.col("count") > BLOCK).select("place", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    own_block = F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.xxhash64("place", F.least(own_block, other), F.greatest(own_block, other)))
    return met.join(crowded, "place", "left").select(
        "print", "id", F.explode(F.when(F.col("blocks").isNull(), F.array("place")).otherwise(pairs)).alias("place")
    )


def links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links that connect all of ``prints`` (``print``, ``id``) at
    ``max_distance`` or fewer differing bits.

    Each meeting place gives at most one link per fingerprint, to the
    representative of its local group, never all pairs of a group.
    """
    n, together = co_occurrence(prints)
    id_type = prints.schema["id"].dataType.simpleString()
    placed = meeting_places(prints, plan_parts(n, together, max_distance))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None

        def found(rows: pa.Table) -> Iterator[pa.RecordBatch]:
            place, prints = rows.column("place").to_numpy(), rows.column("print").to_numpy().view(np.uint64)
            leader = local_groups(place, prints, max_distance)
            moved = np.flatnonzero(leader != np.arange(len(leader)))
            ids = rows.column("id")
            yield from pa.table({"a": ids.take(pa.array(moved)), "b": ids.take(pa.array(leader[moved]))}).to_batches()

        for batch in batches:
            rows = pa.Table.from_batches([batch])
            held = pa.concat_tables([held, rows]) if held is not None else rows
            place = held.column("place").to_numpy()
            # The last place may go on in the next batch.
            cut = int(np.searchsorted(place, place[-1])) if len(place) else 0
            if cut:
                yield from found(held.slice(0, cut))
                held = held.slice(cut)
        if held is not None and held.num_rows:
            yield from found(held)

    return placed.repartition("place").sortWithinPartitions("place").mapInArrow(compare, f"a {id_type}, b {id_type}")


def local_groups(place: np.ndarray, prints: np.ndarray, max_distance: int) -> np.ndarray:
    """For each row, the index of a row that leads its group: rows of the same
    place (which stand together) joined by chains of close fingerprints."""
    leader = np.arange(len(place))
    left, step = leader, 1
    while True:
        left = left[left + step < len(place)]
        left = left[place[left] == place[left + step]]
        if not len(left):
            return leader
        near = left[np.bitwise_count(prints[left] ^ prints[left + step]) <= max_distance]
        a, b = leader[near], leader[near + step]
        while len(a := a[differ := a != b]):
            b = b[differ]
            np.minimum.at(leader, np.maximum(a, b), np.minimum(a, b))
            while (leader[leader] != leader).any():
                leader = leader[leader]
            a, b = leader[a], leader[b]
        step += 1


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Fingerprint and component of every document.

    Returns ``key``, ``print`` (the fingerprint as a long) and ``component_id``,
    the smallest key that chains of links reach.  Null and blank texts share
    fingerprint 0 and link like any other.  A null key never names a component.
    Documents with equal fingerprints are one node of the search, so exact
    copies add no links however many there are.
    """
    printed = store_once(docs.select(F.col(key), fingerprint(F.col(text)).alias("print")))
    distinct = store_once(printed.groupBy("print").agg(F.min(key).alias("id")))
    groups = connected_components(links(distinct.where(F.col("id").isNotNull()), max_distance))
    member = distinct.join(groups, distinct["id"] == groups["node"], "left").select("print", F.coalesce("component", "id").alias("component_id"))
    return printed.join(member, "print").select(key, "print", "component_id")


def drop_near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with one document of each component, the one with the smallest
    key.  Rows with a null key stay."""
    found = near_duplicates(docs, text, key, max_distance)
    copies = store_once(found.where(F.col(key) != F.col("component_id")).select(F.col(key).alias("copy")))
    return docs.join(copies, docs[key] == copies["copy"], "left_anti")


def near_duplicates_job(spark, data_dir: str) -> DataFrame:
    """Component of every document of the corpus, with its fingerprint in hex."""
    found = near_duplicates(spark.read.parquet(table_path(data_dir, "documents")))
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
