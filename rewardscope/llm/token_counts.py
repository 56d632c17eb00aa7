"""Counting the tokens of texts without building them.

A text is cut into pieces that byte-pair merges never cross.  The pieces of a
batch lie end to end in one numpy array, one entry per symbol.  Every round
finds each piece's lowest-ranked pair and merges it wherever it stands in the
piece, in all pieces at once; what is left when no pair can merge are the
tokens.  Pieces repeat a lot, so their counts are kept for later batches.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewardscope.llm.bpe import PIECES, tokenizer_path, vocabulary
from rewardscope.sources.tables import table_path

TOKEN_LIMIT = 512
#: Counts of pieces kept by a task; it starts afresh when they are this many.
KEPT_PIECES = 1_000_000


class MergeTable:
    """All pairs of neighbouring tokens that merge, by rank of the result."""

    def __init__(self, path: str):
        ranks, self.special = vocabulary(path)
        self.size = 1 + max(ranks.values())
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {}
        for token, rank in ranks.items():
            # Every way to cut a token into two others merges into it.
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left * self.size + right] = rank
        self.pairs = np.array(sorted(pairs), np.int64)
        self.ranks = np.array([pairs[p] for p in self.pairs.tolist()], np.int64)

    def rank(self, symbols: np.ndarray, piece: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Rank of the pairs that start at the places ``at``; ``size`` where a pair
        doesn't merge or would cross into the next piece."""
        after = np.minimum(at + 1, len(symbols) - 1)
        wanted = symbols[at] * self.size + symbols[after]
        found = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        merges = (self.pairs[found] == wanted) & (after > at) & (piece[at] == piece[after])
        return np.where(merges, self.ranks[found], self.size)

    def count(self, pieces: list[bytes]) -> np.ndarray:
        """Tokens in each piece.  Ranks are kept from round to round; only pairs
        beside a merge are looked up again."""
        counts = np.array([len(p) for p in pieces], np.int64)
        symbols = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        piece = np.repeat(np.arange(len(pieces)), counts)
        rank = self.rank(symbols, piece, np.arange(len(symbols)))
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, piece[1:] != piece[:-1]])
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.r_[starts, len(piece)]))
            at = np.flatnonzero((rank == lowest) & (rank < self.size))
            if not len(at):
                break
            # In a run such as "aaa" the pairs overlap: every other one merges, from the left.
            run_start = np.r_[True, np.diff(at) > 1]
            place = np.arange(len(at)) - np.maximum.accumulate(np.where(run_start, np.arange(len(at)), 0))
            at = at[place % 2 == 0]
            symbols[at] = rank[at]
            counts -= np.bincount(piece[at], minlength=len(pieces))
            # Pieces without a merge this round are done and leave the arrays.
            keep = lowest < self.size
            keep[at + 1] = False
            merged = np.cumsum(keep)[at] - 1
            symbols, piece, rank = symbols[keep], piece[keep], rank[keep]
            beside = np.r_[merged, merged[merged > 0] - 1]
            rank[beside] = self.rank(symbols, piece, beside)
        return counts


@functools.cache
def merge_table(path: str) -> MergeTable:
    return MergeTable(path)


def count_tokens(texts: list[str], table: MergeTable, known: dict[str, int]) -> list[int]:
    """Tokens in each text; ``known`` holds counts of pieces and grows."""
    special = regex.compile("|".join(map(regex.escape, table.special)) or r"(?!)")
    find = regex.compile(PIECES).findall
    pieces_of, specials = [], []
    for text in texts:
        parts = special.split(text)
        specials.append(len(parts) - 1)
        pieces_of.append(find(text) if len(parts) == 1 else [p for part in parts for p in find(part)])
    new = list({p for pieces in pieces_of for p in pieces if p not in known})
    # In slices, so that the arrays stay small however long the texts are.
    for at in range(0, len(new), 200_000):
        part = new[at : at + 200_000]
        known.update(zip(part, table.count([p.encode() for p in part]).tolist(), strict=True))
    return [sum(map(known.__getitem__, pieces)) + n for pieces, n in zip(pieces_of, specials, strict=True)]


def token_counts(docs: DataFrame, tokenizer: str, text: str = "text", key: str = "doc_id", limit: int = TOKEN_LIMIT) -> DataFrame:
    """``key``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` of every row.

    The counts are those of the ``tokenizers`` library for the same file,
    without added special tokens.  Null and empty texts have no tokens.
    """

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table, known = merge_table(tokenizer), {}
        for batch in batches:
            counts: list[int] = []
            # A few texts at a time, as their pieces take many times their size.
            for at in range(0, len(batch), 256):
                if len(known) > KEPT_PIECES:
                    known.clear()
                counts += count_tokens([t or "" for t in batch.slice(at, 256).to_pylist()], table, known)
            yield pa.array(counts, pa.int64())

    body = F.coalesce(F.col(text), F.lit(""))
    counted = docs.select(key, F.octet_length(body).cast("long").alias("n_bytes"), count(body).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def token_counts_job(spark, data_dir: str) -> DataFrame:
    """Token count of every document of the corpus."""
    return token_counts(spark.read.parquet(table_path(data_dir, "documents")), tokenizer_path())
