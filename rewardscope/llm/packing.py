"""Packing tokenised documents into training sequences.

Bounded-space online packing: every task keeps a fixed number of open
sequences.  A document goes where it leaves the least room; if it fits
nowhere, the fullest sequence is topped up with its first tokens and emitted.
At the end of a task the open sequences are merged, so at most one stays
incomplete; it is cut into sequences whose lengths are powers of two, which
need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewardscope.llm.bpe import token_ids, tokenizer_path
from rewardscope.sources.tables import table_path

SEQUENCE_TOKENS = 1024
OPEN_SEQUENCES = 32
#: Ends every document.
END_ID = 0


class Packer:
    """Open sequences of one task.  Pieces are ``(document, start, ids)``."""

    def __init__(self, size: int, open_sequences: int):
        self.size = size
        self.sequences: list[list[tuple]] = [[] for _ in range(open_sequences)]
        self.room = np.full(open_sequences, size)

    def add(self, document: int, ids: np.ndarray) -> Iterator[list[tuple]]:
        """Place a document; yields the sequences that this completes."""
        start = 0
        while len(ids) - start >= self.size:
            yield [(document, start, ids[start : start + self.size])]
            start += self.size
        while start < len(ids):
            need = len(ids) - start
            fits = self.room >= need
            # Best fit if there is one, else the fullest takes what it can.
            at = int(np.where(fits, self.room, self.size + 1).argmin() if fits.any() else self.room.argmin())
            take = min(need, int(self.room[at]))
            self.sequences[at].append((document, start, ids[start : start + take]))
            self.room[at] -= take
            start += take
            if not self.room[at]:
                yield self._close(at)

    def _close(self, at: int) -> list[tuple]:
        full, self.sequences[at], self.room[at] = self.sequences[at], [], self.size
        return full

    def finish(self) -> Iterator[list[tuple]]:
        """Merge what is open into full sequences and power-of-two ones."""
        pieces = [p for at in np.argsort(self.room) for p in self.sequences[at]]
        left = sum(len(ids) for _, _, ids in pieces)
        while left:
            length = self.size if left >= self.size else 1 << (left.bit_length() - 1)
            sequence, need = [], length
            while need:
                document, start, ids = pieces.pop(0)
                sequence.append((document, start, ids[:need]))
                if len(ids) > need:
                    pieces.insert(0, (document, start + need, ids[need:]))
                need -= min(need, len(ids))
            left -= length
            yield sequence


def pack(docs: DataFrame, tokenizer: str, text: str = "text", key: str = "doc_id", size: int = SEQUENCE_TOKENS, open_sequences: int = OPEN_SEQUENCES) -> DataFrame:
    """Pieces of documents in packed sequences.

    Returns ``key``, ``start`` (ids of the document before the piece),
    ``length``, ``ids`` (32-bit little-endian), ``doc_tokens``, ``sequence_id``
    and ``offset`` within the sequence.  A null text is an empty one and still
    gets its end id.  Each task packs the documents it reads, so nothing is
    shuffled and a lost task is packed again as a whole.  ``size`` must be a
    power of two.
    """
    key_type = docs.schema[key].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(size, open_sequences)
        sequence_id = TaskContext.get().partitionId() << 33
        names = ["key", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

        def rows(sequences: list[list[tuple]]) -> pa.RecordBatch:
            nonlocal sequence_id
            columns = [[] for _ in names]
            for sequence in sequences:
                offset = 0
                for (name, tokens), start, ids in sequence:
                    for column, value in zip(columns, (name, start, len(ids), ids.tobytes(), tokens, sequence_id, offset), strict=True):
                        column.append(value)
                    offset += len(ids)
                sequence_id += 1
            return pa.RecordBatch.from_arrays([pa.array(columns[0], key_arrow), *(pa.array(c, t) for c, t in zip(columns[1:], kinds, strict=True))], names)

        kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        key_arrow = None
        for batch in batches:
            key_arrow = batch.column(0).type
            done: list[list[tuple]] = []
            for name, words in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.append(token_ids(words.as_py() or "", tokenizer), END_ID).astype("<u4")
                done.extend(packer.add((name, len(ids)), ids))
                if len(done) >= 512:
                    yield rows(done)
                    done = []
            yield rows(done)
        if key_arrow is not None:
            yield rows(list(packer.finish()))

    schema = f"key {key_type.simpleString()}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    packed = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text")).mapInArrow(run, schema)
    return packed.withColumnRenamed("key", key)


def digest(packed: DataFrame, key: str = "doc_id") -> DataFrame:
    """Pieces with a checksum of their ids in place of the ids."""
    return packed.select(key, "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def pack_documents_job(spark, data_dir: str) -> DataFrame:
    """Where every token of the corpus goes in 1024-token training sequences."""
    return digest(pack(spark.read.parquet(table_path(data_dir, "documents")), tokenizer_path()))
