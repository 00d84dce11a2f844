"""Pack tokenised documents into training sequences of a fixed length.

Each task packs the documents it reads, so nothing is shuffled.  It keeps a fixed
number of open sequences.  A piece goes to the open sequence with the least free space
that still holds it; where none does, a new one is opened, and if that would be one too
many, the fullest is closed first.  Free spaces are the bits of one integer, so the best
fit is the lowest set bit from the piece's length on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from harborline.llm.arrow import prepare, without
from harborline.llm.tokens import WordEncoder, default_vocabulary

#: Tokens read ahead by a task; the pieces among them are placed longest first.
LOOKAHEAD_TOKENS = 12_000_000

PIECE_FIELDS = StructType([
    StructField("piece", IntegerType()), StructField("start", LongType()), StructField("length", LongType()),
    StructField("ids", BinaryType()), StructField("sequence_id", LongType()), StructField("offset", LongType()),
])


class OpenSequences:
    """Open sequences by free space; ``place`` returns (sequence number, offset) of a piece."""

    def __init__(self, capacity: int, most_open: int):
        self.capacity, self.most_open = capacity, most_open
        self._by_free: list[list[int]] = [[] for _ in range(capacity + 1)]
        self._free_bits = 0
        self._open = self.started = 0

    def _take(self, free: int) -> int:
        numbers = self._by_free[free]
        number = numbers.pop()
        if not numbers:
            self._free_bits ^= 1 << free
        self._open -= 1
        return number

    def place(self, length: int) -> tuple[int, int]:
        fitting = self._free_bits >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            number = self._take(free)
        else:
            number, free = self.started, self.capacity
            self.started += 1
        left = free - length
        if left:
            if self._open == self.most_open:
                self._take((self._free_bits & -self._free_bits).bit_length() - 1)
            self._by_free[left].append(number)
            self._free_bits |= 1 << left
            self._open += 1
        return number, self.capacity - free


def pieces_of(length: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: full ones, after a first one that holds the rest."""
    first = length % capacity or capacity
    return [(0, first)] + [(start, capacity) for start in range(first, length, capacity)]


def pack_documents(docs: DataFrame, text: str = "text", vocabulary: str | None = None, capacity: int = 2048,
                   end_id: int = 0, most_open: int = 4096, lookahead: int = LOOKAHEAD_TOKENS) -> DataFrame:
    """One row per piece of a document, with its token ids and its place in a sequence.

    Adds ``piece``, ``start``, ``length``, ``ids`` (little-endian unsigned 32-bit),
    ``sequence_id`` and ``offset`` to the other columns of ``docs``, which lose ``text``.
    Each document ends with ``end_id``.  Only documents longer than ``capacity`` are cut.
    A null text counts as empty: its sequence holds ``end_id`` alone.  Repeated rows are
    packed each; an empty table gives no rows; columns named like an added one are replaced.
    """
    prepare(docs)
    vocabulary = vocabulary or default_vocabulary()
    added = PIECE_FIELDS.names
    kept = without(docs, [text, *added])
    names = kept.columns
    schema = StructType([StructField(f.name, f.dataType, True) for f in kept.schema] + list(PIECE_FIELDS))
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sequences = WordEncoder(vocabulary), OpenSequences(capacity, most_open)
        base = TaskContext.get().partitionId() << 36
        rows: list[pa.RecordBatch] = []
        read: list[bytes] = []
        waiting = 0

        def placed() -> Iterator[pa.RecordBatch]:
            pieces = [(length, row, piece, start) for row, ids in enumerate(read)
                      for piece, (start, length) in enumerate(pieces_of(len(ids) // 4, capacity))]
            pieces.sort(key=lambda p: (-p[0], p[1], p[2]))
            table = pa.Table.from_batches(rows).combine_chunks()
            for at in range(0, len(pieces), 4096):
                part = pieces[at:at + 4096]
                places = [sequences.place(p[0]) for p in part]
                own = table.take(pa.array([p[1] for p in part], pa.int64())).combine_chunks()
                columns = [own.column(n).combine_chunks() for n in names] + [
                    pa.array([p[2] for p in part], pa.int32()), pa.array([p[3] for p in part], pa.int64()),
                    pa.array([p[0] for p in part], pa.int64()),
                    pa.array([read[p[1]][4 * p[3]:4 * (p[3] + p[0])] for p in part], pa.binary()),
                    pa.array([base + n for n, _ in places], pa.int64()), pa.array([o for _, o in places], pa.int64())]
                columns = [c.chunk(0) if isinstance(c, pa.ChunkedArray) else c for c in columns]
                yield pa.RecordBatch.from_arrays(columns, names=[*names, *added])

        for batch in batches:
            ids = [i + end for i in encoder.encode([t or "" for t in batch.column(len(names)).to_pylist()])]
            rows.append(batch.select(list(range(len(names)))))
            read += ids
            waiting += sum(map(len, ids)) // 4
            if waiting >= lookahead:
                yield from placed()
                rows, read, waiting = [], [], 0
        if read:
            yield from placed()

    picked = docs.select(*[docs[f"`{n}`"] for n in names], docs[f"`{text}`"].cast("string").alias("__text"))
    return picked.mapInArrow(run, schema)
