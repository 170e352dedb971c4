"""Packing of tokenised documents into training sequences of a fixed length."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solarfleet.llm.text import text_slices
from solarfleet.llm.tokens import encoder

BATCH_TOKENS = 8_000_000  # packed together; about 4,000 sequences of 2,048 tokens

_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 2048) -> DataFrame:
    """Tokenise documents and pack them into sequences of at most ``capacity`` tokens.

    Every document is its token ids followed by ``end_id``. Documents that are too long are
    cut into full sequences first; what is left, and every shorter document, goes by
    decreasing length into the open sequence with the least room that is enough.

    Returns one row per piece: ``doc_id``, ``start`` (ids of its document before it),
    ``length``, ``doc_tokens`` (of the document, end id included), ``sequence_id``,
    ``offset`` (place in the sequence, without gaps from 0) and ``ids`` (little-endian
    unsigned 32-bit). NULL and empty texts are a piece with the end id alone. Repeated rows
    and rows without doc_id are packed like any other.

    Each task packs what it reads, in batches of bounded size, so no ids are shuffled; only
    a batch's last sequences can have room left. A task that is run again gives the same
    rows if it reads the same.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        lambda batches: _pack(batches, tokenizer, end_id, capacity), _SCHEMA)


def _pack(batches: Iterable[pa.RecordBatch], tokenizer: str, end_id: int, capacity: int) -> Iterator[pa.RecordBatch]:
    end = np.array([end_id], dtype="<u4").tobytes()
    next_id = TaskContext.get().partitionId() << 33
    pieces: list[tuple] = []
    waiting = 0
    for batch in text_slices(batches):
        for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder(tokenizer).encode(batch.column("text"))):
            ids += end
            total = len(ids) // 4
            pieces += [(doc_id, start, min(capacity, total - start), total, ids[4 * start:4 * (start + capacity)])
                       for start in range(0, total, capacity)]
            waiting += total
        if waiting >= BATCH_TOKENS:
            next_id = yield from _placed(pieces, capacity, next_id)
            pieces, waiting = [], 0
    yield from _placed(pieces, capacity, next_id)


def _placed(pieces: list[tuple], capacity: int, next_id: int) -> Iterator[pa.RecordBatch]:
    sequences, offsets = best_fit([piece[2] for piece in pieces], capacity)
    names = [field.split()[0] for field in _SCHEMA.split(", ")]
    for at in range(0, len(pieces), 10_000):
        doc_ids, starts, lengths, totals, ids = zip(*pieces[at:at + 10_000])
        numbers = np.array(sequences[at:at + 10_000]) + next_id
        columns = [doc_ids, starts, lengths, totals, numbers, offsets[at:at + 10_000]]
        yield pa.record_batch([*(pa.array(c, pa.int64()) for c in columns), pa.array(ids, pa.binary())], names=names)
    return next_id + max(sequences, default=-1) + 1


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Best-fit decreasing: the sequence and the offset of every piece."""
    sequences, offsets = [0] * len(lengths), [0] * len(lengths)
    room = OpenSequences(capacity)
    opened = 0
    for piece in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = room.take(lengths[piece])
        if found is None:
            found, opened = (capacity, opened), opened + 1
        left, sequences[piece] = found
        offsets[piece] = capacity - left
        room.add(left - lengths[piece], sequences[piece])
    return sequences, offsets


class OpenSequences:
    """Open sequences by the room left in them: a segment tree counts them over ranges of room."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.by_room: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, room: int, sequence: int) -> None:
        self.by_room[room].append(sequence)
        self._change(room, 1)

    def take(self, needed: int) -> tuple[int, int] | None:
        """Remove and return (room, sequence) with the least room that is at least ``needed``."""
        node = self.leaves + needed
        while not self.counts[node]:
            while node & 1:  # a right child: what follows lies beyond its parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.counts[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._change(room, -1)
        return room, self.by_room[room].pop()

    def _change(self, room: int, by: int) -> None:
        node = self.leaves + room
        while node:
            self.counts[node] += by
            node >>= 1
