"""Compressing vectors to short codes with one codebook for each part of a vector.

The nearest entry is found on Walsh-Hadamard transforms. They only add and subtract, and
keep distances but for a fixed factor. Slowly changing components, which hold most of the
difference between vectors of real data, come first in sequency order, so most entries are
out of the race after a few of them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solarfleet.llm.integer_vectors import floor_means, matrix

LARGEST = 1 << 15  # components from here on, times 4,096, have no exact 64-bit distances in parts of 8


def learn_codebooks(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> np.ndarray:
    """Codebooks of all part positions, as an array of (part, entry, place in the part).

    ``vectors`` has ``vec_id`` and ``components``. The parts of the vectors with the smallest
    vec_ids are the first entries. Every round assigns each part to its nearest entry and
    moves the entries to the floor of their parts' means; an entry without parts stays. With
    fewer rows than ``entries``, codebooks are shorter; without rows they are empty. A NULL
    vec_id comes after all others, and rows that share one go by their vectors.
    """
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "components").limit(entries).collect()
    if not first:
        return np.zeros((parts, 0, 0), dtype=np.int64)
    start = np.array([row["components"] for row in first], dtype=np.int64).reshape(len(first), parts, -1)
    codebooks = np.ascontiguousarray(start.transpose(1, 0, 2))
    for _ in range(rounds):
        codebooks = floor_means(vectors, codebooks, lambda x, now=codebooks: (
            (part, nearest, values) for part, nearest, _, values in _nearest_by_part(x, now)))
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Add ``code`` (one byte for each part: its nearest entry) and ``error`` (the squared
    distance to what the code stands for) to ``vectors``, in place of ``components``."""
    kept = [field for field in vectors.schema if field.name != "components"]

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.zeros((batch.num_rows, len(codebooks)), dtype=np.uint8)
            error = np.zeros(batch.num_rows, dtype=np.int64)
            for part, nearest, distance, _ in _nearest_by_part(matrix(batch), codebooks):
                codes[:, part] = nearest
                error += distance
            yield pa.record_batch([*(batch.column(field.name) for field in kept),
                                   pa.array([row.tobytes() for row in codes], pa.binary()), pa.array(error)],
                                  names=[*(field.name for field in kept), "code", "error"])

    columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in kept)
    return vectors.mapInArrow(encode, f"{columns}, code binary, error long")


def decode_vector(code: bytes, codebooks: np.ndarray) -> np.ndarray:
    """The whole numbers that a code stands for."""
    return np.concatenate([codebooks[part, entry] for part, entry in enumerate(code)])


def _nearest_by_part(x: np.ndarray, codebooks: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each part position: its number, the nearest entries, their distances, and the parts."""
    width = codebooks.shape[2]
    for part, entries in enumerate(codebooks):
        values = x[:, part * width:(part + 1) * width]
        yield part, *nearest_entries(values, entries), values


def nearest_entries(values: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest of ``entries`` to each row and its squared distance; of equal ones the first."""
    if not len(values):
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    values, entries = by_sequency(values), by_sequency(entries)
    size = values.shape[1]
    early = max(1, size // 4)
    so_far = ((values[:, None, :early] - entries[None, :, :early]) ** 2).sum(axis=2)
    leader = entries[so_far.argmin(axis=1)]
    bound = ((values - leader) ** 2).sum(axis=1)
    row, entry = np.nonzero(so_far <= bound[:, None])
    so_far = so_far[row, entry]
    for place in range(early, size):
        so_far = so_far + (values[row, place] - entries[entry, place]) ** 2
        left = so_far <= bound[row]
        row, entry, so_far = row[left], entry[left], so_far[left]
    # At least the leader is left in every row, and entries are still in ascending order.
    begins = np.flatnonzero(np.diff(row, prepend=-1))
    least = np.minimum.reduceat(so_far, begins)
    best = np.flatnonzero(so_far == least[row])
    best = best[np.diff(row[best], prepend=-1) > 0]
    return entry[best], least // size


def by_sequency(values: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transforms of the rows, zero-padded to a power of two, by rising number of
    sign changes. Squared distances grow by the padded length as a factor."""
    size = 1 << (values.shape[1] - 1).bit_length()
    padded = np.zeros((len(values), size), dtype=np.int64)
    padded[:, :values.shape[1]] = values
    return _transform(padded)[:, np.argsort((np.diff(_transform(np.eye(size, dtype=np.int64))) != 0).sum(axis=1))]


def _transform(rows: np.ndarray) -> np.ndarray:
    size, half = rows.shape[1], 1
    while half < size:
        pairs = rows.reshape(len(rows), -1, 2, half)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(rows), size)
        half *= 2
    return rows
