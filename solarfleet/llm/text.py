"""Helpers of the document operators: row keys in Spark, words in Arrow batches.

Tasks work on slices of a few megabytes of text, whatever the size of the Arrow batches,
so their memory does not depend on how documents are dealt over partitions.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 2 << 20
NO_ID = -(2 ** 63)  # stands for a NULL doc_id and sorts below every other

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
NOT_LETTERS_OR_DIGITS = bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_BASE = 0x9E3779B97F4A7C15


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add ``_id`` and ``_text``, which together name a document row.

    ``_id`` is the doc_id (``NO_ID`` for NULL) and ``_text`` a hash of the text, so rows
    that share a doc_id but not the text stay apart. Rows equal in both are copies of one
    row, and every operator decides the same for each of them.
    """
    return docs.withColumns({"_id": F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)),
                             "_text": F.xxhash64("text")})


def text_slices(batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``size`` bytes of ``text`` (or one longer text)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths.astype(np.int64) + 1)
        first = 0
        while first < len(ends):
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(first, last - first)
            first = last


def utf8(column: pa.Array) -> list[bytes]:
    """The texts as UTF-8 bytes; NULL becomes an empty text."""
    return pc.fill_null(column, "").cast(pa.large_binary()).to_pylist()


class Words(NamedTuple):
    """Words of several texts in a row: text ``i`` has the words ``first[i]:first[i + 1]``."""

    hashes: np.ndarray  # uint64, equal for equal words
    first: np.ndarray
    starts: np.ndarray  # byte offsets in ``joined``
    ends: np.ndarray
    joined: np.ndarray


def find_words(texts: list[bytes], separators: bytes, lower: bool) -> Words:
    """Split texts at ASCII ``separators`` and hash the words, without a loop over words."""
    glue = separators[:1]
    joined = np.frombuffer(glue + glue.join(texts) + glue, dtype=np.uint8)
    if lower:
        joined = _LOWER[joined]
    inside = np.ones(256, dtype=bool)
    inside[list(separators)] = False
    in_word = inside[joined]
    edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts, ends = edges[0::2], edges[1::2]
    lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    text_ends = np.cumsum(lengths + 1)
    first = np.concatenate([[0], np.searchsorted(starts, text_ends, side="right")])
    return Words(_hash_words(joined[in_word], ends - starts), first, starts, ends, joined)


def _hash_words(letters: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit polynomial hash of every word; ``letters`` holds all words without gaps."""
    if not len(lengths):
        return np.empty(0, dtype=np.uint64)
    powers = np.full(int(lengths.max()), _BASE, dtype=np.uint64)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    offsets = np.cumsum(lengths) - lengths
    place = np.arange(len(letters)) - np.repeat(offsets, lengths)
    values = (letters.astype(np.uint64) + np.uint64(1)) * powers[place]
    return mix(np.add.reduceat(values, offsets))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over the whole range (a bijection)."""
    x = values.copy()
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` neighbouring words."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    total = np.full(n, size, dtype=np.uint64)
    for k in range(size):
        total *= np.uint64(_BASE)
        total += words[k:k + n]
    return mix(total)
