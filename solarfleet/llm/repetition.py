"""Quality rules on repetition inside a text, found with a suffix array over its words.

The suffix array orders all suffixes of a text; neighbours in it share the longest common
prefixes. A suffix whose longest prefix shared with a neighbour has L words starts a
passage of L words that stands in the text a second time, and no longer one. Together
these passages are the maximal repeated ones, and their union is what the text repeats.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solarfleet.llm.text import WHITE_SPACE, Words, find_words, mix, text_slices, utf8

SYMBOLS = b"#*$%&|<>"

_SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "n_covered long, longest_repeat long")


def judge_repetition(docs: DataFrame, min_words: int = 50, max_repeat_percent: int = 50, min_passage: int = 5,
                     max_covered: float = 0.3, max_longest: int = 100) -> DataFrame:
    """Measure repetition in every text and say which texts to keep.

    Returns one row per row of ``docs``: ``doc_id``; ``n_words`` and ``word_chars`` (their
    characters); ``n_symbols`` (characters of ``#*$%&|<>``); ``n_dup_lines`` (lines with a
    word that equal an earlier line); ``n_repeat_words`` (words inside three-word runs that
    occur twice or more); ``n_covered`` (words inside repeated passages of at least
    ``min_passage`` words); ``longest_repeat`` (words of the longest repeated passage).

    ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeat_percent`` of
    them in repeated three-word runs. ``kept``: not base_failed, at most the share
    ``max_covered`` of the words in repeated passages, and no repeat over ``max_longest``
    words. NULL and empty texts have no words and are not kept.
    """
    measured = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        lambda batches: _measure(batches, min_passage), _SCHEMA)
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn(
        "kept", ~failed & (F.col("n_covered") <= max_covered * F.col("n_words"))
        & (F.col("longest_repeat") <= max_longest))


def _measure(batches: Iterable[pa.RecordBatch], min_passage: int) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        texts = utf8(batch.column("text"))
        words = find_words(texts, WHITE_SPACE, lower=False)
        repeats = repeat_lengths(words)
        lines = [[x for x in text.split(b"\n") if x.strip()] for text in texts]
        columns = [
            np.diff(words.first),
            _per_text(_characters(words), words.first),
            [len(text) - len(text.translate(None, SYMBOLS)) for text in texts],
            [len(x) - len(set(x)) for x in lines],
            _per_text(_covered(np.where(repeats >= 3, 3, 0)), words.first),
            _per_text(_covered(np.where(repeats >= min_passage, repeats, 0)), words.first),
            [int(repeats[a:b].max(initial=0)) for a, b in zip(words.first, words.first[1:])],
        ]
        names = [name.split()[0] for name in _SCHEMA.split(", ")]
        yield pa.record_batch([batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns)], names=names)


def _per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of the words' values for every text."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[first])


def _characters(words: Words) -> np.ndarray:
    """Characters of every word: its UTF-8 bytes that start a character."""
    before = np.concatenate([[0], np.cumsum((words.joined & 0xC0) != 0x80)])
    return before[words.ends] - before[words.starts]


def _covered(lengths: np.ndarray) -> np.ndarray:
    """1 for every word inside a span that starts at some word and has that word's length."""
    edges = np.bincount(np.arange(len(lengths)) + lengths, minlength=len(lengths) + 1)
    return (np.cumsum(1 - edges[:len(lengths)]) > 0).astype(np.int64)


def repeat_lengths(words: Words) -> np.ndarray:
    """For every word: how many words from it on also stand elsewhere in the same text."""
    texts = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first)).astype(np.uint64)
    order, levels = suffix_array(words.hashes ^ mix(texts))
    common = common_prefixes(order, levels)
    longest = np.zeros(len(order), dtype=np.int64)
    if len(order):
        longest[order] = np.maximum(np.append(common, 0), np.insert(common, 0, 0))
    return longest


def suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, list[tuple[int, np.ndarray]]]:
    """Order all suffixes by prefix doubling, over any number of texts at once.

    Texts must not share symbols, so suffixes of two texts never agree. Also returns for
    every doubled prefix length the suffixes' ranks by that prefix, from which
    :func:`common_prefixes` works. Suffixes that are told apart already are not sorted again.
    """
    order = np.argsort(symbols, kind="stable")
    ranks = np.full(len(symbols) + 1, -1, dtype=np.int64)  # the last one stands for every end
    slots, keys, length, levels = np.arange(len(order)), symbols[order], 1, []
    while True:
        is_new = np.ones(len(keys) + 1, dtype=bool)
        is_new[1:-1] = keys[1:] != keys[:-1]
        heads = slots[np.maximum.accumulate(np.where(is_new[:-1], np.arange(len(keys)), 0))]
        ranks = ranks.copy()
        ranks[order[slots]] = heads
        levels.append((length, ranks))
        slots = slots[~(is_new[:-1] & is_new[1:])]
        if not len(slots):
            return order, levels
        suffixes = order[slots]
        following = ranks[np.minimum(suffixes + length, len(symbols))]
        keys = ranks[suffixes] * (len(symbols) + 1) + following + 1
        by_key = np.argsort(keys, kind="stable")
        order[slots], keys = suffixes[by_key], keys[by_key]
        length *= 2


def common_prefixes(order: np.ndarray, levels: list[tuple[int, np.ndarray]]) -> np.ndarray:
    """Length of the common prefix of each two neighbours in a suffix array."""
    common = np.zeros(max(0, len(order) - 1), dtype=np.int64)
    ranks = levels[0][1]
    pairs = np.flatnonzero(ranks[order[:-1]] == ranks[order[1:]])
    left, right = order[:-1][pairs], order[1:][pairs]
    for length, ranks in reversed(levels):
        step = np.where(ranks[left] == ranks[right], length, 0)
        common[pairs] += step
        left = np.minimum(left + step, len(order))
        right = np.minimum(right + step, len(order))
    return common
