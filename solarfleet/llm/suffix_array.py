"""A suffix array of bytes by two-stage sorting, ordered to a fixed depth."""

from __future__ import annotations

import numpy as np


def sort_suffixes(data: np.ndarray, depth: int) -> np.ndarray:
    """Positions of all suffixes of ``data`` (uint8), ordered by their first ``depth`` bytes.

    ``data`` must end with a 0 after another byte. Only suffixes smaller than their
    successor (the one that starts a byte later) are sorted directly. The others follow
    from one scan over the buckets of first bytes: a suffix larger than its successor comes
    into its bucket when the scan meets that successor, and so in the right order.
    """
    n = len(data)
    step = np.diff(data.astype(np.int16))
    changes = np.flatnonzero(step)  # equal neighbours compare like the next ones that differ
    smaller = np.append(step[changes[np.searchsorted(changes, np.arange(n - 1))]] > 0, True)

    direct = np.flatnonzero(smaller)
    direct = direct[np.argsort(prefixes(data, depth)[direct], kind="stable")]
    ends = np.searchsorted(data[direct], np.arange(257))
    buckets: dict[int, list[np.ndarray]] = {c: [] for c in range(256)}
    order = []
    for c in np.unique(data):
        found = buckets[int(c)]
        newest = np.concatenate(found) if found else direct[:0]
        while len(newest):  # runs of one byte are found from their ends
            newest = _before(newest, data, smaller, lambda first: first == c)
            found.append(newest)
        found.append(direct[ends[c]:ends[c + 1]])
        bucket = np.concatenate(found)
        order.append(bucket)
        induced = _before(bucket, data, smaller, lambda first: first > c)
        induced = induced[np.argsort(data[induced], kind="stable")]
        firsts, at = np.unique(data[induced], return_index=True)
        for first, part in zip(firsts, np.split(induced, at[1:])):
            buckets[int(first)].append(part)
    return np.concatenate(order)


def _before(suffixes, data, smaller, wanted):
    """The suffixes one byte longer that are larger than these and whose first byte is wanted."""
    longer = suffixes[suffixes > 0] - 1
    return longer[~smaller[longer] & wanted(data[longer])]


def prefixes(data: np.ndarray, depth: int) -> np.ndarray:
    """The first ``depth`` bytes of every suffix, as views into one padded copy of ``data``."""
    padded = np.concatenate([data, np.zeros(depth, dtype=np.uint8)])
    return np.ndarray(shape=(len(data),), dtype=f"S{depth}", buffer=padded.data, strides=(1,))


def repeated_prefixes(data: np.ndarray, depth: int) -> np.ndarray:
    """For every position, whether ``depth`` bytes from there on, none of them 0, stand elsewhere too."""
    order = sort_suffixes(data, depth)
    starts = prefixes(data, depth)
    left, right = order[:-1], order[1:]
    padded = np.concatenate([data, np.zeros(depth, dtype=np.uint8)])
    for offset in (0, 1, 2, 3, depth // 2, depth - 1):  # most neighbours differ early or late
        same = padded[left + offset] == padded[right + offset]
        left, right = left[same], right[same]
    zeros = np.concatenate([[0], np.cumsum(padded == 0)])
    whole = zeros[left + depth] == zeros[left]
    left, right = left[whole], right[whole]
    repeated = np.zeros(len(data), dtype=bool)
    for at in range(0, len(left), 50_000):
        a, b = left[at:at + 50_000], right[at:at + 50_000]
        same = starts[a] == starts[b]
        repeated[a[same]] = repeated[b[same]] = True
    return repeated
