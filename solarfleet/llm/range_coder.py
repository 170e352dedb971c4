"""A static range asymmetric numeral system (rANS) over interleaved lanes.

All lanes advance together, so each step is a handful of array operations. Token ``t`` of
a block belongs to lane ``t % LANES``. States are 64 bits wide and give or take 32 bits.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

LANES = 1024
SCALE = 20  # frequencies add up to 2^20
CHECKPOINT_STEPS = 128
_LOWEST = np.uint64(1 << 31)
_WORD = np.uint64(32)
_SCALE = np.uint64(SCALE)
_SLOTS = np.uint64((1 << SCALE) - 1)


class Table(NamedTuple):
    """Frequencies of all symbols, where each one's range begins, and the symbol of every slot."""

    frequency: np.ndarray
    begin: np.ndarray
    symbol: np.ndarray


class Block(NamedTuple):
    words: np.ndarray  # uint32
    checkpoints: np.ndarray  # a row for every CHECKPOINT_STEPS steps: words read before it, then the lanes' states


def frequency_table(counts: np.ndarray) -> Table:
    """Scale counts to a sum of 2^20, with at least 1 for every symbol that occurs."""
    used = np.flatnonzero(counts)
    if len(used) > 1 << SCALE:
        raise ValueError(f"{len(used)} symbols occur; the table holds 2^{SCALE}")
    frequency = np.zeros(len(counts), dtype=np.int64)
    if len(used):
        spare = (1 << SCALE) - len(used)
        frequency[used] = 1 + (counts[used] * (spare / counts.sum())).astype(np.int64)
        frequency[np.argmax(frequency)] += (1 << SCALE) - frequency.sum()
    begin = np.cumsum(frequency) - frequency
    return Table(frequency.astype(np.uint64), begin.astype(np.uint64),
                 np.repeat(np.arange(len(counts), dtype=np.uint32), frequency))


def encode(symbols: np.ndarray, table: Table) -> Block:
    """Encode from the last step to the first, so that decoding runs forwards."""
    states = np.full(LANES, _LOWEST, dtype=np.uint64)
    frequency, begin = table.frequency[symbols], table.begin[symbols]
    limit, rest = frequency << np.uint64(63 - SCALE), np.uint64(1 << SCALE) - frequency
    words: list[np.ndarray] = []
    checkpoints, written = [], 0
    for at in range((len(symbols) - 1) // LANES * LANES, -1, -LANES):
        lanes = slice(at, at + LANES)
        x = states[:len(symbols) - at]
        full = x >= limit[lanes]
        words.append(x[full].astype(np.uint32))  # the lower half
        written += len(words[-1])
        x >>= full * _WORD
        # The quotient moves up by SCALE bits, and the remainder and the symbol's begin fill them.
        x += x // frequency[lanes] * rest[lanes]
        x += begin[lanes]
        if at % (CHECKPOINT_STEPS * LANES) == 0:
            checkpoints.append(np.concatenate([[np.uint64(written)], states]))
    stream = np.concatenate([*reversed(words), np.empty(0, dtype=np.uint32)])
    rows = np.array(checkpoints[::-1], dtype=np.uint64).reshape(-1, LANES + 1)
    rows[:, 0] = len(stream) - rows[:, 0]
    return Block(stream, rows)


def decode(block: Block, count: int, table: Table, checkpoint: int = 0) -> np.ndarray:
    """The symbols of a block of ``count``, from a checkpoint on."""
    if not count:
        return np.empty(0, dtype=np.int64)
    position, states = int(block.checkpoints[checkpoint, 0]), block.checkpoints[checkpoint, 1:].copy()
    first = checkpoint * CHECKPOINT_STEPS * LANES
    symbols = np.empty(count - first, dtype=np.int64)
    for at in range(0, len(symbols), LANES):
        x = states[:len(symbols) - at]
        slot = x & _SLOTS
        found = table.symbol[slot.view(np.int64)]
        symbols[at:at + LANES] = found
        x = table.frequency[found] * (x >> _SCALE) + slot - table.begin[found]
        short = np.flatnonzero(x < _LOWEST)
        x[short] = (x[short] << _WORD) | block.words[position:position + len(short)]
        position += len(short)
        states[:len(x)] = x
    if position != len(block.words) or (states != _LOWEST).any():
        raise ValueError("the block is damaged: its lanes do not end where they began")
    return symbols
