"""Fixed-size filters that tell tasks which hashes are worth shuffling."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 22


def bit_filter(df: DataFrame, column: str) -> np.ndarray:
    """Half a megabyte of flags, at any table size, of the hashes in ``column``.

    A hash whose flag is unset does not occur; one whose flag is set may. The more hashes,
    the less the filter holds back, so it may only ever come before an exact join.
    """
    low = df.select(F.col(column).bitwiseAND(F.lit((1 << BITS) - 1)).cast("int").alias("low"))
    flags = np.zeros(1 << BITS, dtype=bool)
    flags[low.distinct().toPandas()["low"].to_numpy(dtype=np.int64)] = True
    return np.packbits(flags)


def unpack(packed: np.ndarray) -> np.ndarray:
    return np.unpackbits(packed).view(bool)


def may_occur(hashes: np.ndarray, flags: np.ndarray) -> np.ndarray:
    """Positions of the hashes whose flag is set."""
    return np.flatnonzero(flags[hashes.view(np.int64) & ((1 << BITS) - 1)])
