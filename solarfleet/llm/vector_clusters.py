"""Clusters of vectors around centroids, by a tournament between the centroids.

Two centroids are the same distance from every point of a plane, their bisector. On which
side of it a vector lies takes one product with the plane's normal, so the winner of all
centroids takes one product less than there are centroids and no distance. With whole
numbers, every decision is exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solarfleet.llm.integer_vectors import floor_means, matrix

LARGEST = 1 << 16  # components from here on, times 1,024, have no exact 64-bit products over 64 places


def find_centroids(vectors: DataFrame, clusters: int = 8, rounds: int = 10, seed: str = "3") -> np.ndarray:
    """Centroids of ``vectors`` (``vec_id`` and ``components``), one row each.

    They start at the vectors whose ``<seed>:<vec_id>`` has the smallest SHA-256 digests, in
    that order; a NULL vec_id counts as an empty text, and rows that share a vec_id go by
    their vectors. Every round moves each centroid to the floor of the mean of the vectors
    nearest to it; one without vectors stays. A table with fewer rows has fewer centroids.
    """
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = vectors.select("components", draw.alias("draw")).orderBy("draw", "components").limit(clusters).collect()
    if not first:
        return np.zeros((0, 0), dtype=np.int64)
    centroids = np.array([row["components"] for row in first], dtype=np.int64)
    for _ in range(rounds):
        centroids = floor_means(vectors, centroids[None], lambda x, now=centroids: [(0, win_tournament(x, now), x)])[0]
    return centroids


def assign_clusters(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``vec_id``, the number of its nearest centroid as ``cluster`` and their squared ``distance``."""

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch)
            winners = win_tournament(x, centroids)
            yield pa.record_batch({"vec_id": batch.column("vec_id"), "cluster": pa.array(winners, pa.int32()),
                                   "distance": pa.array(((x - centroids[winners]) ** 2).sum(axis=1))})

    return vectors.select(F.col("vec_id").cast("long"), "components").mapInArrow(
        assign, "vec_id long, cluster int, distance long")


def win_tournament(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The number of the nearest centroid to each row of ``x``; of equal ones the smallest."""
    normals = 2 * (centroids[None] - centroids[:, None])  # [a, b] points from a to b
    squares = (centroids ** 2).sum(axis=1)
    thresholds = squares[None] - squares[:, None]
    winners = np.zeros(len(x), dtype=np.int64)
    for challenger in range(1, len(centroids)):
        side = np.einsum("ij,ij->i", x, normals[winners, challenger]) - thresholds[winners, challenger]
        winners[side > 0] = challenger
    return winners
