"""Vectors as whole numbers, and exact means of them over a whole table.

Sums of whole numbers do not depend on their order, so results are the same however the
rows are dealt over tasks, which sums of floating-point numbers are not.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solarfleet.llm.storage import write_once


def integer_vectors(table: DataFrame, keep: list[str], scale: int, largest: int,
                    length: int | None = None, parts: int = 1, vector: str = "embedding") -> DataFrame:
    """Store the columns ``keep`` and ``components``: ``floor(scale * x)`` of every component.

    Rows are left out whose vector is NULL or empty, has a component that is NULL, not finite
    or ``largest`` or more in size (its square would not fit exactly), or has not ``length``
    components. Without ``length``, it is the commonest one that ``parts`` divides. Other
    columns of the table play no part, whatever their names. Repeated rows all stay.
    """
    sound = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < largest, F.lit(False)))
    sound = table.filter(F.col(vector).isNotNull() & (F.size(vector) > 0) & sound)
    if length is None:
        lengths = sound.groupBy(F.size(vector).alias("length")).agg(F.count("*").alias("n"))
        found = lengths.filter(F.col("length") % parts == 0).orderBy(F.desc("n"), F.desc("length")).first()
        length = found["length"] if found else 0
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("int"))
    return write_once(sound.filter(F.size(vector) == length).select(*keep, whole.alias("components")), "integer-vectors")


def matrix(batch: pa.RecordBatch) -> np.ndarray:
    """The ``components`` of a batch, one row for each vector."""
    return batch.column("components").flatten().to_numpy().astype(np.int64).reshape(batch.num_rows, -1)


def floor_means(vectors: DataFrame, means: np.ndarray,
                assign: Callable[[np.ndarray], Iterable[tuple[int, np.ndarray, np.ndarray]]]) -> np.ndarray:
    """Replace ``means[g, k]`` by the exact floor of the mean of what belongs to it.

    ``assign`` takes a matrix of vectors and gives, for every ``g``, the number ``k`` and the
    values of each row. Means that nothing belongs to stay. Tasks add up what they read; as
    many sums as ``means`` has numbers reach the driver.
    """
    shape = means.shape

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((shape[0], shape[1], shape[2] + 1), dtype=np.int64)  # the last place counts rows
        for batch in batches:
            for g, numbers, values in assign(matrix(batch)):
                for k in np.unique(numbers):
                    own = values[numbers == k]
                    totals[g, k] += np.append(own.sum(axis=0), len(own))
        used = np.flatnonzero(totals)
        yield pa.record_batch({"place": pa.array(used, pa.int64()), "total": pa.array(totals.ravel()[used], pa.int64())})

    sums = vectors.select("components").mapInArrow(add_up, "place long, total long")
    exact = np.zeros((shape[0], shape[1], shape[2] + 1), dtype=object)
    for row in sums.groupBy("place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect():
        exact.ravel()[row["place"]] = int(row["total"])
    counts = exact[:, :, -1:]
    return np.where(counts > 0, exact[:, :, :-1] // np.maximum(counts, 1), means).astype(np.int64)
