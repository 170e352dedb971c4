"""Read and write the fleet's stored tables.

A table is a Parquet dataset ``<root>/<name>.parquet`` (a file or a folder of
files). It is always read with its fixed schema from ``solarfleet.schemas``.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solarfleet import schemas
from solarfleet.functions.common import to_datetime


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema (no inference).

    A table written partitioned by ``date`` (as stored readings are) also gets its
    ``date`` column from the folder names, so time filters can prune its folders.
    """
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def between_times(df: DataFrame, ts_col: str, lo=None, hi=None, lo_inclusive: bool = True,
                  hi_inclusive: bool = True) -> DataFrame:
    """Rows with ``ts_col`` in a time range, pruning date partitions.

    Stored readings are partitioned by ``date`` (the UTC date of ``ts``). A filter on
    ``ts`` alone does not prune those folders, so when the DataFrame has a ``date``
    column the matching date range is added as well.
    """
    cond = F.lit(True)
    if lo is not None:
        lo_t = to_datetime(lo)
        cond = cond & ((F.col(ts_col) >= F.lit(lo_t)) if lo_inclusive else (F.col(ts_col) > F.lit(lo_t)))
        if "date" in df.columns:
            cond = cond & (F.col("date") >= F.lit(lo_t.astimezone(dt.timezone.utc).date()))
    if hi is not None:
        hi_t = to_datetime(hi)
        cond = cond & ((F.col(ts_col) <= F.lit(hi_t)) if hi_inclusive else (F.col(ts_col) < F.lit(hi_t)))
        if "date" in df.columns:
            cond = cond & (F.col("date") <= F.lit(hi_t.astimezone(dt.timezone.utc).date()))
    return df.filter(cond)
