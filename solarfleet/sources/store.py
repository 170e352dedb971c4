"""Writing tables: immutable snapshots and idempotent appends.

Parquet files have no UPDATE or MERGE. A job therefore writes the next full version
of a table (a snapshot) to its own folder, and appends only rows whose key is not
stored yet, so re-running a job over the same input changes nothing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def try_read(spark: SparkSession, path: str, schema=None, fmt: str = "parquet") -> DataFrame | None:
    """The table at ``path``, or None when nothing has been written there yet."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    try:
        df = reader.load(path)
        df.schema  # resolves the path now rather than at the first action
        return df
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def write_snapshot(df: DataFrame, path: str, partition_by: list[str] | None = None,
                   sort_within: list | None = None) -> None:
    """Write a full table version to the new folder ``path``.

    A snapshot is written once: an existing folder is an error, never overwritten.
    """
    if sort_within:
        df = df.sortWithinPartitions(*sort_within)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_new(spark: SparkSession, df: DataFrame, path: str, key: list[str],
               partition_by: list[str] | None = None, sort_within: list | None = None,
               prune_col: str | None = None) -> None:
    """Append the rows of ``df`` whose ``key`` is not yet stored at ``path``.

    Re-running with the same rows appends nothing, and after a stop halfway only what is
    missing. With ``sort_within``, files are cut and sorted by these columns, so that a busy
    key spreads over several tasks and filters skip files. With ``prune_col`` (a partition column that is a function of the key, such as the
    date of a reading), only the stored partitions the new rows fall in are read. Files are
    listed before the write begins, so the anti-join never reads what is being written.
    """
    existing = try_read(spark, path)
    if existing is not None:
        if prune_col is not None:
            values = [r[0] for r in df.select(prune_col).distinct().collect()]
            existing = existing.filter(F.col(prune_col).isin(values))
        known = existing.select(*[F.col(k).alias(f"_known_{k}") for k in key]).distinct()
        same = [F.col(k).eqNullSafe(F.col(f"_known_{k}")) for k in key]  # NULL is a key value like any other
        df = df.join(known, same, "left_anti")
    if sort_within:
        df = df.repartitionByRange(*sort_within).sortWithinPartitions(*sort_within)
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
