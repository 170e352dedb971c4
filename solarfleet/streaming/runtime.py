"""Stored tables as streams, and running a stream to the end of its input."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from solarfleet import schemas


def table_stream(spark: SparkSession, path: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored table (a Parquet file or a folder of files) read as a file stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_stream_path(path))


def _stream_path(path: str) -> str:
    # A file stream source lists a folder; a table stored as one file (or as a folder
    # named like one) is addressed through a glob that matches only that name.
    head, name = os.path.split(path.rstrip("/"))
    if "." in name:
        stem, ext = name.rsplit(".", 1)
        return os.path.join(head, f"{stem}[.]{ext}")
    return path


def table_stream_of(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None):
    return table_stream(spark, os.path.join(root, f"{name}.parquet"), schemas.TABLES[name], max_files_per_trigger)


def run_to_end(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str,
               name: str | None = None) -> None:
    """Process everything available now, in micro-batches, then stop.

    Progress is kept in ``checkpoint``: a restarted run resumes after the last
    committed batch.
    """
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
