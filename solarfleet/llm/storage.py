"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from solarfleet.session import new_run_dir


def write_once(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` to a fresh folder under the shared folder and return the stored table.

    What reads it later neither computes ``df`` again nor depends on the executors that
    did. The folder lies under ``<shared folder>/runs`` and is left there, because results
    that are still to be computed read it.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
