"""Stored tables whose partitions are replaced as a whole, by adding files only.

A write adds its rows under a version of their own, and then one row per replaced partition
to the list of versions. Readers take each partition's newest listed version. A write that
stops halfway is not listed, so it changes nothing and can simply run again; partitions that
a write does not touch are neither read nor written.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from solarfleet.sources import store

_VERSION = "_version"


def replace_partitions(df: DataFrame, path: str, by: str | None = None, emptied: DataFrame | None = None,
                       sort_within: list | None = None) -> None:
    """Make ``df`` the content of its partitions (its values of the column ``by``).

    Without ``by``, it becomes the whole table. Partitions listed in ``emptied`` that have no
    rows in ``df`` are left without rows. ``sort_within`` cuts and sorts the files by these
    columns.
    """
    spark, version = df.sparkSession, uuid.uuid4().hex
    rows = df.withColumn(_VERSION, F.lit(version))
    if sort_within:
        rows = rows.repartitionByRange(*sort_within).sortWithinPartitions(*sort_within)
    rows.write.mode("append").partitionBy(*([by] if by else []), _VERSION).parquet(path)
    if by is None:
        replaced = spark.range(1).select(F.lit(None).cast("string").alias("part"))
    else:
        written = spark.read.schema(rows.schema).parquet(path).filter(F.col(_VERSION) == version).select(by)
        replaced = (written if emptied is None else written.unionByName(emptied.select(by))).distinct()
        replaced = replaced.select(F.col(by).cast("string").alias("part"))
    listed = store.try_read(spark, f"{path}.versions")
    number = 1 + (0 if listed is None else listed.agg(F.max("number")).first()[0] or 0)
    (replaced.select("part", F.lit(number).cast("long").alias("number"), F.lit(version).alias(_VERSION))
     .coalesce(1).write.mode("append").parquet(f"{path}.versions"))


def read_current(spark: SparkSession, path: str, by: str | None = None) -> DataFrame | None:
    """The table as the last complete writes left it; None before the first one."""
    listed = store.try_read(spark, f"{path}.versions")
    if listed is None:
        return None
    newest = Window.partitionBy("part").orderBy(F.desc("number"))
    current = listed.withColumn("_n", F.row_number().over(newest)).filter("_n = 1").select("part", _VERSION)
    rows = store.try_read(spark, path)
    if by is None:
        return rows.join(current.select(_VERSION), _VERSION, "left_semi").drop(_VERSION)
    same = [F.col(f"_r.{_VERSION}") == F.col(f"_c.{_VERSION}"), F.col(f"_r.{by}").cast("string").eqNullSafe(F.col("_c.part"))]
    return rows.alias("_r").join(current.alias("_c"), same, "left_semi").drop(_VERSION)


def add_to_partitions(df: DataFrame, path: str, by: str, sort_within: list | None = None) -> None:
    """Add the rows of ``df``, which must be new, to the partitions that they belong to."""
    stored = read_current(df.sparkSession, path, by)
    if stored is not None:
        touched = df.select(F.col(by).alias("_touched")).distinct()
        df = df.unionByName(stored.join(touched, F.col(by).eqNullSafe(F.col("_touched")), "left_semi"))
    replace_partitions(df, path, by, sort_within=sort_within)
