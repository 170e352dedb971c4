"""Dealing documents over shards through a fixed number of virtual slots.

A record's hash gives it one of 4,096 slots for good. Which shard holds a slot is written in
a small map, whose versions are kept: rebalancing edits the map and moves the records of
few slots, and no record is hashed anew.
"""

from __future__ import annotations

from collections import Counter

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 4096


def with_slots(docs: DataFrame) -> DataFrame:
    """Add ``size`` (UTF-8 bytes of the text, none for NULL, plus 1), ``text_crc32`` and
    ``virtual_slot``, replacing columns of these names.

    The slot follows from doc_id and text, so rows that only share a doc_id spread out.
    Rows equal in both share a slot. The checksum of a NULL text is that of an empty one.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    return docs.withColumns({
        "size": F.length(text).cast("long") + 1, "text_crc32": F.crc32(text),
        "virtual_slot": F.pmod(F.xxhash64("doc_id", "text"), F.lit(SLOTS)).cast("int")})


def read_map(spark: SparkSession, path: str, version: int) -> dict[int, int]:
    """The shard of every slot in one version of the map."""
    return {row.slot: row.shard for row in spark.read.parquet(f"{path}/version={version}").collect()}


def rebalance(slotted: DataFrame, path: str, shards: int) -> int:
    """Write the next version of the slot map at ``path`` and return its number.

    The first version deals the slots out in turn. Each later one starts from the version
    before it and moves slots between the fullest and the emptiest shard while that brings
    them closer. Only the bytes of every slot are collected, 4,096 numbers at any size.
    """
    spark = slotted.sparkSession
    sizes = {row.virtual_slot: row.size for row in slotted.groupBy("virtual_slot").agg(F.sum("size").alias("size")).collect()}
    version = _latest(spark, path)
    slot_map = move_slots(sizes, read_map(spark, path, version), shards) if version else {s: s % shards for s in range(SLOTS)}
    rows = spark.createDataFrame(sorted(slot_map.items()), "slot int, shard int")
    rows.coalesce(1).write.parquet(f"{path}/version={version + 1}")
    return version + 1


def _latest(spark: SparkSession, path: str) -> int:
    """The last version written, or 0 if there is none."""
    try:
        return spark.read.schema("slot int, shard int, version int").parquet(path).agg(F.max("version")).head()[0] or 0
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return 0
        raise


def move_slots(sizes: dict[int, int], slot_map: dict[int, int], shards: int) -> dict[int, int]:
    """Even out the shards' bytes by moving single slots, as few as that takes."""
    slot_map = {slot: shard % shards for slot, shard in slot_map.items()}
    load = Counter({shard: 0 for shard in range(shards)})
    for slot, size in sizes.items():
        load[slot_map[slot]] += size
    while True:
        full, empty = max(load, key=load.get), min(load, key=load.get)
        gap = load[full] - load[empty]
        fitting = [slot for slot, size in sizes.items() if slot_map[slot] == full and size < gap]
        if not fitting:
            return slot_map
        slot = min(fitting, key=lambda s: (abs(gap - 2 * sizes[s]), s))
        slot_map[slot] = empty
        load[full] -= sizes[slot]
        load[empty] += sizes[slot]


def place(slotted: DataFrame, path: str, version: int) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's place in its shard from 0 on, without gaps.

    Rows are numbered within their virtual slot, which holds a few thousandths of the
    corpus at most, and each virtual slot follows the one before it in its shard.
    """
    slot_map = slotted.sparkSession.read.parquet(f"{path}/version={version}").withColumnRenamed("slot", "virtual_slot")
    counts = slotted.groupBy("virtual_slot").agg(F.count("*").alias("_rows")).join(F.broadcast(slot_map), "virtual_slot")
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("virtual_slot", "shard", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    numbered = slotted.withColumn("_number", F.row_number().over(within) - 1).drop("shard", "slot")
    placed = numbered.join(F.broadcast(starts), "virtual_slot")  # a row for each of the 4,096 slots
    return placed.withColumn("slot", F.col("_start") + F.col("_number")).drop("_start", "_number")
