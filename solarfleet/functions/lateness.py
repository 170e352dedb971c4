"""The late-row rule of streams delivered in sequence order.

A row is late when its event time is more than ``delay`` before the greatest event
time of all rows earlier in sequence order. The running maximum is computed in
blocks of consecutive sequence numbers: a window inside each block, plus the maximum
of all earlier blocks from a small per-block summary, so no task ever holds the
whole stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 1 << 20


def with_prior_max(df: DataFrame, order_col: str, ts_col: str, prior_max_us: int | None = None,
                   block: int = BLOCK) -> DataFrame:
    """Add ``_prior_us``: the greatest epoch-microsecond ``ts_col`` of rows with a smaller
    ``order_col`` (and ``prior_max_us``, the maximum of earlier batches)."""
    b = (df.withColumn("_us", F.unix_micros(F.col(ts_col)))
         .withColumn("_blk", F.floor(F.col(order_col) / F.lit(block))))
    inside = Window.partitionBy("_blk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    b = b.withColumn("_in", F.max("_us").over(inside))
    blocks = b.groupBy("_blk").agg(F.max("_us").alias("_bmax"))
    earlier = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("_blk", F.max("_bmax").over(earlier).alias("_before"))
    prior: Column = F.greatest(F.col("_in"), F.col("_before"))
    if prior_max_us is not None:
        prior = F.greatest(prior, F.lit(prior_max_us))
    return b.join(blocks, "_blk", "left").withColumn("_prior_us", prior).drop("_blk", "_in", "_before")


def drop_late(df: DataFrame, order_col: str, ts_col: str, delay_us: int,
              prior_max_us: int | None = None) -> DataFrame:
    """Rows that are not late (rows with a NULL time are kept)."""
    marked = with_prior_max(df, order_col, ts_col, prior_max_us)
    late = F.coalesce(F.col("_us") < F.col("_prior_us") - F.lit(delay_us), F.lit(False))
    return marked.filter(~late).drop("_us", "_prior_us")
