"""Previous and next row times within a group, without sending a busy group to one task.

A plain ``lag``/``lead`` over ``Window.partitionBy(device)`` gives a busy device's
whole history to one task. Here the window is partitioned by (group, time bucket);
only the first and last row of each bucket need a neighbour from another bucket, and
those come from a small per-(group, bucket) summary (about one row per bucket).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_neighbour_times(df: DataFrame, group_cols: Sequence[str], ts_col: str, tie_col: str,
                         bucket_us: int, prev: str | None = "_prev_us",
                         nxt: str | None = "_next_us", carry: str | None = None) -> DataFrame:
    """Add the epoch-microsecond time of the previous and next row of each group.

    Rows are ordered by (``ts_col``, ``tie_col``); rows with equal times are neighbours
    too. Adds ``_us`` (this row's time) and the requested ``prev`` / ``nxt`` columns,
    NULL at the group's ends. With ``carry``, also adds ``_prev_<carry>``: that column's
    value on the previous row. Rows with a NULL time are dropped.
    """
    keys = list(group_cols)
    base = (df.filter(F.col(ts_col).isNotNull())
            .withColumn("_us", F.unix_micros(F.col(ts_col)))
            .withColumn("_bk", F.floor(F.col("_us") / F.lit(bucket_us))))
    in_bucket = Window.partitionBy(*keys, "_bk").orderBy("_us", tie_col)
    last_of_bucket = [F.max_by(F.col(carry), F.struct("_us", tie_col)).alias("_blast")] if carry else []
    buckets = base.groupBy(*keys, "_bk").agg(F.min("_us").alias("_bmin"), F.max("_us").alias("_bmax"),
                                             *last_of_bucket)
    across = Window.partitionBy(*keys).orderBy("_bk")
    edges = buckets.select(*keys, "_bk",
                           F.lag("_bmax").over(across).alias("_before"),
                           F.lead("_bmin").over(across).alias("_after"),
                           *([F.lag("_blast").over(across).alias("_vbefore")] if carry else []))
    out = base
    if prev or carry:
        out = out.withColumn("_lag", F.lag("_us").over(in_bucket))
    if carry:
        out = out.withColumn("_lagv", F.lag(carry).over(in_bucket))
    if nxt:
        out = out.withColumn("_lead", F.lead("_us").over(in_bucket))
    out = out.join(edges, [*keys, "_bk"], "left")
    if prev:
        out = out.withColumn(prev, F.coalesce(F.col("_lag"), F.col("_before")))
    if carry:
        out = out.withColumn(f"_prev_{carry}", F.when(F.col("_lag").isNotNull(), F.col("_lagv"))
                             .otherwise(F.col("_vbefore")))
    if nxt:
        out = out.withColumn(nxt, F.coalesce(F.col("_lead"), F.col("_after")))
    return out.drop("_bk", "_lag", "_lagv", "_lead", "_before", "_after", "_vbefore")


def fill_forward(df: DataFrame, group_cols: Sequence[str], ts_col: str, tie_col: str, value_col: str,
                 bucket_us: int, name: str) -> DataFrame:
    """Add ``name``: the last non-NULL ``value_col`` at or before each row of its group in
    (``ts_col``, ``tie_col``) order.

    Windows run per (group, time bucket); a row whose bucket holds no earlier value
    takes the last value of the nearest earlier bucket from a per-bucket summary.
    ``value_col`` must grow with the order (like a start time), so a bucket's last
    value is its greatest.
    """
    keys = list(group_cols)
    base = df.withColumn("_fb", F.floor(F.unix_micros(F.col(ts_col)) / F.lit(bucket_us)))
    upto = (Window.partitionBy(*keys, "_fb").orderBy(ts_col, tie_col)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    inside = base.withColumn("_fin", F.last(value_col, ignorenulls=True).over(upto))
    summary = base.groupBy(*keys, "_fb").agg(F.max(value_col).alias("_fmax"))
    earlier = Window.partitionBy(*keys).orderBy("_fb").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(*keys, "_fb", F.max("_fmax").over(earlier).alias("_fprev"))
    out = inside.join(summary, [*keys, "_fb"], "left")
    return out.withColumn(name, F.coalesce(F.col("_fin"), F.col("_fprev"))).drop("_fb", "_fin", "_fprev")
