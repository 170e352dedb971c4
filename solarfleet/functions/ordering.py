"""Row numbering that stays parallel under skew.

``row_number().over(Window.partitionBy(key))`` sends every row of a key to one task,
and a window with no partition sends the whole table to one task. Here the rows are
instead range-partitioned on (key, order) -- which splits a hot key across many
tasks -- and each row's number is its index inside its range partition plus the
count of rows of the same key in earlier partitions. The per-(partition, key)
counts form a small table (about one row per key plus one per partition).
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from solarfleet.session import shared_dir

_LOCAL_BITS = 33  # monotonically_increasing_id() = partition index << 33 | row index
_TIME_STEP = Decimal(2 ** 64)
_TIME_OFFSET = 10 ** 18  # microseconds; no date has an earlier time
_NUMBER_OFFSET = Decimal(2 ** 63)
_GROUP_LIMIT = 1000  # spark.sql.optimizer.windowGroupLimitThreshold: no limit before the shuffle beyond it


def number_rows(df: DataFrame, order: Sequence[Column], partition_by: Sequence[str] = (),
                name: str = "position") -> DataFrame:
    """Add ``name`` = 1, 2, ... in ``order`` within each ``partition_by`` group.

    ``order`` must be a total order within a group (end it with a unique key) so the
    numbering is deterministic.
    """
    keys = list(partition_by)
    sort_cols = [F.col(k).asc_nulls_first() for k in keys] + list(order)
    ranged = (df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
              .withColumn("_mid", F.monotonically_increasing_id())
              .withColumn("_pid", F.shiftright(F.col("_mid"), _LOCAL_BITS)))
    # Stored once: the counts and the join must see the same partitions, and two plans of
    # one range partitioning may cut the rows differently.
    shared_dir(df.sparkSession)
    ranged = ranged.checkpoint()
    runs = ranged.groupBy("_pid", *keys).agg(F.min("_mid").alias("_first"),
                                             F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    a, b = ranged.alias("_r"), runs.alias("_s")
    cond = F.col("_r._pid") == F.col("_s._pid")
    for k in keys:
        cond = cond & F.col(f"_r.{k}").eqNullSafe(F.col(f"_s.{k}"))
    out = a.join(b, cond).select(
        "_r.*", (F.col("_r._mid") - F.col("_s._first") + 1 + F.col("_s._before"))
        .cast("int").alias(name))
    return out.drop("_mid", "_pid")


def top_n_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int | None,
                  name: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each key in ``order`` and number them 1..n.

    With a rank filter of up to 1,000 Spark plans a ``WindowGroupLimit`` before the
    shuffle, so each task keeps at most ``n`` rows per key and a hot key never reaches one
    task whole. For a larger ``n``, and for ``n=None``, which keeps every row,
    :func:`number_rows` splits hot keys.
    """
    if n is None or n > _GROUP_LIMIT:
        numbered = number_rows(df, order, keys, name)
        return numbered if n is None else numbered.filter(F.col(name) <= n)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= n)


def order_code(t: Column, i: Column) -> Column:
    """Time ``t``, then whole number ``i``, as one decimal that sorts like the pair.

    Spark keeps maxima and minima of numbers in a hash table, but sorts its whole input for
    those of structs. NULLs sort first; :func:`code_time` and :func:`code_number` read the
    pair back, a NULL number as the smallest long.
    """
    time = F.coalesce(F.unix_micros(t) + F.lit(_TIME_OFFSET), F.lit(0).cast("long"))
    number = F.coalesce(i, F.lit(-2 ** 63)) + F.lit(_NUMBER_OFFSET)
    return (time * F.lit(_TIME_STEP) + number).cast("decimal(38,0)")


def code_time(code: Column) -> Column:
    time = F.call_function("div", code, F.lit(_TIME_STEP))
    return F.when(time > 0, F.timestamp_micros(time - F.lit(_TIME_OFFSET)))


def code_number(code: Column) -> Column:
    return (code % F.lit(_TIME_STEP) - F.lit(_NUMBER_OFFSET)).cast("long")
