"""On-time rows of a stream, logged as they arrive, for queries that keep state per key.

The late-row rule compares a row with all rows before it, which no per-key state can do.
A first query therefore applies it and appends what is on time to a log; a second one reads
the log and keeps its state in Spark's state store. A batch that runs again after a stop may
log rows twice, so readers take equal rows as one.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solarfleet.functions.common import interval_micros
from solarfleet.functions.lateness import drop_late
from solarfleet.sources import store
from solarfleet.streaming.runtime import run_to_end

END_OF_TIME = dt.datetime(2200, 1, 1, tzinfo=dt.timezone.utc)


class ArrivalLog:
    """A log of on-time rows in the folder ``path``.

    Rows have a ``key``, an event time ``at`` and further columns as in ``columns``. Every
    batch also logs the newest time it saw under the key NULL, so that readers' watermarks
    move on where nothing else was logged.
    """

    def __init__(self, spark: SparkSession, path: str, columns: str, delay="10 minutes"):
        self.spark = spark
        self.rows = os.path.join(path, "rows")
        self.clock = os.path.join(path, "clock")
        self.checkpoint = os.path.join(path, "checkpoint")
        self.schema = spark.createDataFrame([], f"key string, at timestamp, {columns}").schema
        self.delay = delay

    def fill(self, stream: DataFrame, order: str, ts: str, select: Callable[[DataFrame], DataFrame],
             prepare: Callable[[DataFrame], DataFrame] = lambda batch: batch, late_rows: bool = False) -> None:
        """Log what ``stream`` has now and the log has not.

        ``prepare`` turns a batch into the rows that the late-row rule is about, ordered by
        ``order`` with the time ``ts``; ``select`` turns those on time into rows of the log.
        Rows without a time count as on time. With ``late_rows`` all rows do.
        """
        newest: list[int | None] = []

        def process(batch: DataFrame, batch_id: int) -> None:
            if not newest:
                newest.append(self._newest_before(batch_id))
            rows = prepare(batch).persist()
            kept = rows if late_rows else drop_late(rows, order, ts, interval_micros(self.delay), newest[0])
            latest = rows.agg(F.max(F.unix_micros(ts))).first()[0]
            newest[0] = max((us for us in (newest[0], latest) if us is not None), default=None)
            now = F.timestamp_micros(F.lit(newest[0]).cast("long"))
            self._append(select(kept).withColumn("at", F.coalesce("at", now)))
            if newest[0] is not None:
                tick = self.spark.createDataFrame([(batch_id, newest[0])], "batch_id long, us long")
                self._append(tick.select(F.timestamp_micros("us").alias("at")))
                tick.coalesce(1).write.mode("append").parquet(self.clock)
            rows.unpersist()

        run_to_end(stream, process, self.checkpoint)

    def finish(self) -> None:
        """State that no more rows will come, which releases all that readers still hold back."""
        self._append(self.spark.createDataFrame([(END_OF_TIME,)], "at timestamp"))

    def stream(self) -> DataFrame:
        """The log as a stream. No row on time is behind its watermark, which counts whole milliseconds."""
        delay = dt.timedelta(microseconds=interval_micros(self.delay)) + dt.timedelta(seconds=1)
        rows = self.spark.readStream.schema(self.schema).parquet(self.rows)
        return rows.withWatermark("at", f"{delay.total_seconds():.0f} seconds")

    def _append(self, rows: DataFrame) -> None:
        columns = [F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name)
                   for f in self.schema]
        rows.select(*columns).write.mode("append").parquet(self.rows)

    def _newest_before(self, batch_id: int) -> int | None:
        clock = store.try_read(self.spark, self.clock)
        return None if clock is None else clock.filter(F.col("batch_id") < batch_id).agg(F.max("us")).first()[0]
