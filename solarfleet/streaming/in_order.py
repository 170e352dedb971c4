"""Stateful processing of each key's rows in time order, with Spark's state store and timers.

Rows wait in the state of their key until the watermark has passed them, when no earlier
row can come any more. Only keys with new rows or an expired timer are touched in a batch.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql.streaming.stateful_processor import StatefulProcessor

# Processors travel with their code, as the processes that run them may not find this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class InOrder(StatefulProcessor):
    """Passes a key's rows to :meth:`advance` in order of their first two columns, ``us`` and ``tie``.

    Subclasses name the columns of waiting rows in ``WAITING``, those of what they remember of
    a key in ``KNOWN``, and those of the result in ``RESULT``, as Spark schemas.
    """

    WAITING = KNOWN = RESULT = ""

    def advance(self, key: str, known: tuple | None, rows: list[tuple], until: int) -> tuple[tuple, list[tuple], int | None]:
        """Take the next ``rows`` of ``key``; all others are at ``until`` (in microseconds) or later.

        Returns what to remember, result rows, and a time to be called again at the latest.
        """
        raise NotImplementedError

    def init(self, handle) -> None:
        self.handle = handle
        self.waiting = handle.getListState("waiting", self.WAITING)
        self.known = handle.getValueState("known", self.KNOWN)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        if key[0] is not None:  # rows without a key only move the watermark
            names = [field.split()[0] for field in self.WAITING.split(", ")]
            fresh = [tuple(row[name] for name in names) for row in rows]
            self.waiting.appendList(fresh)
            self._wake(min(row[0] for row in fresh))
        return iter(())

    def handleInitialState(self, key, initialState, timerValues) -> None:
        """Keys that are followed from ``initialState.us`` on, whether rows come or not."""
        self._wake(initialState["us"])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        until = timerValues.getCurrentWatermarkInMs() * 1000
        rows = sorted({tuple(row) for row in self.waiting.get()} if self.waiting.exists() else (), key=lambda row: row[:2])
        due = [row for row in rows if row[0] < until]
        known = tuple(self.known.get()) if self.known.exists() else None
        known, result, wake = self.advance(key[0], known, due, until)
        self.known.update(known)
        if len(due) < len(rows):
            self.waiting.put(rows[len(due):])
            wake = min(us for us in (rows[len(due)][0], wake) if us is not None)
        else:
            self.waiting.clear()
        if wake is not None:
            self._wake(wake)
        names = [field.split()[0] for field in self.RESULT.split(", ")]
        return iter([Row(**dict(zip(names, row))) for row in result])

    def _wake(self, us: int) -> None:
        self.handle.registerTimer(us // 1000 + 1)

    def close(self) -> None:
        pass


def process_in_order(rows: DataFrame, processor: InOrder, path: str, checkpoint: str,
                     followed: DataFrame | None = None) -> None:
    """Run ``processor`` over a stream of rows by ``key`` with the event time ``at``, and append
    its results to the table ``path``, each once, until the stream has no more.

    ``followed`` (``key``, ``us``) has keys that are processed even if no rows come.
    """
    rows.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    initial = None if followed is None else followed.groupBy("key")
    result = rows.groupBy("key").transformWithState(processor, processor.RESULT, "Append", "eventTime", initial)
    (result.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


class Cooldown(InOrder):
    """Battery alerts: a candidate fires if it is the first of its device, if the last fired
    one is a cooldown older, or if the device was resolved since. Resolutions have no reading_id
    and come before candidates of their time."""

    WAITING = ("us long, tie long, reading_id long, site_id string, alert_type string, severity string, "
               "message string")
    KNOWN = "fired long, resolved boolean"
    RESULT = ("reading_id long, device_id string, site_id string, alert_type string, severity string, "
              "message string, us long")

    def __init__(self, cooldown_us: int):
        self.cooldown_us = cooldown_us

    def advance(self, key, known, rows, until):
        fired, resolved = known or (None, False)
        alerts = []
        for us, _, reading_id, *shown in rows:
            if reading_id is None:
                resolved = resolved or (fired is not None and us > fired)
            elif fired is None or resolved or us - fired >= self.cooldown_us:
                alerts.append((reading_id, key, *shown, us))
                fired, resolved = us, False
        return (fired, resolved), alerts, None


class Liveness(InOrder):
    """Changes of a device's status, which is 'offline' once it has been silent for the timeout."""

    WAITING = "us long, tie long, status string"
    KNOWN = "seen long, status string"
    RESULT = "device_id string, status string, us long"

    def __init__(self, timeout_us: int, end_us: int):
        self.timeout_us = timeout_us
        self.end_us = end_us

    def advance(self, key, known, rows, until):
        seen, status = known or (None, None)
        changes = []
        for us, now in [*((row[0], row[2]) for row in rows), (until, None)]:
            silent = None if seen is None else seen + self.timeout_us
            if silent is not None and silent < us and silent <= self.end_us and status != "offline":
                changes.append((key, "offline", silent))
                status = "offline"
            if now is not None:
                if now != status:
                    changes.append((key, now, us))
                seen, status = us, now
        again = None if seen is None or seen + self.timeout_us < until else seen + self.timeout_us
        return (seen, status), changes, again


class OfflineSweep(InOrder):
    """Alerts of a regular sweep for sites without a sighting, repeated after a cooldown."""

    WAITING = "us long, tie long"
    KNOWN = "seen long, fired long"
    RESULT = "site_id string, us long, seen long"

    def __init__(self, start_us: int, end_us: int, silence_us: int, tick_us: int, cooldown_us: int):
        self.start_us, self.tick_us, self.silence_us = start_us, tick_us, silence_us
        self.last_tick = (end_us - start_us) // tick_us
        self.pause = -(-cooldown_us // tick_us)

    def _next(self, seen: int | None, fired: int | None) -> int:
        """The first tick with an alert if the site is not seen again."""
        silent = 0 if seen is None else max(0, (seen + self.silence_us - self.start_us) // self.tick_us + 1)
        return silent if fired is None else max(silent, fired + self.pause)

    def advance(self, key, known, rows, until):
        seen, fired = known or (None, None)
        alerts = []
        for us in [*(row[0] for row in rows), until]:
            before = min(self.last_tick, -(-(us - self.start_us) // self.tick_us) - 1)
            while (tick := self._next(seen, fired)) <= before:
                alerts.append((key, self.start_us + tick * self.tick_us, seen))
                fired = tick
            if us != until:
                seen = us
        tick = self._next(seen, fired)
        return (seen, fired), alerts, self.start_us + tick * self.tick_us if tick <= self.last_tick else None
