"""Liveness: which devices have gone quiet and what that means for their sites."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solarfleet.functions.common import interval_micros, to_datetime
from solarfleet.functions.neighbours import with_neighbour_times

SITE_STATUS_COLUMNS = ["site_id", "site_name", "oem", "status", "last_seen"]


def _before(as_of, span) -> dt.datetime:
    return to_datetime(as_of) - dt.timedelta(microseconds=interval_micros(span))


def _newest_sighting(devices: DataFrame) -> DataFrame:
    return (devices.filter(F.col("site_id").isNotNull()).groupBy("site_id")
            .agg(F.max("last_seen").alias("_device_last_seen")))


def offline_sites(sites: DataFrame, devices: DataFrame, as_of, minutes: float = 60) -> DataFrame:
    """Sites whose newest device sighting is strictly older than ``as_of - minutes``, or
    that have none (no devices, or none ever seen)."""
    cutoff = F.lit(_before(as_of, dt.timedelta(minutes=minutes)))
    joined = sites.select("site_id", "site_name", "oem").join(_newest_sighting(devices), "site_id", "left")
    return (joined.filter(F.col("_device_last_seen").isNull() | (F.col("_device_last_seen") < cutoff))
            .select("site_id", "site_name", F.col("_device_last_seen").alias("last_seen"), "oem"))


def expire_devices(devices: DataFrame, as_of, timeout="2 minutes") -> DataFrame:
    """Devices with status 'offline' where ``last_seen < as_of - timeout``; a never-seen
    device (NULL last_seen) keeps its status."""
    cutoff = F.lit(_before(as_of, timeout))
    return devices.withColumn(
        "status", F.when(F.col("last_seen") < cutoff, F.lit("offline")).otherwise(F.col("status")))


def site_status(sites: DataFrame, devices: DataFrame, as_of, timeout="2 minutes") -> DataFrame:
    """Each site's status and last sighting derived from its devices.

    'ok' if an online device was seen after ``as_of - timeout``, else 'warning' if any
    device is online, else 'offline'; ``last_seen`` becomes the newest device sighting.
    Sites without devices keep their stored status and last_seen.
    """
    cutoff = F.lit(_before(as_of, timeout))
    online = F.col("status") == "online"
    per_site = (devices.filter(F.col("site_id").isNotNull()).groupBy("site_id")
                .agg(F.bool_or(online & (F.col("last_seen") > cutoff)).alias("_fresh"),
                     F.bool_or(online).alias("_online"),
                     F.max("last_seen").alias("_seen"),
                     F.count(F.lit(1)).alias("_n")))
    joined = sites.join(per_site, "site_id", "left")
    has_devices = F.col("_n").isNotNull()
    derived = (F.when(F.col("_fresh"), F.lit("ok")).when(F.col("_online"), F.lit("warning"))
               .otherwise(F.lit("offline")))
    return joined.select(
        "site_id", "site_name", "oem",
        F.when(has_devices, derived).otherwise(F.col("status")).alias("status"),
        F.when(has_devices, F.col("_seen")).otherwise(F.col("last_seen")).alias("last_seen"),
        *[c for c in sites.columns if c not in SITE_STATUS_COLUMNS])


def status_events(decoded: DataFrame) -> DataFrame:
    """(device_id, at, seq, status) of valid telemetry ('online') and status messages."""
    return (decoded.filter(F.col("kind").isin("telemetry", "status") & F.col("error_code").isNull())
            .select("device_id", F.col("received_at").alias("at"), "seq",
                    F.when(F.col("kind") == "telemetry", F.lit("online")).otherwise(F.col("status"))
                    .alias("status")))


def device_status_changes(events: DataFrame, timeout="2 minutes", end=None,
                          context: DataFrame | None = None) -> DataFrame:
    """Online and offline transitions per device, silence included.

    Each event sets its device's status at its time (ordered by time, then seq). When
    the next event comes more than ``timeout`` later, or none comes, the device turns
    'offline' at ``previous + timeout`` unless that is after ``end``. One row per change
    of status; a device's first event always counts.

    ``context`` (device_id, at, seq, status) holds each device's last event already
    processed: it anchors the timeline and only later changes are returned.
    """
    t_us = interval_micros(timeout)
    end_us = None if end is None else _epoch_us(to_datetime(end))
    ev = events.select("device_id", "at", "seq", "status", F.lit(False).alias("_ctx"))
    if context is not None:
        ev = ev.unionByName(context.select("device_id", "at", "seq", "status", F.lit(True).alias("_ctx")))
    timed = with_neighbour_times(ev, ["device_id"], "at", "seq", 24 * 3600 * 1_000_000, prev=None, nxt="_next")
    silent = (F.col("_next").isNull() | (F.col("_next") - F.col("_us") > F.lit(t_us)))
    off_us = F.col("_us") + F.lit(t_us)
    if end_us is not None:
        silent = silent & (off_us <= F.lit(end_us))
    offline = timed.filter(silent).select("device_id", off_us.alias("_us"), F.lit(None).cast("long").alias("seq"),
                                          F.lit("offline").alias("status"), F.lit(False).alias("_ctx"))
    timeline = (timed.select("device_id", "_us", "seq", "status", "_ctx").unionByName(offline)
                .withColumn("_at", F.timestamp_micros("_us")).drop("_us"))
    # The previous status on the timeline, from windows per (device, day) stitched at
    # the day edges, so a busy device is not held by one task.
    stitched = with_neighbour_times(timeline, ["device_id"], "_at", "seq", 24 * 3600 * 1_000_000,
                                    prev=None, nxt=None, carry="status")
    anchors = timeline.filter("_ctx").groupBy("device_id").agg(F.max("_at").alias("_anchor"))
    changes = (stitched.join(anchors, "device_id", "left")
               .filter(~F.col("_ctx") & (F.col("_anchor").isNull() | (F.col("_at") > F.col("_anchor"))))
               .filter(F.col("_prev_status").isNull() | (F.col("_prev_status") != F.col("status"))))
    return changes.select("device_id", "status", F.col("_at").alias("at"))


def _epoch_us(t: dt.datetime) -> int:
    return int((t - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(microseconds=1))
