"""The continuous jobs as Structured Streaming queries.

Every job reads its source table as a stream (``max_files_per_trigger`` sets the
micro-batch size), processes what is there now, keeps its progress and state in
checkpoints under ``out_root``, and returns its final output table. Any number of
micro-batches, stops and restarts gives the same final output as the batch job.

Streams delivered in sequence order use one late rule: a row more than ``delay`` older
than the newest earlier row is ignored. Rows on time wait in the state of their key until
the watermark has passed them, so results never depend on where one micro-batch ends and
the next begins. With ``final=True`` (the default, for a stored table that is complete) the
end of the available input is the end of the stream and everything still held back is
released; a run that will see more input later passes ``final=False``.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solarfleet import schemas
from solarfleet.functions.common import interval_micros, to_datetime
from solarfleet.operators import alerts, commands, ingest, liveness, registry, telemetry
from solarfleet.plans import defaults as D
from solarfleet.plans.fleet_tables import FleetTables
from solarfleet.plans.jobs import READINGS_LAYOUT
from solarfleet.session import configure, new_run_dir
from solarfleet.sources import store
from solarfleet.sources.messages import decode_messages, inbound_messages
from solarfleet.sources.versions import read_current, replace_partitions
from solarfleet.streaming.arrivals import ArrivalLog
from solarfleet.streaming.in_order import STATE_STORE, Cooldown, Liveness, OfflineSweep, process_in_order
from solarfleet.streaming.runtime import run_to_end, table_stream_of

FIRST_OF_TIME = -(2 ** 63)  # sorts before every reading_id


def _out(spark: SparkSession, out_root: str | None, job: str) -> str:
    configure(spark)
    return out_root or new_run_dir(spark, job)


def _epoch_us(value) -> int:
    t = to_datetime(value)
    return int((t - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(microseconds=1))


def _read(spark: SparkSession, path: str) -> DataFrame:
    df = store.try_read(spark, path)
    if df is None:
        raise RuntimeError(f"the stream produced no output at {path}")
    return df


# ---------------------------------------------------------------- message ingestion

def stream_ingest(spark: SparkSession, root: str, out_root: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Continuous ingestion: readings (by date), dead letters and registry snapshots.

    Readings and dead letters are keyed appends, so copies of a seq and batches that run
    again after a stop are stored once. Of the registry, a batch stores only the changes it
    brings, reduced per device and site; equal ones count once. The ``devices`` and ``sites``
    after all changes become the current versions of these tables when the run ends.
    """
    out = _out(spark, out_root, "stream-ingest")
    t = FleetTables(spark, root)
    no_edits = registry.site_edits(spark.createDataFrame([], t.api_requests.schema))
    device_changes, site_changes = (os.path.join(out, "changes", name) for name in ("devices", "sites"))

    def process(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_messages(inbound_messages(batch)).persist()
        store.append_new(spark, ingest.with_date(ingest.ingest_telemetry(decoded)), os.path.join(out, "telemetry"),
                         ["id"], partition_by=["date"], sort_within=READINGS_LAYOUT, prune_col="date")
        store.append_new(spark, ingest.dead_letters(decoded), os.path.join(out, "device_errors"), ["id"])
        registry.device_changes(decoded).write.mode("append").parquet(device_changes)
        registry.site_changes(no_edits, decoded).write.mode("append").parquet(site_changes)
        decoded.unpersist()

    run_to_end(table_stream_of(spark, root, "messages", max_files_per_trigger), process,
               os.path.join(out, "_checkpoints", "ingest"))
    devices = registry.combine_device_changes(_read(spark, device_changes))
    replace_partitions(registry.apply_device_changes(t.devices, devices), os.path.join(out, "devices"))
    sites = registry.combine_site_changes(_read(spark, site_changes))
    replace_partitions(registry.apply_site_changes(t.sites, sites), os.path.join(out, "sites"))
    return _read(spark, os.path.join(out, "telemetry")).select(*telemetry.READING_COLUMNS)


# ---------------------------------------------------------------- battery alerts

def _candidate_log(spark: SparkSession, t: FleetTables, out: str, delay, max_files: int | None) -> ArrivalLog:
    """The battery candidates among the readings that are on time."""
    log = ArrivalLog(spark, os.path.join(out, "candidates"), Cooldown.WAITING, delay)

    def candidates(readings: DataFrame) -> DataFrame:
        found = alerts.battery_alert_candidates(readings, t.devices, t.sites, t.device_battery_config)
        return found.filter(F.col("detected_at").isNotNull()).select(
            F.col("device_id").alias("key"), F.col("detected_at").alias("at"), F.unix_micros("detected_at").alias("us"),
            F.col("reading_id").alias("tie"), "reading_id", "site_id", "alert_type", "severity", "message")

    log.fill(table_stream_of(spark, t.root, "telemetry", max_files), "id", "ts", candidates)
    return log


def _fired(spark: SparkSession, path: str) -> DataFrame:
    rows = spark.read.schema(Cooldown.RESULT).parquet(path)
    return rows.withColumn("detected_at", F.timestamp_micros("us")).select(*alerts.FIRED_COLUMNS)


def stream_battery_alerts(spark: SparkSession, root: str, cooldown="30 minutes", delay="10 minutes",
                          out_root: str | None = None, max_files_per_trigger: int | None = None,
                          final: bool = True) -> DataFrame:
    """Continuous battery-critical alerting with the cooldown in the state of each device."""
    out = _out(spark, out_root, "stream-battery")
    log = _candidate_log(spark, FleetTables(spark, root), out, delay, max_files_per_trigger)
    if final:
        log.finish()
    path = os.path.join(out, "alerts")
    process_in_order(log.stream(), Cooldown(interval_micros(cooldown)), path, os.path.join(out, "_checkpoints", "battery"))
    return _fired(spark, path)


def stream_battery_resolutions(spark: SparkSession, root: str, cooldown="24 hours", delay="10 minutes",
                               out_root: str | None = None, max_files_per_trigger: int | None = None,
                               final: bool = True) -> DataFrame:
    """Continuous battery alerting in which an operator's resolution frees the device.

    Resolutions come with the stored alerts, a second stream, in the order in which the
    alerts were detected. None can lie before its alert, so once an alert is read, all
    resolutions before its time are known. Whichever stream is behind holds the other back.
    """
    out = _out(spark, out_root, "stream-battery-resolutions")
    t = FleetTables(spark, root)
    readings = _candidate_log(spark, t, out, delay, max_files_per_trigger)
    resolved = ArrivalLog(spark, os.path.join(out, "resolutions"), Cooldown.WAITING, "0 seconds")

    def resolutions(rows: DataFrame) -> DataFrame:
        own = ((F.col("alert_type") == alerts.BATTERY_CRITICAL) & F.col("is_resolved")
               & F.col("device_id").isNotNull() & F.col("resolved_at").isNotNull())
        return rows.filter(own).select(
            F.col("device_id").alias("key"), F.col("detected_at").alias("at"), F.unix_micros("resolved_at").alias("us"),
            F.lit(FIRST_OF_TIME).alias("tie"))

    resolved.fill(table_stream_of(spark, root, "device_alerts", max_files_per_trigger), "id", "detected_at", resolutions,
                  late_rows=True)
    if final:
        readings.finish()
        resolved.finish()
    path = os.path.join(out, "alerts")
    process_in_order(readings.stream().unionByName(resolved.stream()), Cooldown(interval_micros(cooldown)), path,
                     os.path.join(out, "_checkpoints", "battery"))
    return _fired(spark, path)


# ---------------------------------------------------------------- device liveness

def stream_device_liveness(spark: SparkSession, root: str, timeout="2 minutes", delay="10 minutes",
                           end=D.SPAN_END, out_root: str | None = None,
                           max_files_per_trigger: int | None = None, final: bool = True) -> DataFrame:
    """Online and offline transitions per device from the message stream.

    A timer of the device produces the offline transition: once the watermark passes its
    last message plus the timeout, no later message can prevent it.
    """
    out = _out(spark, out_root, "stream-liveness")
    log = ArrivalLog(spark, os.path.join(out, "events"), Liveness.WAITING, delay)
    log.fill(table_stream_of(spark, root, "messages", max_files_per_trigger), "seq", "at",
             lambda events: events.select(F.col("device_id").alias("key"), "at", F.unix_micros("at").alias("us"),
                                          F.col("seq").alias("tie"), "status"),
             prepare=lambda batch: liveness.status_events(decode_messages(inbound_messages(batch))))
    if final:
        log.finish()
    path = os.path.join(out, "changes")
    process_in_order(log.stream(), Liveness(interval_micros(timeout), _epoch_us(end)), path,
                     os.path.join(out, "_checkpoints", "liveness"))
    return spark.read.schema(Liveness.RESULT).parquet(path).select("device_id", "status", F.timestamp_micros("us").alias("at"))


# ---------------------------------------------------------------- site offline sweep

def stream_site_offline(spark: SparkSession, root: str, start=D.SPAN_START, end=D.SPAN_END,
                        minutes: float = 60, tick="1 minute", cooldown="1 hour", delay="10 minutes",
                        out_root: str | None = None, max_files_per_trigger: int | None = None,
                        final: bool = True) -> DataFrame:
    """Continuous site-offline alerting by a timer for each site, which every alert sets again.

    Sites that never report are followed from the start. Of a batch's sightings, the first and
    last of each span of ``minutes`` are enough, as no outage fits between them.
    """
    out = _out(spark, out_root, "stream-offline")
    t = FleetTables(spark, root)
    silence_us = interval_micros(dt.timedelta(minutes=minutes))
    log = ArrivalLog(spark, os.path.join(out, "sightings"), OfflineSweep.WAITING, delay)

    def sightings(readings: DataFrame) -> DataFrame:
        us = F.unix_micros("ts")
        spans = alerts.site_sightings(readings, t.devices).groupBy("site_id", F.floor(us / silence_us)).agg(
            F.array_distinct(F.array(F.min(us), F.max(us))).alias("seen"))
        return spans.select(F.col("site_id").alias("key"), F.explode("seen").alias("us"), F.lit(0).alias("tie")).withColumn(
            "at", F.timestamp_micros("us"))

    log.fill(table_stream_of(spark, root, "telemetry", max_files_per_trigger), "id", "ts", sightings)
    if final:
        log.finish()
    path = os.path.join(out, "alerts")
    sweep = OfflineSweep(_epoch_us(start), _epoch_us(end), silence_us, interval_micros(tick), interval_micros(cooldown))
    sites = t.sites.select(F.col("site_id").alias("key"), F.lit(_epoch_us(start)).alias("us")).distinct()
    process_in_order(log.stream(), sweep, path, os.path.join(out, "_checkpoints", "offline"), followed=sites)
    rows = spark.read.schema(OfflineSweep.RESULT).parquet(path)
    return rows.select("site_id", F.timestamp_micros("us").alias("fired_at"), F.timestamp_micros("seen").alias("last_seen"))


# ---------------------------------------------------------------- hourly rollup

_PARTIAL = ", ".join([f"sum_{m} double, n_{m} bigint" for m in telemetry.MEASURES])


def stream_hourly_rollup(spark: SparkSession, root: str, delay="10 minutes", out_root: str | None = None,
                         max_files_per_trigger: int | None = None, final: bool = True) -> DataFrame:
    """The hourly rollup emitted once per device and hour, as the watermark passes the hour.

    A batch adds the sums of its readings, which are known by the smallest reading id among
    them, so that a batch that runs again adds nothing.
    """
    out = _out(spark, out_root, "stream-hourly")
    log = ArrivalLog(spark, os.path.join(out, "sums"), f"first bigint, {_PARTIAL}, record_count bigint", delay)
    sums = [c for m in telemetry.MEASURES for c in (f"sum_{m}", f"n_{m}")]
    log.fill(table_stream_of(spark, root, "telemetry", max_files_per_trigger), "id", "ts",
             lambda readings: readings.filter("ts is not null").groupBy(
                 F.col("device_id").alias("key"), F.date_trunc("hour", "ts")).agg(
                 F.max("ts").alias("at"), F.min("id").alias("first"),
                 *[a for m in telemetry.MEASURES for a in (F.sum(m).alias(f"sum_{m}"), F.count(m).alias(f"n_{m}"))],
                 F.count(F.lit(1)).alias("record_count")))
    if final:
        log.finish()
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    # Naming the event time keeps the filter above the watermark, which rows without a key move on.
    added = log.stream().filter("key is not null or at is null").dropDuplicatesWithinWatermark(["key", "first"])
    hours = added.groupBy("key", F.window("at", "1 hour").alias("hour")).agg(
        *[F.sum(c).alias(c) for c in sums], F.sum("record_count").alias("record_count"))
    hours = hours.select(F.col("key").alias("device_id"), F.col("hour.start").alias("hour"),
                         *[F.try_divide(f"sum_{m}", f"n_{m}").alias(f"avg_{m}") for m in telemetry.MEASURES], "record_count")
    path = os.path.join(out, "hourly")
    (hours.writeStream.format("parquet").option("path", path).outputMode("append")
     .option("checkpointLocation", os.path.join(out, "_checkpoints", "hourly")).trigger(availableNow=True)
     .start().awaitTermination())
    return spark.read.schema(hours.schema).parquet(path)


# ---------------------------------------------------------------- notifications

def stream_notifications(spark: SparkSession, root: str, out_root: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Continuous fan-out of new alerts to recipients; the subscription table is read
    again for every micro-batch, so subscription changes apply to the next alerts."""
    out = _out(spark, out_root, "stream-notify")
    t = FleetTables(spark, root)
    path = os.path.join(out, "recipients")
    outbox = os.path.join(out, "notification_outbox")

    def process(batch: DataFrame, batch_id: int) -> None:
        subscribers = FleetTables(spark, root).alert_subscribers
        recipients = alerts.alert_recipients(batch, subscribers)
        store.append_new(spark, recipients, path, ["alert_id", "email"])
        rendered = alerts.notification_outbox(batch, recipients, t.sites, t.devices)
        store.append_new(spark, rendered, outbox, ["alert_id", "channel", "recipient"])

    run_to_end(table_stream_of(spark, root, "device_alerts", max_files_per_trigger), process,
               os.path.join(out, "_checkpoints", "notify"))
    return _read(spark, path)


# ---------------------------------------------------------------- commands

_BOTH = ["src", "request_id", "ts", "method", "path", "status_code", "header_token", "cookie_token", "body",
         "seq", "topic", "payload", "received_at"]


def _widen(df: DataFrame, src: str, have: list[str], schema) -> DataFrame:
    types = {f.name: f.dataType for f in schema}
    return df.select(F.lit(src).alias("src"), *[F.col(c) if c in have else F.lit(None).cast(types[c]).alias(c)
                                                for c in _BOTH[1:]])


def stream_commands(spark: SparkSession, root: str, out_root: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Continuous command handling over two streams (API requests and device
    messages): requests create commands, responses close them, and after every batch
    the pending commands of registered devices are emitted again (at least once)."""
    out = _out(spark, out_root, "stream-commands")
    t = FleetTables(spark, root)
    wide = {f.name: f for f in list(schemas.API_REQUESTS) + list(schemas.MESSAGES)}
    wide_schema = [wide[c] for c in _BOTH[1:]]
    req = _widen(table_stream_of(spark, root, "api_requests", max_files_per_trigger), "request",
                 schemas.API_REQUESTS.fieldNames(), wide_schema)
    msg = _widen(table_stream_of(spark, root, "messages", max_files_per_trigger), "message",
                 schemas.MESSAGES.fieldNames(), wide_schema)
    created_path, responses_path = os.path.join(out, "created"), os.path.join(out, "responses")

    def current() -> DataFrame:
        """All commands with the last response to each. A response that is stored twice counts once."""
        table = t.commands.select(*commands.COMMAND_COLUMNS)
        created, responses = store.try_read(spark, created_path), store.try_read(spark, responses_path)
        if created is not None:
            table = table.unionByName(created.select(*commands.COMMAND_COLUMNS))
        return table if responses is None else commands.apply_command_responses(table, responses)

    def process(batch: DataFrame, batch_id: int) -> None:
        requests = batch.filter(F.col("src") == "request").select(*schemas.API_REQUESTS.fieldNames())
        messages = batch.filter(F.col("src") == "message").select(*schemas.MESSAGES.fieldNames())
        created = commands.commands_from_requests(commands.enqueue_commands(requests))
        store.append_new(spark, created, created_path, ["id"])
        responses = commands.command_responses(decode_messages(inbound_messages(messages)))
        responses.write.mode("append").parquet(responses_path)
        outbound = commands.dispatch_commands(current(), t.devices).withColumn("batch_id", F.lit(batch_id))
        outbound.write.mode("append").parquet(os.path.join(out, "outbound"))

    run_to_end(req.unionByName(msg), process, os.path.join(out, "_checkpoints", "commands"))
    path = os.path.join(out, "commands")
    replace_partitions(current(), path)
    return read_current(spark, path)
