"""Batch jobs: read the stored tables, compute, and write new snapshots and appends.

Every job writes under ``out_root`` (by default a fresh folder under the session's
shared ``spark.checkpoint.dir``) and returns its main result. Appends are keyed, so
running a job again over the same input adds nothing; snapshots are complete new
versions of a table. Intermediate results that several outputs share are written
once and read back, which also cuts their lineage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solarfleet.operators import access, alerts, commands, ingest, liveness, registry, reports, telemetry, typed
from solarfleet.operators.conform import ROW_KEYS
from solarfleet.plans import defaults as D
from solarfleet.plans.fleet_tables import FleetTables
from solarfleet.session import new_run_dir, configure
from solarfleet.sources import store
from solarfleet.sources.messages import DECODED_COLUMNS, decode_messages, inbound_messages
from solarfleet.sources.versions import read_current, replace_partitions

# How stored readings and hours are cut into files and sorted: filters on device and time skip files.
READINGS_LAYOUT = ["date", "device_id", "ts"]
HOURLY_LAYOUT = ["date", "device_id", "hour"]


def _out(spark: SparkSession, out_root: str | None, job: str) -> str:
    configure(spark)
    return out_root or new_run_dir(spark, job)


def _stored_once(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """An intermediate result that several outputs of this run share, stored for this run alone."""
    path = new_run_dir(spark, name)
    store.write_snapshot(df, path)
    return spark.read.schema(df.schema).parquet(path)


def _decoded(spark: SparkSession, t: FleetTables) -> DataFrame:
    return _stored_once(spark, t.decoded().select(*DECODED_COLUMNS), "decoded")


def _append_readings(spark: SparkSession, readings: DataFrame, out: str) -> None:
    store.append_new(spark, ingest.with_date(readings), os.path.join(out, "telemetry"), ["id"],
                     partition_by=["date"], sort_within=READINGS_LAYOUT, prune_col="date")


def _stored_readings(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out, "telemetry")).select(*telemetry.READING_COLUMNS)


# ---------------------------------------------------------------- typed loads

def load_files(spark: SparkSession, path: str, table: str, loaded_at, fmt: str = "csv",
               out_root: str | None = None) -> DataFrame:
    """Load files of another system into the stored table ``table``; return the rejected values.

    CSV files need a header and are read as text. Rows whose key is stored already are not
    added again. ``rejected_values`` lists each value that does not fit its column's declared
    type; the row is loaded with NULL in its place.
    """
    out = _out(spark, out_root, f"load-{table}")
    source = spark.read.format(fmt).options(**({"header": "true", "escape": '"'} if fmt == "csv" else {})).load(path)
    rows = _stored_once(spark, typed.with_declared_types(source, table, loaded_at), f"typed-{table}")
    target = os.path.join(out, table)
    if table == "telemetry":
        _append_readings(spark, rows.drop("rejected"), out)
    else:
        store.append_new(spark, rows.drop("rejected"), target, [ROW_KEYS.get(table, rows.columns[0])])
    rejected = typed.rejected_values(rows, table)
    store.append_new(spark, rejected, os.path.join(out, "rejected_values"), typed.REJECTED_COLUMNS)
    return rejected


# ---------------------------------------------------------------- ingestion

def ingest_telemetry(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Append good telemetry messages as readings partitioned by date; return all stored
    readings of the run. Re-running over the same messages adds no row twice."""
    out = _out(spark, out_root, "ingest-telemetry")
    t = FleetTables(spark, root)
    _append_readings(spark, ingest.ingest_telemetry(_decoded(spark, t)), out)
    return _stored_readings(spark, out)


def dead_letters(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Append one error row per undecodable message to device_errors; return them."""
    out = _out(spark, out_root, "dead-letters")
    t = FleetTables(spark, root)
    path = os.path.join(out, "device_errors")
    store.append_new(spark, ingest.dead_letters(_decoded(spark, t)), path, ["id"])
    return spark.read.parquet(path)


def message_ingest_job(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Landed messages -> readings, dead letters and new device and site snapshots.

    Outputs under ``out_root``: ``telemetry`` (appended, by date), ``device_errors``
    (appended), ``devices`` and ``sites`` (snapshots). Returns the stored readings.
    """
    out = _out(spark, out_root, "message-ingest")
    t = FleetTables(spark, root)
    decoded = _decoded(spark, t)
    _append_readings(spark, ingest.ingest_telemetry(decoded), out)
    store.append_new(spark, ingest.dead_letters(decoded), os.path.join(out, "device_errors"), ["id"])
    _snapshot(spark, registry.merge_devices(t.devices, decoded), os.path.join(out, "devices"))
    no_edits = t.api_requests.limit(0)
    _snapshot(spark, registry.merge_sites(t.sites, registry.site_edits(no_edits), decoded),
                     os.path.join(out, "sites"))
    return _stored_readings(spark, out)


def late_delivery_job(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Load the message log and then a second delivery of it that landed late.

    Messages whose seq the first delivery had are skipped. Both deliveries go to the same
    ``telemetry`` and ``device_errors``; ``devices``, ``sites`` and ``telemetry_hourly`` are
    new snapshots. Returns the hourly averages of the hours that gained readings, with
    the number gained as ``new_readings``.
    """
    out = _out(spark, out_root, "late-delivery")
    t = FleetTables(spark, root)
    first = _decoded(spark, t)
    unseen = t.late_messages.join(t.messages.select("seq").distinct(), "seq", "left_anti")
    late = _stored_once(spark, decode_messages(inbound_messages(unseen)).select(*DECODED_COLUMNS), "decoded-late")
    for decoded in (first, late):
        _append_readings(spark, ingest.ingest_telemetry(decoded), out)
        store.append_new(spark, ingest.dead_letters(decoded), os.path.join(out, "device_errors"), ["id"])
    both = first.unionByName(late)
    _snapshot(spark, registry.merge_devices(t.devices, both), os.path.join(out, "devices"))
    _snapshot(spark, registry.merge_sites(t.sites, registry.site_edits(t.api_requests.limit(0)), both),
              os.path.join(out, "sites"))
    hour = F.date_trunc("hour", "ts").alias("hour")
    gained = ingest.ingest_telemetry(late).groupBy("device_id", hour).agg(F.count(F.lit(1)).alias("new_readings"))
    gained = _stored_once(spark, gained, "touched-hours")
    touched = (_stored_readings(spark, out).withColumn("hour", F.date_trunc("hour", "ts"))
               .join(gained.select("device_id", "hour"), ["device_id", "hour"], "left_semi").drop("hour"))
    fresh = _stored_once(spark, telemetry.hourly_rollup(touched), "refreshed-hours")
    untouched = telemetry.hourly_rollup(ingest.ingest_telemetry(first)).join(gained, ["device_id", "hour"], "left_anti")
    _snapshot(spark, untouched.unionByName(fresh), os.path.join(out, "telemetry_hourly"))
    return gained.join(fresh, ["device_id", "hour"]).select(
        "device_id", "hour", "new_readings", "record_count", *[f"avg_{m}" for m in telemetry.MEASURES])


def _snapshot(spark: SparkSession, df: DataFrame, path: str) -> str:
    """Write a full table version and return its folder: ``path``, or where a run before
    wrote that, the first free one of ``path.2``, ``path.3`` and so on."""
    folder, version = path, 1
    while store.try_read(spark, folder) is not None:
        version += 1
        folder = f"{path}.{version}"
    store.write_snapshot(df, folder)
    return folder


# ---------------------------------------------------------------- rollups and reports

def _seeded(spark: SparkSession, path: str, by: str, stored: str | None) -> DataFrame | None:
    """The table at ``path`` as earlier runs left it or, before the first, the one at ``stored``."""
    table = read_current(spark, path, by)
    if table is None and stored is not None:
        table = read_current(spark, stored, by)
        table = store.try_read(spark, stored) if table is None else table
    return table


def refresh_hourly(spark: SparkSession, root: str, as_of=D.AS_OF, lookback=D.LOOKBACK,
                   stored: str | None = None, out_root: str | None = None) -> DataFrame:
    """Recompute the closed hours of the look-back and upsert them into ``telemetry_hourly``
    under ``out_root``, which starts as the table ``stored`` if given. Only dates of the
    look-back are rewritten. Returns the recomputed rows."""
    out = _out(spark, out_root, "refresh-hourly")
    path = os.path.join(out, "telemetry_hourly")
    existing = _seeded(spark, path, "date", stored)
    lo, hi = telemetry.refresh_window(as_of, lookback)
    if existing is not None:
        if read_current(spark, path, "date") is None:
            replace_partitions(existing.withColumn("date", F.to_date("hour")), path, "date", sort_within=HOURLY_LAYOUT)
            existing = read_current(spark, path, "date")
        existing = existing.filter(F.col("date").between(F.lit(lo.date()), F.lit(hi.date())))
    fresh, table = telemetry.refresh_hourly(existing, FleetTables(spark, root).telemetry, as_of, lookback)
    days = spark.range((hi.date() - lo.date()).days + 1).select(F.date_add(F.lit(lo.date()), F.col("id").cast("int")).alias("date"))
    replace_partitions(table.withColumn("date", F.to_date("hour")), path, "date", emptied=days, sort_within=HOURLY_LAYOUT)
    recent = read_current(spark, path, "date").filter((F.col("hour") >= F.lit(lo)) & (F.col("hour") < F.lit(hi)))
    return recent.select(*fresh.columns)


def weekly_report(spark: SparkSession, root: str, week_starts=D.WEEK_STARTS, stored: str | None = None,
                  out_root: str | None = None) -> DataFrame:
    """Build report rows for every site and week and upsert them into ``weekly_reports`` under
    ``out_root``, which starts as the table ``stored`` if given. Only these weeks are
    rewritten. Returns the built rows."""
    out = _out(spark, out_root, "weekly-report")
    t = FleetTables(spark, root)
    fresh = reports.weekly_report(t.sites, t.devices, t.telemetry, t.device_alerts, reports.Weeks(week_starts))
    fresh = _stored_once(spark, fresh, "report-rows")
    path = os.path.join(out, "weekly_reports")
    existing = _seeded(spark, path, "report_week", stored)
    if existing is not None and read_current(spark, path, "report_week") is not None:
        existing = existing.join(fresh.select("report_week").distinct(), "report_week", "left_semi")
    replace_partitions(reports.upsert_reports(existing, fresh), path, "report_week")
    return fresh


# ---------------------------------------------------------------- alerts

def _as_alert_rows(df: DataFrame, key: list) -> DataFrame:
    """Alert rows with a stable id from their natural key, open and unresolved."""
    return df.select(registry.natural_id(*key).alias("id"), "device_id", "site_id", "alert_type", "severity",
                     "message", F.lit(False).alias("is_resolved"), "detected_at",
                     F.lit(None).cast("timestamp").alias("resolved_at"))


def _append_alerts(spark: SparkSession, t: FleetTables, new_alerts: DataFrame, out: str) -> None:
    """Append alerts to the run's alert table, seeded from the stored alerts."""
    path = os.path.join(out, "device_alerts")
    if store.try_read(spark, path) is None:
        store.write_snapshot(t.device_alerts, path)
    store.append_new(spark, new_alerts, path, ["id"])


def raise_alerts(spark: SparkSession, root: str, as_of=D.AS_OF, out_root: str | None = None) -> DataFrame:
    """One alerting step at ``as_of``; kept candidates are appended as open alerts. Alerts that
    earlier steps raised into the same ``out_root`` suppress later ones."""
    out = _out(spark, out_root, "raise-alerts")
    t = FleetTables(spark, root)
    cands = alerts.battery_alert_candidates(t.telemetry, t.devices, t.sites, t.device_battery_config)
    known = store.try_read(spark, os.path.join(out, "device_alerts"))
    kept = alerts.raise_alerts(cands, t.sites, t.devices, t.device_alerts if known is None else known, as_of)
    kept = _stored_once(spark, kept, "raised")
    key = [F.col("alert_type"), F.coalesce(F.col("device_id"), F.col("site_id")), F.col("detected_at").cast("string")]
    _append_alerts(spark, t, _as_alert_rows(kept, key), out)
    return kept


def battery_alert_job(spark: SparkSession, root: str, cooldown="30 minutes",
                      out_root: str | None = None) -> DataFrame:
    """De-duplicated battery alerts from stored readings, appended to the alert table
    with their notifications. A rerun appends nothing new."""
    out = _out(spark, out_root, "battery-alerts")
    t = FleetTables(spark, root)
    cands = alerts.battery_alert_candidates(t.telemetry, t.devices, t.sites, t.device_battery_config)
    fired = _stored_once(spark, alerts.battery_alerts(cands, cooldown), "fired")
    rows = _as_alert_rows(fired, [F.lit("battery_critical"), F.col("reading_id").cast("string")])
    _append_alerts(spark, t, rows, out)
    # All fired alerts, so that a run stopped before this step loses none; known rows are not added again.
    recipients = alerts.alert_recipients(rows, t.alert_subscribers)
    outbox = alerts.notification_outbox(rows, recipients, t.sites, t.devices)
    store.append_new(spark, outbox, os.path.join(out, "notification_outbox"), ["alert_id", "channel", "recipient"])
    return fired


def offline_sweep_job(spark: SparkSession, root: str, start=D.SPAN_START, end=D.SPAN_END,
                      as_of=D.AS_OF, out_root: str | None = None) -> DataFrame:
    """The liveness sweep over the span: site-offline alerts (appended as open critical
    alerts), an expired devices snapshot and a sites snapshot with derived status."""
    out = _out(spark, out_root, "offline-sweep")
    t = FleetTables(spark, root)
    sightings = alerts.site_sightings(t.telemetry, t.devices)
    fired = _stored_once(spark, alerts.site_offline_alerts(t.sites, sightings, start, end), "fired")
    _snapshot(spark, liveness.expire_devices(t.devices, as_of, "2 minutes"), os.path.join(out, "devices"))
    _snapshot(spark, liveness.site_status(t.sites, t.devices, as_of, "4 hours"), os.path.join(out, "sites"))
    rows = fired.select(
        F.lit(None).cast("string").alias("device_id"), "site_id", F.lit("site_offline").alias("alert_type"),
        F.lit("critical").alias("severity"),
        F.lit("Site offline - no data received for over 60 minutes").alias("message"),
        F.col("fired_at").alias("detected_at"))
    _append_alerts(spark, t, _as_alert_rows(rows, [F.lit("site_offline"), F.col("site_id"),
                                                   F.col("detected_at").cast("string")]), out)
    return fired


def notification_job(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Fan every alert out to its recipients and write one outbox row per alert,
    recipient and channel (plus one log row per alert)."""
    out = _out(spark, out_root, "notifications")
    t = FleetTables(spark, root)
    recipients = alerts.alert_recipients(t.device_alerts, t.alert_subscribers)
    outbox = alerts.notification_outbox(t.device_alerts, recipients, t.sites, t.devices)
    path = os.path.join(out, "notification_outbox")
    store.append_new(spark, outbox, path, ["alert_id", "channel", "recipient"])
    return spark.read.parquet(path)


# ---------------------------------------------------------------- operator edits

def api_change_replay_job(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Apply operator edits from the request log to sites, battery settings,
    subscriptions and alert resolutions; write the new snapshots and return one row per
    change request with whether it applied."""
    out = _out(spark, out_root, "api-changes")
    t = FleetTables(spark, root)
    req = t.api_requests.filter(F.col("status_code").isin(*registry.ACCEPTED))
    site_edits = registry.site_edits(req)
    battery = registry.battery_config_changes(req)
    subs = registry.subscriber_changes(req)
    resolutions = alerts.resolve_requests(t.api_requests)
    empty_msgs = t.decoded().limit(0)
    _snapshot(spark, registry.merge_sites(t.sites, site_edits, empty_msgs), os.path.join(out, "sites"))
    _snapshot(spark, registry.merge_battery_config(t.device_battery_config, battery, t.devices),
                     os.path.join(out, "device_battery_config"))
    _snapshot(spark, registry.merge_subscribers(t.alert_subscribers, subs),
                     os.path.join(out, "alert_subscribers"))
    _snapshot(spark, alerts.resolve_alerts(t.device_alerts, resolutions), os.path.join(out, "device_alerts"))
    registered = t.devices.select("device_id").distinct().withColumn("_known", F.lit(True))
    alert_ids = t.device_alerts.select(F.col("id").alias("alert_id")).distinct().withColumn("_exists", F.lit(True))
    resolve_reqs = (req.filter((F.col("method") == "POST") & F.col("path").rlike(alerts.RESOLVE_PATH))
                    .select("request_id", F.regexp_extract("path", alerts.RESOLVE_PATH, 1).alias("_key")))
    rows = (
        site_edits.select("request_id", F.lit("sites").alias("target"), F.col("site_id").alias("target_key"),
                          F.col("valid").alias("applied"))
        .unionByName(battery.join(registered, "device_id", "left").select(
            "request_id", F.lit("device_battery_config").alias("target"), F.col("device_id").alias("target_key"),
            (F.col("valid") & F.col("_known").isNotNull()).alias("applied")))
        .unionByName(subs.select(
            "request_id", F.lit("alert_subscribers").alias("target"),
            F.when(F.col("valid"), F.concat_ws("|", "alert_type", "email")).alias("target_key"),
            F.col("valid").alias("applied")))
        .unionByName(resolve_reqs.join(alert_ids, resolve_reqs["_key"].try_cast("bigint") == alert_ids["alert_id"],
                                       "left").select(
            "request_id", F.lit("device_alerts").alias("target"), F.col("_key").alias("target_key"),
            F.col("_exists").isNotNull().alias("applied"))))
    return rows


# ---------------------------------------------------------------- commands

def command_lifecycle_job(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Create commands from API requests, close commands from device responses, and
    emit outbound messages for the pending commands of registered devices.

    Writes ``commands`` (the new snapshot) and ``outbound`` (dispatch messages).
    """
    out = _out(spark, out_root, "commands")
    t = FleetTables(spark, root)
    created = commands.commands_from_requests(commands.enqueue_commands(t.api_requests))
    table = t.commands.select(*commands.COMMAND_COLUMNS).unionByName(created)
    decoded = _decoded(spark, t)
    result = commands.apply_command_responses(table, commands.command_responses(decoded))
    path = os.path.join(out, "commands")
    path = _snapshot(spark, result, path)
    stored = spark.read.parquet(path)
    _snapshot(spark, commands.dispatch_commands(stored, t.devices), os.path.join(out, "outbound"))
    return stored


# ---------------------------------------------------------------- access

def merge_credential_events(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Credentials after logouts, refresh rotation and API key use; the new snapshot
    keeps only token digests. Returns it without the digest."""
    out = _out(spark, out_root, "credentials")
    t = FleetTables(spark, root)
    path = os.path.join(out, "credentials")
    path = _snapshot(spark, access.merge_credential_events(t.credentials, t.api_requests), path)
    return spark.read.parquet(path).select("id", "kind", "is_active", "revoked", "last_used")


def access_audit_job(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Attribute every request; write the credentials snapshot and the audit trail."""
    out = _out(spark, out_root, "access-audit")
    t = FleetTables(spark, root)
    attributed = _stored_once(spark, access.attribute_requests(t.api_requests, t.credentials), "attributed")
    _snapshot(spark, access.merge_credential_events(t.credentials, t.api_requests, attributed),
                     os.path.join(out, "credentials"))
    trail = access.audit_trail(t.api_requests, attributed)
    store.append_new(spark, trail, os.path.join(out, "audit_logs"), ["request_id"],
                     sort_within=[F.col("user_id"), F.col("created_at").desc()])
    return attributed.select("request_id", "user_id", "auth_status", "credential_kind")


def audit_trail(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Append audit rows of authenticated mutating requests, laid out per user newest
    first; return the appended trail."""
    out = _out(spark, out_root, "audit-trail")
    t = FleetTables(spark, root)
    trail = access.audit_trail(t.api_requests, access.attribute_requests(t.api_requests, t.credentials))
    path = os.path.join(out, "audit_logs")
    store.append_new(spark, trail, path, ["request_id"],
                     sort_within=[F.col("user_id"), F.col("created_at").desc()])
    return spark.read.parquet(path)


# ---------------------------------------------------------------- export

def export_telemetry(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Keyed JSON records of every reading, written as JSON lines to a new folder under
    ``records`` by every run; returns the records."""
    out = _out(spark, out_root, "export")
    path = os.path.join(out, "records", f"export={uuid.uuid4().hex}")
    ingest.export_telemetry(FleetTables(spark, root).telemetry).write.json(path)
    return spark.read.schema("id bigint, key string, value string").json(path)
