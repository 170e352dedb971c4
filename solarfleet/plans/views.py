"""Read-only queries over the stored tables, one function per query.

Each takes ``(spark, root)`` plus keyword parameters (defaults in
:mod:`solarfleet.plans.defaults`) and returns a DataFrame without writing anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solarfleet.operators import access, alerts, battery, commands, conform, fleet, health
from solarfleet.operators import ingest, liveness, metrics, registry, reports, telemetry
from solarfleet.plans import defaults as D
from solarfleet.plans.fleet_tables import FleetTables
from solarfleet.sources import messages
from solarfleet.sources.messages import DECODED_COLUMNS


# ---------------------------------------------------------------- telemetry

def recent_telemetry(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """Newest readings of every device, for device detail views."""
    return telemetry.recent_telemetry(FleetTables(spark, root).telemetry, n)


def telemetry_range(spark: SparkSession, root: str, start=D.RANGE_START, end=D.RANGE_END,
                    n: int = 1000) -> DataFrame:
    """Each device's readings in a time range, newest n kept, oldest first, for charts."""
    return telemetry.telemetry_range(FleetTables(spark, root).telemetry, start, end, n)


def latest_reading(spark: SparkSession, root: str, as_of=D.AS_OF) -> DataFrame:
    """The whole newest reading of each device as of a time."""
    return telemetry.latest_reading(FleetTables(spark, root).telemetry, as_of)


def telemetry_stats(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Per-device reading count, averages, minima, maxima, first and last reading."""
    return telemetry.telemetry_stats(FleetTables(spark, root).telemetry, start, end)


def hourly_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per-device clock-hour averages with reading counts."""
    return telemetry.hourly_rollup(FleetTables(spark, root).telemetry)


def device_anomalies(spark: SparkSession, root: str, as_of=D.AS_OF, lookback=D.LOOKBACK) -> DataFrame:
    """Devices whose recent readings show high temperature or low battery voltage."""
    return telemetry.device_anomalies(FleetTables(spark, root).telemetry, as_of, lookback)


# ---------------------------------------------------------------- registry views

def fleet_stats(spark: SparkSession, root: str) -> DataFrame:
    """Every registered device with status and reading statistics, most recently seen first."""
    t = FleetTables(spark, root)
    return fleet.fleet_stats(t.devices, t.telemetry)


def list_devices(spark: SparkSession, root: str) -> DataFrame:
    """The device registry by most recent sighting, never-seen devices first."""
    return fleet.list_devices(FleetTables(spark, root).devices)


def site_devices(spark: SparkSession, root: str) -> DataFrame:
    """Each site's devices in id order."""
    return fleet.site_devices(FleetTables(spark, root).devices)


def site_overview(spark: SparkSession, root: str) -> DataFrame:
    """Every site with its device count and latest device sighting, by name."""
    t = FleetTables(spark, root)
    return fleet.site_overview(t.sites, t.devices)


def site_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Per-site dashboard cards."""
    t = FleetTables(spark, root)
    return fleet.site_dashboard(t.sites, t.devices)


def dashboard_summary(spark: SparkSession, root: str) -> DataFrame:
    """One-row fleet summary."""
    t = FleetTables(spark, root)
    return fleet.dashboard_summary(t.sites, t.device_alerts)


def active_alert_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of unresolved alerts."""
    return fleet.active_alert_count(FleetTables(spark, root).device_alerts)


def oem_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Sites per vendor, vendor text verbatim."""
    return fleet.oem_distribution(FleetTables(spark, root).sites)


def fleet_health(spark: SparkSession, root: str) -> DataFrame:
    """Fleet size and number of online devices."""
    return fleet.fleet_health(FleetTables(spark, root).devices)


def list_alerts(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """The newest alerts with site name and registered device."""
    t = FleetTables(spark, root)
    return fleet.list_alerts(t.device_alerts, t.sites, t.devices, n)


# ---------------------------------------------------------------- battery

def with_battery_config(spark: SparkSession, root: str) -> DataFrame:
    """Effective battery limits for every registered device."""
    t = FleetTables(spark, root)
    return battery.with_battery_config(t.devices, t.device_battery_config)


def battery_percentage(spark: SparkSession, root: str) -> DataFrame:
    """Battery state of charge of every reading."""
    t = FleetTables(spark, root)
    return battery.battery_percentage(t.telemetry, t.device_battery_config)


def battery_status(spark: SparkSession, root: str) -> DataFrame:
    """Every reading's battery as critical, warning or ok."""
    t = FleetTables(spark, root)
    return battery.battery_status(t.telemetry, t.device_battery_config)


# ---------------------------------------------------------------- liveness

def offline_sites(spark: SparkSession, root: str, as_of=D.AS_OF, minutes: float = 240) -> DataFrame:
    """Sites with no device sighting within ``minutes`` before ``as_of``."""
    t = FleetTables(spark, root)
    return liveness.offline_sites(t.sites, t.devices, as_of, minutes)


def expire_devices(spark: SparkSession, root: str, as_of=D.AS_OF, timeout="2 minutes") -> DataFrame:
    """Devices marked offline when silent for longer than the timeout."""
    return liveness.expire_devices(FleetTables(spark, root).devices, as_of, timeout)


def site_status(spark: SparkSession, root: str, as_of=D.AS_OF, timeout="4 hours") -> DataFrame:
    """Each site's status and last sighting derived from its devices."""
    t = FleetTables(spark, root)
    return liveness.site_status(t.sites, t.devices, as_of, timeout).select(*liveness.SITE_STATUS_COLUMNS)


# ---------------------------------------------------------------- alerts

def battery_alert_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Critical readings of devices with a site, worded as battery-critical alerts."""
    t = FleetTables(spark, root)
    return alerts.battery_alert_candidates(t.telemetry, t.devices, t.sites, t.device_battery_config)


def battery_alerts(spark: SparkSession, root: str, cooldown="24 hours") -> DataFrame:
    """Battery candidates replayed through the per-device cooldown."""
    return alerts.battery_alerts(battery_alert_candidates(spark, root), cooldown)


def battery_alert_resolutions(spark: SparkSession, root: str, cooldown="24 hours") -> DataFrame:
    """Battery candidates replayed through the cooldown, which ends early where an operator
    resolves a battery alert of the device."""
    candidates = battery_alert_candidates(spark, root).filter("detected_at is not null")
    resolved = alerts.next_resolutions(candidates, FleetTables(spark, root).device_alerts, cooldown)
    return alerts.battery_alerts(candidates, cooldown, resolutions=resolved)


def site_offline_alerts(spark: SparkSession, root: str, start=D.SPAN_START, end=D.SPAN_END,
                        minutes: float = 60, tick="1 minute", cooldown="1 hour") -> DataFrame:
    """Every site-offline alert raised by the minute-by-minute sweep over the span."""
    t = FleetTables(spark, root)
    sightings = alerts.site_sightings(t.telemetry, t.devices)
    return alerts.site_offline_alerts(t.sites, sightings, start, end, minutes, tick, cooldown)


def resolve_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The alert table after operator resolve requests."""
    t = FleetTables(spark, root)
    return alerts.resolve_alerts(t.device_alerts, alerts.resolve_requests(t.api_requests))


def alert_recipients(spark: SparkSession, root: str) -> DataFrame:
    """Distinct recipients of every alert."""
    t = FleetTables(spark, root)
    return alerts.alert_recipients(t.device_alerts, t.alert_subscribers)


def notification_outbox(spark: SparkSession, root: str) -> DataFrame:
    """Log, e-mail and webhook notifications of every alert."""
    t = FleetTables(spark, root)
    recipients = alerts.alert_recipients(t.device_alerts, t.alert_subscribers)
    return alerts.notification_outbox(t.device_alerts, recipients, t.sites, t.devices)


def active_subscribers(spark: SparkSession, root: str, alert_type: str = "battery_critical") -> DataFrame:
    """Active subscriptions receiving alerts of a type (its own or 'all')."""
    return alerts.active_subscribers(FleetTables(spark, root).alert_subscribers, alert_type)


def sustained_threshold(spark: SparkSession, root: str) -> DataFrame:
    """Episodes where a gauge breaches a stock rule for its hold time."""
    return metrics.sustained_threshold(FleetTables(spark, root).metrics, metrics.gauge_rules_frame(spark))


def counter_rate(spark: SparkSession, root: str, window="5 minutes") -> DataFrame:
    """Trailing increase and rate of every counter series."""
    return metrics.counter_rate(FleetTables(spark, root).metrics, window, metrics.COUNTER_METRICS)


def metric_alert_job(spark: SparkSession, root: str) -> DataFrame:
    """Every firing episode of the stock gauge and counter rules."""
    return metrics.metric_alerts(FleetTables(spark, root).metrics, metrics.gauge_rules_frame(spark))


# ---------------------------------------------------------------- reports

def _weeks(week_starts) -> reports.Weeks:
    return reports.Weeks(week_starts)


def weekly_uptime(spark: SparkSession, root: str, week_starts=D.WEEK_STARTS) -> DataFrame:
    t = FleetTables(spark, root)
    return reports.weekly_uptime(t.sites, t.devices, t.telemetry, _weeks(week_starts))


def weekly_energy(spark: SparkSession, root: str, week_starts=D.WEEK_STARTS) -> DataFrame:
    t = FleetTables(spark, root)
    return reports.weekly_energy(t.sites, t.devices, t.telemetry, _weeks(week_starts))


def weekly_offline_hours(spark: SparkSession, root: str, week_starts=D.WEEK_STARTS) -> DataFrame:
    t = FleetTables(spark, root)
    return reports.weekly_offline_hours(t.sites, t.devices, t.telemetry, _weeks(week_starts))


def weekly_alert_counts(spark: SparkSession, root: str, week_starts=D.WEEK_STARTS) -> DataFrame:
    t = FleetTables(spark, root)
    return reports.weekly_alert_counts(t.sites, t.device_alerts, _weeks(week_starts))


def weekly_coverage(spark: SparkSession, root: str, week_starts=D.WEEK_STARTS) -> DataFrame:
    t = FleetTables(spark, root)
    return reports.weekly_coverage(t.sites, t.devices, t.telemetry, _weeks(week_starts))


def weekly_energy_integrated(spark: SparkSession, root: str, week_starts=D.WEEK_STARTS) -> DataFrame:
    t = FleetTables(spark, root)
    return reports.weekly_energy_integrated(t.sites, t.devices, t.telemetry, _weeks(week_starts))


def weekly_gap_hours(spark: SparkSession, root: str, week_starts=D.WEEK_STARTS) -> DataFrame:
    t = FleetTables(spark, root)
    return reports.weekly_gap_hours(t.sites, t.devices, t.telemetry, _weeks(week_starts))


def weekly_report_rows(spark: SparkSession, root: str, week_starts=D.WEEK_STARTS) -> DataFrame:
    """Report rows of every site and week (not stored)."""
    t = FleetTables(spark, root)
    return reports.weekly_report(t.sites, t.devices, t.telemetry, t.device_alerts, _weeks(week_starts))


def list_weekly_reports(spark: SparkSession, root: str, weeks: int = 2,
                        week_starts=D.WEEK_STARTS) -> DataFrame:
    """The newest weekly reports of each site, built over the report weeks."""
    t = FleetTables(spark, root)
    return reports.list_weekly_reports(weekly_report_rows(spark, root, week_starts), t.sites, weeks)


# ---------------------------------------------------------------- health

def device_health(spark: SparkSession, root: str, as_of=D.AS_OF, lookback=D.LOOKBACK,
                  error_cap: int = 50) -> DataFrame:
    """Per-device health cards."""
    t = FleetTables(spark, root)
    return health.device_health(t.devices, t.telemetry, t.device_errors, as_of, lookback, error_cap)


def site_health(spark: SparkSession, root: str, as_of=D.AS_OF, week_starts=D.WEEK_STARTS) -> DataFrame:
    """Per-site nested health documents."""
    t = FleetTables(spark, root)
    report_rows = weekly_report_rows(spark, root, week_starts)
    return health.site_health(t.sites, t.devices, t.telemetry, t.device_battery_config, t.device_alerts,
                              report_rows, as_of)


# ---------------------------------------------------------------- commands

def command_history(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    return commands.command_history(FleetTables(spark, root).commands, n)


def recent_errors(spark: SparkSession, root: str, n: int = 50) -> DataFrame:
    return commands.recent_errors(FleetTables(spark, root).device_errors, n)


def pending_commands(spark: SparkSession, root: str) -> DataFrame:
    return commands.pending_commands(FleetTables(spark, root).commands)


def enqueue_commands(spark: SparkSession, root: str) -> DataFrame:
    return commands.enqueue_commands(FleetTables(spark, root).api_requests)


def dispatch_commands(spark: SparkSession, root: str) -> DataFrame:
    t = FleetTables(spark, root)
    return commands.dispatch_commands(t.commands, t.devices)


def apply_command_responses(spark: SparkSession, root: str) -> DataFrame:
    t = FleetTables(spark, root)
    return commands.apply_command_responses(t.commands, commands.command_responses(t.decoded()))


def purge_commands(spark: SparkSession, root: str, device_status: str = "maintenance") -> DataFrame:
    """Commands without those of devices in the given status (maintenance by default)."""
    t = FleetTables(spark, root)
    listed = t.devices.filter(F.col("status") == device_status).select("device_id")
    return commands.purge_commands(t.commands, listed)


# ---------------------------------------------------------------- registry merges

def merge_sites(spark: SparkSession, root: str) -> DataFrame:
    t = FleetTables(spark, root)
    merged = registry.merge_sites(t.sites, registry.site_edits(t.api_requests), t.decoded())
    return merged.drop("id")


def merge_devices(spark: SparkSession, root: str) -> DataFrame:
    t = FleetTables(spark, root)
    return registry.merge_devices(t.devices, t.decoded())


def merge_battery_config(spark: SparkSession, root: str) -> DataFrame:
    t = FleetTables(spark, root)
    return registry.merge_battery_config(t.device_battery_config,
                                         registry.battery_config_changes(t.api_requests), t.devices)


def merge_subscribers(spark: SparkSession, root: str) -> DataFrame:
    t = FleetTables(spark, root)
    return registry.merge_subscribers(t.alert_subscribers, registry.subscriber_changes(t.api_requests))


# ---------------------------------------------------------------- access

def active_credentials(spark: SparkSession, root: str, as_of=D.AS_OF) -> DataFrame:
    return access.active_credentials(FleetTables(spark, root).credentials, as_of)


def attribute_requests(spark: SparkSession, root: str) -> DataFrame:
    t = FleetTables(spark, root)
    return access.attribute_requests(t.api_requests, t.credentials).select(
        "request_id", "user_id", "auth_status", "credential_kind")


# ---------------------------------------------------------------- messages

def read_messages(spark: SparkSession, root: str) -> DataFrame:
    """Inbound device messages of the landed log, one per seq."""
    return messages.read_messages(spark, FleetTables(spark, root).path("messages"))


def decode_messages(spark: SparkSession, root: str) -> DataFrame:
    return FleetTables(spark, root).decoded().select(*DECODED_COLUMNS)


def conform_tables(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the stored tables that break a declared constraint."""
    t = FleetTables(spark, root)
    names = ["telemetry", "sites", "devices", "device_battery_config", "commands", "device_errors",
             "device_alerts"]
    return conform.constraint_violations({n: getattr(t, n) for n in names})


def export_records(spark: SparkSession, root: str) -> DataFrame:
    return ingest.export_telemetry(FleetTables(spark, root).telemetry)
