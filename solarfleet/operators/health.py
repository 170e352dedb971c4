"""Health documents: a card per device and a nested document per site.

Each branch (latest reading, anomalies, errors, alerts, reports) is reduced to the
device or site grain first and then joined, so one telemetry scan serves the whole
fleet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solarfleet.functions import battery as B
from solarfleet.functions.common import ts_lit
from solarfleet.functions.ordering import top_n_per_key
from solarfleet.operators.battery import with_limits
from solarfleet.operators.telemetry import MEASURES, device_anomalies, latest_reading


def device_health(devices: DataFrame, telemetry: DataFrame, errors: DataFrame, as_of,
                  lookback="1 hour", error_cap: int | None = 50) -> DataFrame:
    """Per registered device: 'warning' if any anomaly in the look-back, else 'healthy'
    (also with no data); last reading time and measures; anomaly count; errors up to
    ``as_of``, capped at ``error_cap`` (``None`` lifts the cap)."""
    anomalies = device_anomalies(telemetry, as_of, lookback).groupBy("device_id").agg(
        F.count(F.lit(1)).cast("int").alias("anomaly_count"))
    latest = latest_reading(telemetry, as_of).select(
        "device_id", F.col("ts").alias("last_reading"),
        F.struct(*MEASURES).alias("latest_data"))
    n_errors = errors.filter(F.col("ts") <= ts_lit(as_of)).groupBy("device_id").agg(
        F.count(F.lit(1)).alias("_n"))
    out = (devices.select("device_id").join(anomalies, "device_id", "left")
           .join(latest, "device_id", "left").join(n_errors, "device_id", "left"))
    count = F.coalesce(F.col("_n"), F.lit(0))
    if error_cap is not None:
        count = F.least(count, F.lit(error_cap))
    anomaly_count = F.coalesce(F.col("anomaly_count"), F.lit(0))
    return out.select(
        "device_id",
        F.when(anomaly_count > 0, F.lit("warning")).otherwise(F.lit("healthy")).alias("status"),
        "last_reading", anomaly_count.cast("int").alias("anomaly_count"),
        count.cast("bigint").alias("error_count"), "latest_data")


def site_health(sites: DataFrame, devices: DataFrame, telemetry: DataFrame, configs: DataFrame,
                alerts: DataFrame, reports: DataFrame | None, as_of=None,
                alert_details: int | None = 10) -> DataFrame:
    """One nested health document per site.

    ``devices``: total, online and per-device details (sorted by id) with the latest
    measures, battery percentage and battery status. ``alerts``: number of unresolved
    alerts and the ``alert_details`` newest of them. ``latest_report``: the site's newest
    weekly report, or NULL.
    """
    latest = with_limits(latest_reading(telemetry, as_of), configs)
    pct = B.battery_percentage(F.col("battery_voltage"), F.col("min_voltage"), F.col("max_voltage"))
    latest = latest.select(
        "device_id",
        F.struct(F.col("ts").alias("ts"), *MEASURES, pct.alias("battery_percentage"),
                 B.battery_status(pct, F.col("critical_percentage"), F.col("warning_percentage"))
                 .alias("battery_status")).alias("latest"))
    members = devices.filter(F.col("site_id").isNotNull()).join(latest, "device_id", "left")
    per_site_devices = members.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("status") == "online").alias("online"),
        F.array_sort(F.collect_list(F.struct("device_id", "status", "last_seen", "oem", "latest"))).alias("details"))
    unresolved = alerts.filter(F.col("is_resolved") == F.lit(False))
    active = unresolved.groupBy("site_id").agg(F.count(F.lit(1)).alias("active_count"))
    newest = top_n_per_key(unresolved, ["site_id"], [F.col("detected_at").desc_nulls_first(), F.col("id").desc()],
                           alert_details, "_rank")
    alert_list = newest.groupBy("site_id").agg(F.sort_array(F.collect_list(F.struct(
        "_rank", "id", "device_id", "alert_type", "severity", "message", "detected_at"))).alias("_details"))
    alert_list = alert_list.select("site_id", F.transform("_details", lambda x: x.dropFields("_rank")).alias("details"))
    out = (sites.select("site_id", "site_name", "oem", "status", "last_seen")
           .join(per_site_devices, "site_id", "left").join(active, "site_id", "left")
           .join(alert_list.withColumnRenamed("details", "alert_details"), "site_id", "left"))
    doc_cols = [
        "site_id", "site_name", "oem", "status", "last_seen",
        F.struct(F.coalesce("total", F.lit(0)).alias("total"), F.coalesce("online", F.lit(0)).alias("online"),
                 F.coalesce("details", F.array()).alias("details")).alias("devices"),
        F.struct(F.coalesce("active_count", F.lit(0)).alias("active_count"),
                 F.coalesce("alert_details", F.array()).alias("details")).alias("alerts")]
    if reports is None:
        return out.select(*doc_cols, F.lit(None).alias("latest_report"))
    last_report = top_n_per_key(reports, ["site_id"], [F.col("report_week").desc()], 1, "_r").select(
        "site_id", F.struct(*[c for c in reports.columns if c != "site_id"]).alias("latest_report"))
    return out.join(last_report, "site_id", "left").select(*doc_cols, "latest_report")
