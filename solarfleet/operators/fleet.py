"""Fleet views over the site and device registry: listings, per-site overviews,
dashboard cards, fleet counts and the alert list.

Aggregates are computed before joining (a device's readings are reduced to one row
before they meet the registry), and ``position`` columns are numbered in parallel
with :func:`solarfleet.functions.ordering.number_rows`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solarfleet.functions.common import iso_millis, round_half_up
from solarfleet.functions.ordering import number_rows, top_n_per_key
from solarfleet.operators.telemetry import MEASURES

DEVICE_COLUMNS = ["device_id", "site_id", "device_type", "oem", "model", "status", "last_seen",
                  "created_at"]


def fleet_stats(devices: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Every registered device with status, reading count, averages and last reading.

    Readings of unregistered ids drop out; silent devices get 0 and NULLs. Ordered by
    ``last_seen`` descending (never seen first), ties by ``device_id`` descending.
    """
    per_device = telemetry.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("total_records"),
        *[F.avg(m).alias(f"avg_{m}") for m in MEASURES],
        F.max("ts").alias("last_record"))
    joined = (devices.select("device_id", "status", "last_seen")
              .join(per_device, "device_id", "left")
              .withColumn("total_records", F.coalesce("total_records", F.lit(0))))
    ordered = number_rows(joined, [F.col("last_seen").desc_nulls_first(), F.col("device_id").desc()])
    return ordered.select("position", "device_id", "status", "last_seen", "total_records",
                          *[f"avg_{m}" for m in MEASURES], "last_record")


def list_devices(devices: DataFrame) -> DataFrame:
    """The registry by most recent sighting, never-seen devices first."""
    ordered = number_rows(devices.select(*DEVICE_COLUMNS),
                          [F.col("last_seen").desc_nulls_first(), F.col("device_id").desc()])
    return ordered.select("position", *DEVICE_COLUMNS)


def site_devices(devices: DataFrame, site_id: str | None = None) -> DataFrame:
    """Each site's devices in ``device_id`` order; unassigned devices give no row."""
    df = devices.filter(F.col("site_id").isNotNull())
    if site_id is not None:
        df = df.filter(F.col("site_id") == site_id)
    ordered = number_rows(df, [F.col("device_id").asc()], ["site_id"])
    return ordered.select("site_id", "position", "device_id", "device_type", "oem", "model",
                          "status", "last_seen")


def _site_device_summary(devices: DataFrame) -> DataFrame:
    return (devices.filter(F.col("site_id").isNotNull()).groupBy("site_id")
            .agg(F.count(F.lit(1)).alias("device_count"),
                 F.count_if(F.col("status") == "online").alias("online_devices"),
                 F.max("last_seen").alias("last_device_seen")))


def site_overview(sites: DataFrame, devices: DataFrame) -> DataFrame:
    """Every site with its device count and latest device sighting, by name."""
    joined = (sites.join(_site_device_summary(devices), "site_id", "left")
              .withColumn("device_count", F.coalesce("device_count", F.lit(0))))
    ordered = number_rows(joined, [F.col("site_name").asc_nulls_first(), F.col("site_id").asc()])
    return ordered.select("position", "site_id", "site_name", "oem", "location", "capacity_kw",
                          "status", "last_seen", "device_count", "last_device_seen")


def site_dashboard(sites: DataFrame, devices: DataFrame) -> DataFrame:
    """Per-site dashboard card: device counts, online share, health label, last activity.

    The share is a whole percent with halves rounded up (0 for an empty site); the
    label is Offline / OK / Warning from the site status (anything unknown is Warning);
    last activity is the newest device sighting as ISO text, or 'Never'.
    """
    joined = sites.select("site_id", "site_name", "oem", "status").join(
        _site_device_summary(devices), "site_id", "left")
    count = F.coalesce("device_count", F.lit(0))
    online = F.coalesce("online_devices", F.lit(0))
    pct = F.when(count == 0, F.lit(0)).otherwise(
        round_half_up(online / count * F.lit(100.0))).cast("bigint")
    card = joined.select(
        "site_id", "site_name", "oem", count.alias("device_count"), online.alias("online_devices"),
        pct.alias("device_online_percentage"),
        F.when(F.col("status") == "offline", "Offline").when(F.col("status") == "ok", "OK")
         .otherwise("Warning").alias("health_status"),
        F.coalesce(iso_millis(F.col("last_device_seen")), F.lit("Never")).alias("last_activity"))
    ordered = number_rows(card, [F.col("site_name").asc_nulls_first(), F.col("site_id").asc()])
    return ordered.select("position", "site_id", "site_name", "oem", "device_count",
                          "online_devices", "device_online_percentage", "health_status",
                          "last_activity")


def active_alert_count(alerts: DataFrame) -> DataFrame:
    """One row: the number of alerts whose ``is_resolved`` is false (NULL is not counted)."""
    return alerts.agg(F.count_if(F.col("is_resolved") == F.lit(False)).alias("active_alerts"))


def oem_distribution(sites: DataFrame) -> DataFrame:
    """Sites per vendor, vendor text compared exactly (case and blanks matter)."""
    return sites.groupBy("oem").agg(F.count(F.lit(1)).alias("site_count"))


def fleet_health(devices: DataFrame) -> DataFrame:
    """One row: number of devices and number whose status is exactly 'online'."""
    return devices.agg(F.count(F.lit(1)).alias("total"),
                       F.count_if(F.col("status") == "online").alias("online"))


def dashboard_summary(sites: DataFrame, alerts: DataFrame) -> DataFrame:
    """One-row fleet summary: sites by status, open alerts and the vendor distribution.

    Vendors are first counted per vendor (a partial aggregate), so the final one-row
    aggregate only sees one row per distinct vendor.
    """
    per_oem = sites.groupBy("oem").agg(
        F.count(F.lit(1)).alias("site_count"),
        F.count_if(F.col("status") == "ok").alias("ok"),
        F.count_if(F.col("status") == "warning").alias("warning"),
        F.count_if(F.col("status") == "offline").alias("offline"))
    summary = per_oem.agg(
        F.coalesce(F.sum("site_count"), F.lit(0)).cast("bigint").alias("total_sites"),
        F.coalesce(F.sum("ok"), F.lit(0)).cast("bigint").alias("online_sites"),
        F.coalesce(F.sum("warning"), F.lit(0)).cast("bigint").alias("warning_sites"),
        F.coalesce(F.sum("offline"), F.lit(0)).cast("bigint").alias("offline_sites"),
        F.array_sort(F.collect_list(F.struct("oem", "site_count"))).alias("oem_distribution"))
    one = F.lit(1).alias("_one")
    return (summary.select("*", one).join(active_alert_count(alerts).select("*", one), "_one")
            .select("total_sites", "online_sites", "warning_sites", "offline_sites",
                    "active_alerts", "oem_distribution"))


def list_alerts(alerts: DataFrame, sites: DataFrame, devices: DataFrame, n: int | None = 100,
                unresolved_only: bool = False, site_id: str | None = None) -> DataFrame:
    """The newest ``n`` alerts (NULL detection time first, ties by id descending) with the
    site name and the alert's device id only when that device is registered."""
    df = alerts
    if unresolved_only:
        df = df.filter(F.col("is_resolved") == F.lit(False))
    if site_id is not None:
        df = df.filter(F.col("site_id") == site_id)
    order = [F.col("detected_at").desc_nulls_first(), F.col("id").desc()]
    if n is None:
        newest = number_rows(df, order)
    else:
        newest = top_n_per_key(df, [], order, n, "position")
    names = sites.select("site_id", "site_name").dropDuplicates(["site_id"])
    registered = devices.select(F.col("device_id").alias("_dev")).dropDuplicates(["_dev"])
    out = (newest.join(names, "site_id", "left")
           .join(registered, newest["device_id"] == registered["_dev"], "left"))
    return out.select("position", "id", F.col("_dev").alias("device_id"), "site_id", "site_name",
                      "alert_type", "severity", "message", "is_resolved", "detected_at",
                      "resolved_at")
