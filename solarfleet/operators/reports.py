"""Weekly site reports.

A week is ``[start, start + 7 days)``; the week starts form a 7-day grid (Sundays
00:00 UTC by default). Every site gets a row for every week, with 0 where nothing is
measured, and a device counts toward its *current* site.

Readings are reduced once to one row per (device, week) -- a partial aggregate, so a
busy device never reaches one task whole -- and every device metric is read from
that row. The device-by-week grid is generated by exploding the week list (a short
parameter) rather than joined.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solarfleet.functions.common import interval_micros, to_datetime
from solarfleet.functions.neighbours import with_neighbour_times
from solarfleet.functions.ordering import top_n_per_key
from solarfleet.sources.tables import between_times

WEEK_US = 7 * 24 * 3600 * 1_000_000
HOUR_US = 3600 * 1_000_000
WEEK_HOURS = 168.0


def _week_start(value) -> dt.datetime:
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return dt.datetime(value.year, value.month, value.day, tzinfo=dt.timezone.utc)
    return to_datetime(value)


class Weeks:
    """A list of week starts on a 7-day grid."""

    def __init__(self, starts: Sequence):
        days = sorted({_week_start(s) for s in starts})
        if not days:
            raise ValueError("at least one week start is needed")
        self.anchor = days[0]
        for d in days:
            if (d - self.anchor) % dt.timedelta(days=7):
                raise ValueError("week starts must lie on one 7-day grid")
        self.starts = days
        epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
        self.anchor_us = int((self.anchor - epoch) / dt.timedelta(microseconds=1))
        self.indexes = [int((d - self.anchor) / dt.timedelta(days=7)) for d in days]

    @property
    def lo(self) -> dt.datetime:
        return self.starts[0]

    @property
    def hi(self) -> dt.datetime:
        return self.starts[-1] + dt.timedelta(days=7)

    def index_of(self, ts: Column) -> Column:
        """Week index of a timestamp on the grid (NULL outside the listed weeks)."""
        idx = F.floor((F.unix_micros(ts) - F.lit(self.anchor_us)) / F.lit(WEEK_US)).cast("int")
        return F.when(idx.isin(self.indexes), idx)

    def explode(self) -> Column:
        """One row per listed week (its index), for building grids."""
        return F.explode(F.array(*[F.lit(i) for i in self.indexes])).alias("_w")

    def start_us(self, idx: Column) -> Column:
        return F.lit(self.anchor_us) + idx.cast("long") * F.lit(WEEK_US)

    def report_week(self, idx: Column) -> Column:
        return F.to_date(F.timestamp_micros(self.start_us(idx)))


def _in_weeks(telemetry: DataFrame, weeks: Weeks) -> DataFrame:
    """Readings inside the listed weeks with their week index ``_w``."""
    return (between_times(telemetry, "ts", weeks.lo, weeks.hi, hi_inclusive=False)
            .withColumn("_w", weeks.index_of(F.col("ts"))).filter(F.col("_w").isNotNull()))


def device_weeks(telemetry: DataFrame, weeks: Weeks) -> DataFrame:
    """One row per (device_id, week) with readings: count, current sum, last reading
    time and number of distinct clock hours -- the shared input of the device metrics."""
    return _in_weeks(telemetry, weeks).groupBy("device_id", "_w").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.sum("current").alias("sum_current"),
        F.max("ts").alias("last_ts"),
        F.countDistinct(F.date_trunc("hour", "ts")).alias("hours"))


def _site_grid(sites: DataFrame, weeks: Weeks) -> DataFrame:
    return sites.select("site_id").dropDuplicates(["site_id"]).select("site_id", weeks.explode())


def _member_grid(devices: DataFrame, weeks: Weeks) -> DataFrame:
    return (devices.filter(F.col("site_id").isNotNull()).select("device_id", "site_id")
            .select("device_id", "site_id", weeks.explode()))


def _per_site(sites: DataFrame, devices: DataFrame, weeks: Weeks, per_device: DataFrame,
              aggs: list[Column], fills: dict[str, object]) -> DataFrame:
    """Aggregate device-week values to site-week rows for every site and week."""
    members = _member_grid(devices, weeks).join(per_device, ["device_id", "_w"], "left")
    by_site = members.groupBy("site_id", "_w").agg(*aggs)
    out = _site_grid(sites, weeks).join(by_site, ["site_id", "_w"], "left").fillna(fills)
    return out.withColumn("report_week", weeks.report_week(F.col("_w"))).drop("_w")


def _uptime_cols() -> list[Column]:
    return [F.count(F.lit(1)).alias("total_devices"),
            (F.lit(100.0) * F.count_if(F.coalesce(F.col("n_readings"), F.lit(0)) > 0)
             / F.count(F.lit(1))).alias("uptime_percentage")]


def _energy_col(volts: float, sample_seconds: float) -> Column:
    return (F.coalesce(F.sum("sum_current"), F.lit(0.0)) * F.lit(float(sample_seconds)) / F.lit(3600.0)
            * F.lit(float(volts)) / F.lit(1000.0)).alias("energy_produced_kwh")


def _offline_col(weeks: Weeks) -> Column:
    end_us = weeks.start_us(F.col("_w")) + F.lit(WEEK_US)
    last_us = F.unix_micros("last_ts")
    hours = F.when(F.col("last_ts").isNull() | (last_us < end_us - F.lit(HOUR_US)), F.lit(WEEK_HOURS)) \
        .otherwise((end_us - last_us) / F.lit(float(HOUR_US)))
    return F.sum(hours).alias("device_offline_hours")


def _coverage_col() -> Column:
    return F.avg(F.coalesce(F.col("hours"), F.lit(0)) / F.lit(WEEK_HOURS) * F.lit(100.0)).alias(
        "coverage_percentage")


def weekly_uptime(sites, devices, telemetry, weeks: Weeks) -> DataFrame:
    """Per site and week: devices of the site and the share with at least one reading."""
    out = _per_site(sites, devices, weeks, device_weeks(telemetry, weeks), _uptime_cols(),
                    {"total_devices": 0, "uptime_percentage": 0.0})
    return out.select("site_id", "report_week", "total_devices", "uptime_percentage")


def weekly_energy(sites, devices, telemetry, weeks: Weeks, volts: float = 24,
                  sample_seconds: float = 1) -> DataFrame:
    """Per site and week: sum of reported current x sample_seconds / 3600 x volts / 1000."""
    out = _per_site(sites, devices, weeks, device_weeks(telemetry, weeks),
                    [_energy_col(volts, sample_seconds)], {"energy_produced_kwh": 0.0})
    return out.select("site_id", "report_week", "energy_produced_kwh")


def weekly_offline_hours(sites, devices, telemetry, weeks: Weeks) -> DataFrame:
    """Per site and week: summed device offline hours -- 168 for a device with no reading
    or whose last reading is over an hour before week end, else the hours after it."""
    out = _per_site(sites, devices, weeks, device_weeks(telemetry, weeks), [_offline_col(weeks)],
                    {"device_offline_hours": 0.0})
    return out.select("site_id", "report_week", "device_offline_hours")


def weekly_coverage(sites, devices, telemetry, weeks: Weeks) -> DataFrame:
    """Per site and week: clock hours with data / 168 x 100, averaged over the devices."""
    out = _per_site(sites, devices, weeks, device_weeks(telemetry, weeks), [_coverage_col()],
                    {"coverage_percentage": 0.0})
    return out.select("site_id", "report_week", "coverage_percentage")


def weekly_alert_counts(sites: DataFrame, alerts: DataFrame, weeks: Weeks) -> DataFrame:
    """Per site and week: alerts detected in total and of type battery_critical."""
    counted = (alerts.filter((F.col("detected_at") >= F.lit(weeks.lo)) & (F.col("detected_at") < F.lit(weeks.hi)))
               .withColumn("_w", weeks.index_of(F.col("detected_at"))).filter(F.col("_w").isNotNull())
               .groupBy("site_id", "_w")
               .agg(F.count_if(F.col("alert_type") == "battery_critical").alias("battery_issues_count"),
                    F.count(F.lit(1)).alias("alerts_triggered_count")))
    out = (_site_grid(sites, weeks).join(counted, ["site_id", "_w"], "left")
           .fillna({"battery_issues_count": 0, "alerts_triggered_count": 0}))
    return out.select("site_id", weeks.report_week(F.col("_w")).alias("report_week"),
                      "battery_issues_count", "alerts_triggered_count")


REPORT_COLUMNS = ["site_id", "report_week", "uptime_percentage", "energy_produced_kwh",
                  "battery_issues_count", "device_offline_hours", "alerts_triggered_count"]


def weekly_report(sites, devices, telemetry, alerts, weeks: Weeks, volts: float = 24,
                  sample_seconds: float = 1) -> DataFrame:
    """Report rows for every site and week from one telemetry scan and one alert scan."""
    per_device = device_weeks(telemetry, weeks)
    metrics = _per_site(sites, devices, weeks, per_device,
                        [*_uptime_cols(), _energy_col(volts, sample_seconds), _offline_col(weeks)],
                        {"total_devices": 0, "uptime_percentage": 0.0, "energy_produced_kwh": 0.0,
                         "device_offline_hours": 0.0})
    counts = weekly_alert_counts(sites, alerts, weeks)
    return metrics.join(counts, ["site_id", "report_week"], "left").select(*REPORT_COLUMNS)


def upsert_reports(existing: DataFrame | None, fresh: DataFrame) -> DataFrame:
    """Stored reports with every (site_id, report_week) of ``fresh`` replaced."""
    if existing is None:
        return fresh.select(*REPORT_COLUMNS)
    kept = existing.select(*REPORT_COLUMNS).join(fresh.select("site_id", "report_week"),
                                                 ["site_id", "report_week"], "left_anti")
    return kept.unionByName(fresh.select(*REPORT_COLUMNS))


def list_weekly_reports(reports: DataFrame, sites: DataFrame, weeks: int = 12) -> DataFrame:
    """The newest ``weeks`` stored reports of each site, with its name and vendor."""
    named = reports.join(sites.select("site_id", "site_name", "oem").dropDuplicates(["site_id"]), "site_id")
    ranked = top_n_per_key(named, ["site_id"], [F.col("report_week").desc()], weeks, "rank")
    return ranked.select("site_id", "report_week", "rank", "site_name", "oem", "uptime_percentage",
                         "energy_produced_kwh", "battery_issues_count", "device_offline_hours",
                         "alerts_triggered_count")


def _bucket_us(*spans_us: int) -> int:
    return max(24 * HOUR_US, *spans_us)


def weekly_energy_integrated(sites, devices, telemetry, weeks: Weeks, volts: float = 24,
                             max_gap="2 minutes") -> DataFrame:
    """Per site and week: current x volts integrated over time, in kWh.

    A reading holds from its time until the earliest of the device's next reading
    (equal times give zero length), ``max_gap`` later, and the week end.
    """
    gap_us = interval_micros(max_gap)
    timed = with_neighbour_times(_in_weeks(telemetry, weeks).select("id", "device_id", "ts", "current", "_w"),
                                 ["device_id"], "ts", "id", _bucket_us(gap_us), prev=None, nxt="_next")
    end_us = weeks.start_us(F.col("_w")) + F.lit(WEEK_US)
    until = F.least(F.coalesce(F.col("_next"), end_us), F.col("_us") + F.lit(gap_us), end_us)
    energy = F.coalesce(F.col("current"), F.lit(0.0)) * F.lit(float(volts)) * (
        (until - F.col("_us")) / F.lit(float(HOUR_US))) / F.lit(1000.0)
    per_device = timed.groupBy("device_id", "_w").agg(F.sum(energy).alias("_kwh"))
    out = _per_site(sites, devices, weeks, per_device, [F.sum("_kwh").alias("energy_kwh")], {"energy_kwh": 0.0})
    return out.withColumn("energy_kwh", F.coalesce("energy_kwh", F.lit(0.0))).select(
        "site_id", "report_week", "energy_kwh")


def weekly_gap_hours(sites, devices, telemetry, weeks: Weeks, min_gap="1 hour") -> DataFrame:
    """Per site and week: total length of telemetry gaps longer than ``min_gap``.

    Per device and week the reading times, with the week start before and the week end
    after, are cut into intervals; every interval longer than ``min_gap`` counts in
    full. A device with no reading in the week counts 168 hours.
    """
    g_us = interval_micros(min_gap)
    timed = with_neighbour_times(_in_weeks(telemetry, weeks).select("id", "device_id", "ts", "_w"),
                                 ["device_id", "_w"], "ts", "id", _bucket_us(g_us), prev="_prev", nxt="_next")
    start_us = weeks.start_us(F.col("_w"))
    end_us = start_us + F.lit(WEEK_US)
    before = F.col("_us") - F.coalesce(F.col("_prev"), start_us)
    tail = F.when(F.col("_next").isNull(), end_us - F.col("_us")).otherwise(F.lit(0))
    gaps = (F.when(before > g_us, before).otherwise(F.lit(0))
            + F.when(tail > g_us, tail).otherwise(F.lit(0)))
    per_device = timed.groupBy("device_id", "_w").agg((F.sum(gaps) / F.lit(float(HOUR_US))).alias("_gap"))
    out = _per_site(sites, devices, weeks, per_device,
                    [F.sum(F.coalesce(F.col("_gap"), F.lit(WEEK_HOURS))).alias("gap_hours")],
                    {"gap_hours": 0.0})
    return out.select("site_id", "report_week", "gap_hours")
