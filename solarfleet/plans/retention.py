"""Jobs that build on what their earlier runs stored: retention, and the weekly routine.

Each takes the ``out_root`` of its earlier runs. Steps can be repeated after a stop without
changing what they did before.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solarfleet.functions.common import to_datetime, ts_lit
from solarfleet.operators import alerts, ingest, reports, telemetry
from solarfleet.plans import defaults as D
from solarfleet.plans.fleet_tables import FleetTables
from solarfleet.plans.jobs import HOURLY_LAYOUT, READINGS_LAYOUT
from solarfleet.session import configure, new_run_dir
from solarfleet.sources import store
from solarfleet.sources.versions import add_to_partitions, read_current, replace_partitions


def retire(spark: SparkSession, live: str, archive: str, time: str, cutoff, key: list[str], layout: list[str]) -> None:
    """Move the rows of the table ``live`` whose ``time`` is before the cutoff to ``archive``, by month.

    Dates after the cutoff are neither read nor written; rows without a time stay. Rows reach
    the archive before they leave the live table, and are not added there again.
    """
    until = to_datetime(cutoff)
    rows = read_current(spark, live, "date").filter(F.col("date") <= F.lit(until.date()))
    old = rows.filter(F.col(time) < ts_lit(until))
    if old.isEmpty():
        return
    moved = old.drop("date").withColumn("month", F.date_format(time, "yyyy-MM"))
    store.append_new(spark, moved, archive, key, partition_by=["month"], prune_col="month")
    replace_partitions(rows.filter(F.col(time) >= ts_lit(until)), live, "date", emptied=rows.select("date").distinct(),
                       sort_within=layout)


def _places(spark: SparkSession, live: str, archive: str, columns: list[str]) -> DataFrame:
    """All rows of a table, with ``archived`` and the ``month`` of those in the archive."""
    kept = read_current(spark, live, "date").select(
        *columns, F.lit(False).alias("archived"), F.lit(None).cast("string").alias("month"))
    moved = store.try_read(spark, archive)
    if moved is None:
        return kept
    return kept.unionByName(moved.select(*columns, F.lit(True).alias("archived"), F.col("month").cast("string")))


def _load_readings(spark: SparkSession, readings: DataFrame, live: str) -> None:
    if read_current(spark, live, "date") is None:
        replace_partitions(ingest.with_date(readings), live, "date", sort_within=READINGS_LAYOUT)


def archive_telemetry(spark: SparkSession, root: str, cutoff=D.ARCHIVE_CUTOFF,
                      out_root: str | None = None) -> DataFrame:
    """Move readings before the cutoff from the live table ``telemetry`` to ``archive``, by month.

    The first run loads the live table; later ones move what has expired since. Returns
    (id, archived, month) of every reading.
    """
    configure(spark)
    out = out_root or new_run_dir(spark, "retention")
    live, archive = os.path.join(out, "telemetry"), os.path.join(out, "archive")
    _load_readings(spark, FleetTables(spark, root).telemetry, live)
    retire(spark, live, archive, "ts", cutoff, ["id"], READINGS_LAYOUT)
    return _places(spark, live, archive, ["id"])


def aggregate_retention_job(spark: SparkSession, root: str, as_of="2027-03-16 00:00:00", raw_days: int = 30,
                            hourly_years: int = 2, out_root: str | None = None) -> DataFrame:
    """Keep readings for ``raw_days`` and their hourly averages for ``hourly_years``.

    Hourly averages are stored before any reading leaves, and never computed again. Older rows
    go to archives by month. Returns every hourly row and where it is.
    """
    configure(spark)
    out = out_root or new_run_dir(spark, "aggregate-retention")
    live, hourly = os.path.join(out, "telemetry"), os.path.join(out, "telemetry_hourly")
    now = to_datetime(as_of)
    _load_readings(spark, FleetTables(spark, root).telemetry, live)
    if read_current(spark, hourly, "date") is None:
        hours = telemetry.hourly_rollup(read_current(spark, live, "date"))
        replace_partitions(hours.withColumn("date", F.to_date("hour")), hourly, "date", sort_within=HOURLY_LAYOUT)
    retire(spark, live, os.path.join(out, "archive"), "ts", now - dt.timedelta(days=raw_days), ["id"], READINGS_LAYOUT)
    day = 28 if (now.month, now.day) == (2, 29) else now.day
    archive = os.path.join(out, "hourly_archive")
    retire(spark, hourly, archive, "hour", now.replace(year=now.year - hourly_years, day=day), ["device_id", "hour"],
           HOURLY_LAYOUT)
    return _places(spark, hourly, archive, ["device_id", "hour", "record_count", *[f"avg_{m}" for m in telemetry.MEASURES]])


def scheduled_runs_job(spark: SparkSession, root: str, runs=("2025-03-09", "2025-03-16", "2025-03-23", "2025-03-30"),
                       keep_days: int = 14, cooldown="24 hours", out_root: str | None = None) -> DataFrame:
    """Take new readings, average them, raise alerts, report and archive, once for every time in ``runs``.

    A run takes the readings before its time that no earlier run took, and its alerts respect
    the cooldown of those raised before. Readings are stored last, so a run that stopped takes
    the same ones again; a run that ended is not repeated. Returns the stored totals of every
    device after each run.
    """
    configure(spark)
    out = out_root or new_run_dir(spark, "scheduled-runs")
    t = FleetTables(spark, root)
    live, archive, hourly, raised, weekly, totals = (os.path.join(out, name) for name in (
        "telemetry", "archive", "telemetry_hourly", "device_alerts", "weekly_reports", "totals"))
    for run_at in sorted(map(to_datetime, runs)):
        done = read_current(spark, totals, "run_at")
        if done is not None and not done.filter(F.col("run_at") == ts_lit(run_at)).isEmpty():
            continue
        due = ingest.with_date(t.telemetry.filter(F.col("ts") < ts_lit(run_at)))
        taken = due
        for stored in (read_current(spark, live, "date"), store.try_read(spark, archive)):
            taken = taken if stored is None else taken.join(stored.select("id"), "id", "left_anti")
        path = new_run_dir(spark, "taken-readings")
        store.write_snapshot(taken, path)
        taken = spark.read.schema(due.schema).parquet(path)

        # Whole dates, as a reading that came late changes the averages of its hour.
        hours = telemetry.hourly_rollup(due.join(taken.select("date").distinct(), "date", "left_semi"))
        replace_partitions(hours.withColumn("date", F.to_date("hour")), hourly, "date", sort_within=HOURLY_LAYOUT)

        before = store.try_read(spark, raised)
        last = None if before is None else before.filter(F.col("run_at") < ts_lit(run_at)).groupBy("device_id").agg(
            F.max("detected_at").alias("detected_at"))
        candidates = alerts.battery_alert_candidates(taken, t.devices, t.sites, t.device_battery_config)
        fired = alerts.battery_alerts(candidates, cooldown, last_fired=last)
        store.append_new(spark, fired.withColumn("run_at", ts_lit(run_at)), raised, ["reading_id"])

        week = reports.Weeks([run_at - dt.timedelta(days=7)])
        replace_partitions(reports.weekly_report(t.sites, t.devices, t.telemetry, t.device_alerts, week), weekly, "report_week")
        add_to_partitions(taken, live, "date", sort_within=READINGS_LAYOUT)
        retire(spark, live, archive, "ts", run_at - dt.timedelta(days=keep_days), ["id"], READINGS_LAYOUT)
        replace_partitions(_totals(spark, live, archive, hourly, raised).withColumn("run_at", ts_lit(run_at)), totals, "run_at")
    return read_current(spark, totals, "run_at").select(
        "run_at", "device_id", "live_readings", "archived_readings", "stored_hours", "stored_alerts", "last_alert_at")


def _totals(spark: SparkSession, live: str, archive: str, hourly: str, raised: str) -> DataFrame:
    """What is stored of every device."""
    tables = {"live_readings": read_current(spark, live, "date"), "archived_readings": store.try_read(spark, archive),
              "stored_hours": read_current(spark, hourly, "date"), "stored_alerts": store.try_read(spark, raised)}
    counted = None
    for name, table in tables.items():
        if table is not None:
            at = F.max("detected_at") if name == "stored_alerts" else F.lit(None).cast("timestamp")
            rows = table.groupBy("device_id").agg(F.count("*").alias("n"), at.alias("at")).withColumn("name", F.lit(name))
            counted = rows if counted is None else counted.unionByName(rows)
    return counted.groupBy("device_id").agg(
        *[F.coalesce(F.sum(F.when(F.col("name") == name, F.col("n"))), F.lit(0)).alias(name) for name in tables],
        F.max("at").alias("last_alert_at"))
