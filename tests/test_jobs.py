"""Jobs write complete, idempotent outputs: reruns add nothing, splits lose nothing,
upserts replace exactly their keys."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from solarfleet.plans import jobs, retention, views
from solarfleet.sources import versions
from solarfleet.sources.versions import read_current, replace_partitions
from tests.compare import assert_same_rows, rows_of_spark
from tests.conftest import data_dir

SOURCE = data_dir("sf0.001")


def _run_dir() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_message_ingest_rerun_adds_nothing(spark):
    out = _run_dir()
    first = jobs.message_ingest_job(spark, SOURCE, out_root=out).count()
    again = jobs.message_ingest_job(spark, SOURCE, out_root=out)
    assert again.count() == first == again.select("id").distinct().count()
    errors = spark.read.parquet(os.path.join(out, "device_errors"))
    assert errors.count() == errors.select("id").distinct().count() > 0
    stored = spark.read.parquet(os.path.join(out, "telemetry"))
    assert "date" in stored.columns
    assert stored.filter(F.col("date") != F.to_date("ts")).count() == 0


def test_retention_split_keeps_every_reading_once(spark):
    out = _run_dir()
    split = retention.archive_telemetry(spark, SOURCE, out_root=out)
    archive = spark.read.parquet(os.path.join(out, "archive"))
    live = read_current(spark, os.path.join(out, "telemetry"), "date")
    total = spark.read.parquet(os.path.join(SOURCE, "telemetry.parquet"))
    ids = archive.select("id").unionByName(live.select("id"))
    assert ids.count() == ids.distinct().count() == total.count() == split.count()
    assert archive.filter(F.col("ts") >= F.lit(dt.datetime(2025, 3, 16, tzinfo=dt.timezone.utc))).count() == 0
    assert set(r["month"] for r in archive.select("month").distinct().collect()) <= {"2025-03", "2025-02"}


def test_weekly_report_upsert_replaces_only_its_keys(spark):
    out = _run_dir()
    stored = os.path.join(out, "stored")
    rows = views.weekly_report_rows(spark, SOURCE)
    one = rows.limit(1).collect()[0]
    old = spark.createDataFrame([(one["site_id"], one["report_week"], -1.0, -1.0, -1, -1.0, -1),
                                 ("ST-OLD", dt.date(2025, 2, 23), 1.0, 2.0, 3, 4.0, 5)], rows.schema)
    old.write.parquet(stored)
    jobs.weekly_report(spark, SOURCE, stored=stored, out_root=out)
    table = read_current(spark, os.path.join(out, "weekly_reports"), "report_week")
    assert table.count() == rows.count() + 1
    assert table.filter(F.col("uptime_percentage") == -1.0).count() == 0
    assert table.filter(F.col("site_id") == "ST-OLD").count() == 1


def test_refresh_hourly_is_idempotent_over_a_stored_table(spark):
    out1, out2 = _run_dir(), _run_dir()
    full = views.hourly_rollup(spark, SOURCE)
    stored = os.path.join(out1, "stored")
    full.write.parquet(stored)
    jobs.refresh_hourly(spark, SOURCE, stored=stored, out_root=out1)
    first = read_current(spark, os.path.join(out1, "telemetry_hourly"), "date")
    jobs.refresh_hourly(spark, SOURCE, stored=os.path.join(out1, "telemetry_hourly"), out_root=out2)
    second = read_current(spark, os.path.join(out2, "telemetry_hourly"), "date")
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0
    assert first.count() == full.count()


def test_battery_alert_job_appends_open_alerts_and_notifications(spark):
    out = _run_dir()
    fired = jobs.battery_alert_job(spark, SOURCE, out_root=out)
    alerts = spark.read.parquet(os.path.join(out, "device_alerts"))
    stored = spark.read.parquet(os.path.join(SOURCE, "device_alerts.parquet"))
    assert alerts.count() == stored.count() + fired.count()
    jobs.battery_alert_job(spark, SOURCE, out_root=out)
    assert spark.read.parquet(os.path.join(out, "device_alerts")).count() == alerts.count()
    outbox = spark.read.parquet(os.path.join(out, "notification_outbox"))
    assert outbox.filter("channel = 'log'").count() == fired.count()


def test_credentials_snapshot_holds_no_token(spark):
    out = _run_dir()
    jobs.access_audit_job(spark, SOURCE, out_root=out)
    creds = spark.read.parquet(os.path.join(out, "credentials"))
    assert "token" not in creds.columns and "token_digest" in creds.columns
    raw = {r["token"] for r in spark.read.parquet(os.path.join(SOURCE, "credentials.parquet")).collect()}
    assert not raw & {r["token_digest"] for r in creds.collect()}
    trail = spark.read.parquet(os.path.join(out, "audit_logs"))
    assert trail.filter(F.col("user_id").isNull()).count() == 0


def _same(a, b):
    cols, rows = rows_of_spark(a.select(*b.columns))
    assert_same_rows(rows, rows_of_spark(b)[1], cols)


def test_a_later_alerting_step_knows_the_earlier_one(spark):
    out, source = _run_dir(), data_dir("sf0.01")
    first = jobs.raise_alerts(spark, source, out_root=out)
    again = jobs.raise_alerts(spark, source, as_of="2025-03-30 00:10:00", out_root=out)
    raised = {(r.device_id, r.site_id, r.alert_type) for r in first.collect()}
    assert raised and not raised & {(r.device_id, r.site_id, r.alert_type) for r in again.collect()}


def test_hours_and_weeks_of_earlier_runs_stay(spark):
    out = _run_dir()
    for as_of in ("2025-03-29 00:30:00", "2025-03-30 00:00:00"):
        jobs.refresh_hourly(spark, SOURCE, as_of=as_of, lookback="30 hours", out_root=out)
    stored = read_current(spark, os.path.join(out, "telemetry_hourly"), "date").drop("date")
    _same(stored, views.hourly_rollup(spark, SOURCE).filter("hour >= '2025-03-27 18:00:00'"))
    for weeks in (["2025-03-02", "2025-03-09"], ["2025-03-09"], ["2025-03-16"]):
        jobs.weekly_report(spark, SOURCE, week_starts=weeks, out_root=out)
    stored = read_current(spark, os.path.join(out, "weekly_reports"), "report_week")
    _same(stored, views.weekly_report_rows(spark, SOURCE, week_starts=["2025-03-02", "2025-03-09", "2025-03-16"]))


def test_later_cutoffs_move_more_and_touch_no_later_date(spark):
    out = _run_dir()
    for cutoff in ("2025-03-10 12:00:00", "2025-03-16 00:00:00", "2025-03-16 00:00:00"):
        split = retention.archive_telemetry(spark, SOURCE, cutoff=cutoff, out_root=out)
        listed = spark.read.parquet(os.path.join(out, "telemetry.versions"))
        assert listed.filter(F.col("number") > 1).filter(F.col("part") > cutoff[:10]).isEmpty()
    _same(split, retention.archive_telemetry(spark, SOURCE, cutoff=cutoff))
    assert split.count() == split.select("id").distinct().count()
    assert listed.agg(F.max("number")).first()[0] == 3  # the third run had nothing to move


def test_hourly_averages_outlive_their_readings(spark):
    out = _run_dir()
    for _ in range(2):
        hours = retention.aggregate_retention_job(spark, SOURCE, out_root=out)
        _same(hours.drop("archived", "month"), views.hourly_rollup(spark, SOURCE))
        assert hours.filter("archived != (hour < '2025-03-16') or (month is null) = archived").isEmpty()
        assert read_current(spark, os.path.join(out, "telemetry"), "date").filter("ts is not null").isEmpty()


def test_scheduled_runs_equal_one_pass(spark):
    out = _run_dir()
    totals = retention.scheduled_runs_job(spark, SOURCE, runs=["2025-03-09", "2025-03-16"], out_root=out).collect()
    both = retention.scheduled_runs_job(spark, SOURCE, out_root=out)
    assert set(totals) < set(both.collect())
    hours = read_current(spark, os.path.join(out, "telemetry_hourly"), "date").drop("date")
    _same(hours, views.hourly_rollup(spark, SOURCE).filter("hour < '2025-03-30'"))
    raised = spark.read.parquet(os.path.join(out, "device_alerts")).drop("run_at")
    _same(raised, views.battery_alerts(spark, SOURCE).filter("detected_at < '2025-03-30'"))
    taken = spark.read.parquet(os.path.join(SOURCE, "telemetry.parquet")).filter("ts < '2025-03-30'")
    sums = both.filter("run_at = '2025-03-30'").agg(F.sum("live_readings"), F.sum("archived_readings"), F.sum("stored_hours"),
                                                    F.sum("stored_alerts")).first()
    assert tuple(sums) == (taken.filter("ts >= '2025-03-16'").count(), taken.filter("ts < '2025-03-16'").count(),
                           hours.count(), raised.count())


def test_a_write_that_stopped_changes_nothing(spark, monkeypatch):
    path = os.path.join(_run_dir(), "table")
    table = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "n int, part string")
    replace_partitions(table, path, "part")
    monkeypatch.setattr(versions.store, "try_read", lambda *_: 1 / 0)  # stops before the new version is listed
    try:
        replace_partitions(table.filter("n = 1").withColumn("n", F.lit(9)), path, "part")
    except ZeroDivisionError:
        monkeypatch.undo()
    _same(read_current(spark, path, "part"), table)
    replace_partitions(table.filter("n = 3").withColumn("n", F.lit(7)), path, "part", emptied=table.filter("n = 2"))
    assert {tuple(r) for r in read_current(spark, path, "part").select("n", "part").collect()} == {(1, "a"), (7, None)}
