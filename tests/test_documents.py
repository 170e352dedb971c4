"""Queries without a fixed row set, checked against independent computations."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from solarfleet.plans import jobs, views
from tests.conftest import data_dir

SOURCE = data_dir("sf0.01")


def test_site_health_documents(spark):
    docs = {r["site_id"]: r for r in views.site_health(spark, SOURCE).collect()}
    sites = spark.read.parquet(f"{SOURCE}/sites.parquet")
    devices = spark.read.parquet(f"{SOURCE}/devices.parquet")
    alerts = spark.read.parquet(f"{SOURCE}/device_alerts.parquet")
    assert set(docs) == {r["site_id"] for r in sites.collect()}
    members: dict = {}
    for d in devices.filter(F.col("site_id").isNotNull()).collect():
        members.setdefault(d["site_id"], []).append(d)
    open_alerts: dict = {}
    for a in alerts.filter(F.col("is_resolved") == F.lit(False)).collect():
        open_alerts.setdefault(a["site_id"], []).append(a)
    latest = {r["device_id"]: r for r in views.latest_reading(spark, SOURCE).collect()}
    newest_report = {}
    for r in views.weekly_report_rows(spark, SOURCE).collect():
        if r["site_id"] not in newest_report or r["report_week"] > newest_report[r["site_id"]]["report_week"]:
            newest_report[r["site_id"]] = r
    for site_id, doc in docs.items():
        mine = members.get(site_id, [])
        assert doc["devices"]["total"] == len(mine)
        assert doc["devices"]["online"] == sum(d["status"] == "online" for d in mine)
        details = doc["devices"]["details"]
        assert [d["device_id"] for d in details] == sorted(d["device_id"] for d in mine)
        for d in details:
            reading = latest.get(d["device_id"])
            if reading is None:
                assert d["latest"] is None
            else:
                assert d["latest"]["ts"] == reading["ts"] and d["latest"]["current"] == reading["current"]
                assert d["latest"]["battery_status"] in ("ok", "warning", "critical")
        assert doc["alerts"]["active_count"] == len(open_alerts.get(site_id, []))
        shown = [a["id"] for a in doc["alerts"]["details"]]
        expected = sorted(open_alerts.get(site_id, []), key=lambda a: (a["detected_at"] is not None, a["detected_at"], a["id"]),
                          reverse=True)[:10]
        assert shown == [a["id"] for a in expected]
        assert doc["latest_report"]["report_week"] == newest_report[site_id]["report_week"]


def test_notification_outbox_rows(spark):
    outbox = views.notification_outbox(spark, SOURCE)
    alerts = spark.read.parquet(f"{SOURCE}/device_alerts.parquet")
    recipients = views.alert_recipients(spark, SOURCE)
    counts = {r["channel"]: r["count"] for r in outbox.groupBy("channel").count().collect()}
    assert counts == {"log": alerts.count(), "email": recipients.count(), "webhook": recipients.count()}
    one = alerts.filter(F.col("severity").isNotNull() & F.col("message").isNotNull()).orderBy("id").first()
    log = outbox.filter((F.col("alert_id") == one["id"]) & (F.col("channel") == "log")).first()
    assert log["body"] == f"[{one['alert_type'].upper()}] {one['severity'].upper()}: {one['message']}"
    for hook in outbox.filter("channel = 'webhook'").limit(50).collect():
        payload = json.loads(hook["body"])
        assert {"type", "severity", "timestamp"} <= set(payload) and "<" not in hook["body"][:1]
    for mail in outbox.filter("channel = 'email'").limit(50).collect():
        assert mail["subject"].startswith("[") and mail["body"].startswith("<html>")


def test_audit_trail_rows(spark):
    trail = jobs.audit_trail(spark, SOURCE)
    requests = spark.read.parquet(f"{SOURCE}/api_requests.parquet")
    attributed = views.attribute_requests(spark, SOURCE)
    expected = (requests.filter(F.col("status_code").isin(200, 201) & F.col("method").isin("POST", "PUT", "PATCH", "DELETE"))
                .join(attributed.filter("auth_status = 200"), "request_id"))
    assert trail.count() == expected.count()
    assert trail.filter(F.col("action").isNull() | F.col("details").isNull()).count() == 0
    got = {r["request_id"]: r["user_id"] for r in trail.collect()}
    assert got == {r["request_id"]: r["user_id"] for r in expected.collect()}
    logouts = trail.filter("action = 'LOGOUT'").collect()
    assert all(r["resource_id"] == str(r["user_id"]) for r in logouts)


def test_audit_details_hold_no_token(spark):
    trail = jobs.audit_trail(spark, SOURCE)
    tokens = [r[0] for r in spark.read.parquet(f"{SOURCE}/credentials.parquet").select("token").collect() if r[0]]
    details = "\n".join(r[0] for r in trail.select("details").collect())
    assert not [token for token in tokens if token in details]
