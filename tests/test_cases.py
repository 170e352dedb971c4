"""Hand-worked cases of the operators, on small rows built here (odd rows included)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from solarfleet.functions.ordering import number_rows
from solarfleet.operators import access, alerts, battery, liveness, metrics, registry, reports, telemetry
from solarfleet.sources.messages import decode_messages
from tests.rows import UTC, reading, table, ts


def _collect(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


# ---------------------------------------------------------------- battery

def test_battery_percentage_and_status_with_defaults(spark):
    volts = [17.0, 18.0, 20.16, 22.32, 25.4, 30.0, 0.0, None]
    tel = table(spark, "telemetry", [reading(i, "D1", "2025-03-02 00:00", v) for i, v in enumerate(volts)])
    out = {r["id"]: r for r in battery.battery_status(tel, table(spark, "device_battery_config", [])).collect()}
    pct = [out[i]["battery_percentage"] for i in range(len(volts))]
    assert pct[:4] == [0.0, 0.0, 20.0, 40.0]
    assert pct[4] == pytest.approx(68.518518, abs=1e-5)
    assert pct[5:] == [100.0, None, None]
    assert [out[i]["battery_status"] for i in range(len(volts))] == [
        "critical", "critical", "critical", "warning", "ok", "ok", "ok", "ok"]


def test_battery_settings_of_zero_or_null_take_defaults_and_equal_limits(spark):
    configs = table(spark, "device_battery_config", [
        {"device_id": "Z", "min_voltage": 0.0, "max_voltage": None, "critical_percentage": 0.0},
        {"device_id": "E", "min_voltage": 20.0, "max_voltage": 20.0}])
    tel = table(spark, "telemetry", [reading(1, "Z", "2025-03-02 00:00", 20.16),
                                     reading(2, "E", "2025-03-02 00:00", 21.0),
                                     reading(3, "E", "2025-03-02 00:00", 19.0),
                                     reading(4, "E", "2025-03-02 00:00", 20.0)])
    out = dict(_collect(battery.battery_percentage(tel, configs), "id", "battery_percentage"))
    assert out == {1: 20.0, 2: 100.0, 3: 0.0, 4: None}


# ---------------------------------------------------------------- alerts

def _fleet(spark):
    sites = table(spark, "sites", [{"id": 1, "site_id": "S1", "site_name": "North", "oem": "acme"},
                                   {"id": 2, "site_id": "S2", "site_name": "Empty", "oem": "acme"}])
    devices = table(spark, "devices", [{"device_id": "D1", "site_id": "S1", "oem": "acme", "status": "online"},
                                       {"device_id": "D2", "site_id": None, "oem": "acme", "status": "online"}])
    return sites, devices


def test_battery_alert_text(spark):
    sites, devices = _fleet(spark)
    tel = table(spark, "telemetry", [reading(1, "D1", "2025-03-02 00:00", 19.0),
                                     reading(2, "D1", "2025-03-02 00:01", 17.0),
                                     reading(3, "D2", "2025-03-02 00:02", 17.0),
                                     reading(4, "D1", "2025-03-02 00:03", 19.65),
                                     reading(5, "d1 ", "2025-03-02 00:04", 17.0)])
    cands = alerts.battery_alert_candidates(tel, devices, sites, table(spark, "device_battery_config", []))
    assert _collect(cands, "reading_id", "message", "site_name") == [
        (1, "Battery critical: 9% (19V)", "North"), (2, "Battery critical: -9% (17V)", "North"),
        (4, "Battery critical: 15% (19.65V)", "North")]


def _candidates(spark, minutes, device="D1"):
    base = ts("2025-03-02 00:00")
    rows = [(i + 1, device, "S1", "battery_critical", "critical", "m", base + dt.timedelta(minutes=m))
            for i, m in enumerate(minutes)]
    return spark.createDataFrame(rows, "reading_id long, device_id string, site_id string, alert_type string, "
                                       "severity string, message string, detected_at timestamp")


def _minutes(df):
    base = ts("2025-03-02 00:00")
    return sorted(int((r["detected_at"].replace(tzinfo=UTC) - base).total_seconds() // 60) for r in df.collect())


def test_cooldown_runs_from_the_last_fired_alert(spark):
    fired = alerts.battery_alerts(_candidates(spark, [0, 20, 30, 50, 61]), "30 minutes")
    assert _minutes(fired) == [0, 30, 61]


def test_cooldown_with_equal_times_and_several_devices(spark):
    c = _candidates(spark, [0, 0, 45]).unionByName(_candidates(spark, [5], "D2").withColumn("reading_id", F.lit(9)))
    fired = alerts.battery_alerts(c, "30 minutes")
    assert _collect(fired, "reading_id") == [(1,), (3,), (9,)]


def test_cooldown_resolution_frees_the_next_candidate(spark):
    res = spark.createDataFrame([(1, ts("2025-03-02 00:10"))], "alert_reading_id long, resolved_at timestamp")
    fired = alerts.battery_alerts(_candidates(spark, [0, 20, 30, 50, 61]), "30 minutes", resolutions=res)
    assert _minutes(fired) == [0, 20, 50]


def test_cooldown_continues_after_an_earlier_alert(spark):
    last = spark.createDataFrame([("D1", ts("2025-03-01 23:50"))], "device_id string, detected_at timestamp")
    fired = alerts.battery_alerts(_candidates(spark, [0, 20, 30, 50, 61]), "30 minutes", last_fired=last)
    assert _minutes(fired) == [20, 50]


def test_offline_sweep_after_one_sighting_and_for_a_silent_site(spark):
    sites, _ = _fleet(spark)
    sightings = spark.createDataFrame([("S1", ts("2025-03-02 00:00"))], "site_id string, ts timestamp")
    fired = alerts.site_offline_alerts(sites, sightings, "2025-03-02 00:00", "2025-03-02 03:30")
    got = sorted((r["site_id"], r["fired_at"].strftime("%H:%M")) for r in fired.collect())
    assert got == [("S1", "01:01"), ("S1", "02:01"), ("S1", "03:01"),
                   ("S2", "00:00"), ("S2", "01:00"), ("S2", "02:00"), ("S2", "03:00")]


def test_offline_sweep_cooldown_longer_than_threshold_spans_outages(spark):
    sites, _ = _fleet(spark)
    sightings = spark.createDataFrame([("S1", ts("2025-03-02 00:00")), ("S1", ts("2025-03-02 00:40"))],
                                      "site_id string, ts timestamp")
    fired = alerts.site_offline_alerts(sites.filter("site_id = 'S1'"), sightings, "2025-03-02 00:00",
                                       "2025-03-02 01:30", minutes=10, cooldown="1 hour")
    assert sorted(r["fired_at"].strftime("%H:%M") for r in fired.collect()) == ["00:11", "01:11"]


def test_recipients_of_type_or_all_active_and_trimmed(spark):
    subs = table(spark, "alert_subscribers", [
        {"id": 1, "alert_type": "battery_critical", "email": "x@example.com", "is_active": True},
        {"id": 2, "alert_type": "all", "email": " x@example.com ", "is_active": True},
        {"id": 3, "alert_type": "site_offline", "email": "y@example.com", "is_active": True},
        {"id": 4, "alert_type": "all", "email": "z@example.com", "is_active": False},
        {"id": 5, "alert_type": "all", "email": "w@example.com", "is_active": None},
        {"id": 6, "alert_type": "Battery_Critical", "email": "v@example.com", "is_active": True},
        {"id": 7, "alert_type": "all", "email": "   ", "is_active": True}])
    al = table(spark, "device_alerts", [{"id": 10, "alert_type": "battery_critical", "site_id": "S1"}])
    assert _collect(alerts.alert_recipients(al, subs), "alert_id", "email") == [(10, "x@example.com")]


def test_resolve_requests_take_the_latest_time(spark):
    al = table(spark, "device_alerts", [{"id": 1, "alert_type": "site_offline", "is_resolved": False},
                                        {"id": 2, "alert_type": "site_offline", "is_resolved": None}])
    reqs = table(spark, "api_requests", [
        {"request_id": 1, "ts": ts("2025-03-02 01:00"), "method": "POST", "path": "/api/alerts/1/resolve", "status_code": 200},
        {"request_id": 2, "ts": ts("2025-03-02 02:00"), "method": "POST", "path": "/api/alerts/1/resolve", "status_code": 200},
        {"request_id": 3, "ts": ts("2025-03-02 03:00"), "method": "POST", "path": "/api/alerts/2/resolve", "status_code": 401},
        {"request_id": 4, "ts": ts("2025-03-02 03:00"), "method": "POST", "path": "/api/alerts/99/resolve", "status_code": 200}])
    out = alerts.resolve_alerts(al, alerts.resolve_requests(reqs))
    got = {r["id"]: (r["is_resolved"], r["resolved_at"]) for r in out.collect()}
    assert got[1][0] is True and got[1][1].replace(tzinfo=UTC) == ts("2025-03-02 02:00")
    assert got[2] == (None, None) and len(got) == 2


# ---------------------------------------------------------------- metric rules

def _samples(spark, metric, values, series="s1", labels=None):
    base = ts("2025-03-02 00:00")
    rows = [(metric, series, labels or {}, base + dt.timedelta(minutes=i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "metric string, series string, labels map<string,string>, ts timestamp, value double")


def test_sustained_threshold_fires_after_hold(spark):
    rules = metrics.gauge_rules_frame(spark)
    fired = metrics.sustained_threshold(_samples(spark, "device_temperature", [51.0] * 6), rules).collect()
    assert len(fired) == 1 and fired[0]["fired_at"].minute == 5 and fired[0]["severity"] == "warning"
    broken = _samples(spark, "device_temperature", [51.0, 51.0, 51.0, 50.0, 51.0, 51.0])
    assert metrics.sustained_threshold(broken, rules).count() == 0
    with_null = _samples(spark, "device_temperature", [51.0, 51.0, None, 51.0, 51.0, 51.0])
    assert metrics.sustained_threshold(with_null, rules).count() == 0


def test_counter_rate_allows_for_resets(spark):
    out = metrics.counter_rate(_samples(spark, "http_requests_total", [10.0, 16.0, 4.0, 10.0]), "5 minutes")
    last = max(out.collect(), key=lambda r: r["ts"])
    assert last["increase"] == 16.0 and last["rate"] == pytest.approx(16 / 300)
    first = min(out.collect(), key=lambda r: r["ts"])
    assert first["increase"] == 0.0


# ---------------------------------------------------------------- telemetry

def test_anomaly_thresholds_are_strict_and_lookback_exclusive(spark):
    tel = table(spark, "telemetry", [
        reading(1, "A", "2025-03-02 09:30", v=18.0, temperature=50.0),
        reading(2, "B", "2025-03-02 09:00", v=25.0, temperature=51.0),
        reading(3, "C", "2025-03-02 09:59", v=0.0, temperature=None)])
    got = _collect(telemetry.device_anomalies(tel, "2025-03-02 10:00", "1 hour"), "device_id", "anomaly_type")
    assert got == [("C", "voltage_low")]


def test_refresh_uses_whole_closed_hours_and_is_idempotent(spark):
    tel = table(spark, "telemetry", [reading(1, "A", "2025-03-02 09:10"), reading(2, "A", "2025-03-02 09:40"),
                                     reading(3, "A", "2025-03-02 10:05")])
    stored = telemetry.hourly_rollup(table(spark, "telemetry", [reading(9, "A", "2025-03-02 05:00")]))
    fresh, table1 = telemetry.refresh_hourly(stored, tel, "2025-03-02 10:20", "1 hour")
    assert _collect(fresh, "hour", "record_count") == [(dt.datetime(2025, 3, 2, 9, 0), 2)]
    _, table2 = telemetry.refresh_hourly(table1, tel, "2025-03-02 10:20", "1 hour")
    assert _collect(table1, "hour", "record_count") == _collect(table2, "hour", "record_count")
    assert len(table2.collect()) == 2


def test_range_keeps_newest_n_oldest_first(spark):
    tel = table(spark, "telemetry", [reading(m, "A", f"2025-03-02 00:0{m}") for m in range(1, 6)])
    out = telemetry.telemetry_range(tel, "2025-03-02 00:01", "2025-03-02 00:04", n=2)
    assert _collect(out, "position", "id") == [(1, 3), (2, 4)]


def test_latest_reading_keeps_nulls_and_breaks_ties_by_id(spark):
    tel = table(spark, "telemetry", [reading(1, "A", "2025-03-02 00:00", v=20.0),
                                     reading(2, "A", "2025-03-02 00:05", v=None),
                                     reading(3, "A", "2025-03-02 00:05", v=None, current=1.0),
                                     reading(4, "A", "2025-03-31 00:00", v=1.0)])
    row = telemetry.latest_reading(tel, "2025-03-30 00:00").collect()[0]
    assert row["id"] == 3 and row["battery_voltage"] is None


# ---------------------------------------------------------------- liveness

def test_device_seen_exactly_at_the_timeout_stays_online(spark):
    sites, _ = _fleet(spark)
    devices = table(spark, "devices", [{"device_id": "D1", "site_id": "S1", "oem": "a", "status": "online",
                                        "last_seen": ts("2025-03-02 09:58")}])
    assert liveness.expire_devices(devices, "2025-03-02 10:00").collect()[0]["status"] == "online"
    status = {r["site_id"]: r["status"] for r in liveness.site_status(sites, devices, "2025-03-02 10:00").collect()}
    assert status["S1"] == "warning"


def test_status_changes_with_silence(spark):
    events = spark.createDataFrame([
        ("D", ts("2025-03-02 00:00"), 1, "online"), ("D", ts("2025-03-02 00:01"), 2, "online"),
        ("D", ts("2025-03-02 00:10"), 3, "maintenance"), ("D", ts("2025-03-02 00:11"), 4, "online")],
        "device_id string, at timestamp, seq long, status string")
    out = liveness.device_status_changes(events, "2 minutes", "2025-03-02 00:12")
    got = [(r["status"], r["at"].strftime("%H:%M")) for r in out.orderBy("at").collect()]
    assert got == [("online", "00:00"), ("offline", "00:03"), ("maintenance", "00:10"), ("online", "00:11")]


# ---------------------------------------------------------------- messages and merges

def _messages(spark, rows):
    base = ts("2025-03-02 00:00")
    return spark.createDataFrame(
        [(i + 1, topic, payload, base + dt.timedelta(seconds=i)) for i, (topic, payload) in enumerate(rows)],
        "seq long, topic string, payload string, received_at timestamp")


def test_decode_errors_and_numbers(spark):
    # Made-up messages for the test, several deliberately corrupted.
    t = "solar/D1/telemetry"
    rows = [(t, "{bad"), (t, "null"), (t, "[1]"), (t, ""), (t, "{'device_id': 'D1'}"), (t, "{}"),
            (t, '{"device_id": "D1", "current": "x"}'), (t, '{"device_id": "D1", "current": " 2.5 "}'),
            (t, '{"device_id": "D1", "current": true}'), (t, '{"device_id": "", "current": 1}'),
            ("solar/D1/status", '{"status": ""}'), ("solar/D1/response", '{"command_id": "42"}'),
            ("solar/D1/response", '{"command_id": 4.0, "status": "failed"}')]
    out = {r["seq"]: r for r in decode_messages(_messages(spark, rows)).collect()}
    assert [out[i]["error_code"] for i in range(1, 7)] == ["invalid_json"] * 5 + ["missing_device_id"]
    assert out[7]["error_code"] == "invalid_number"
    assert out[8]["error_code"] is None and out[8]["current"] == 2.5
    assert out[9]["error_code"] == "invalid_number"
    assert out[10]["error_code"] == "missing_device_id"
    assert (out[11]["status"], out[11]["oem"]) == ("online", "unknown")
    assert (out[12]["command_id"], out[12]["status"]) == (42, "completed")
    assert (out[13]["command_id"], out[13]["status"]) == (4, "failed")


def test_vendor_is_kept_until_full_identity_telemetry(spark):
    # Made-up messages for the test.
    devices = table(spark, "devices", [])
    msgs = _messages(spark, [("solar/N/status", '{"status": "online", "oem": "A"}'),
                             ("solar/N/status", '{"status": "maintenance", "oem": "B"}')])
    first = registry.merge_devices(devices, decode_messages(msgs)).collect()[0]
    assert (first["oem"], first["status"], first["device_type"]) == ("A", "maintenance", "inverter")
    msgs = _messages(spark, [("solar/N/status", '{"oem": "A"}'), ("solar/N/status", '{"oem": "B"}'),
                             ("solar/N/telemetry", '{"device_id": "N", "site_id": "S9", "site_name": "X", "oem": "C"}')])
    last = registry.merge_devices(devices, decode_messages(msgs)).collect()[0]
    assert (last["oem"], last["site_id"], last["status"]) == ("C", "S9", "online")


def test_subscriber_changes_are_keyed_by_type_and_address(spark):
    # Made-up addresses and requests for the test.
    stored = table(spark, "alert_subscribers", [{"id": 1, "alert_type": "all", "email": "a@x", "is_active": False}])
    def req(i, method, body):
        return {"request_id": i, "ts": ts(f"2025-03-02 00:0{i}"), "method": method,
                "path": "/api/alerts/subscribers", "status_code": 200, "body": body}
    reqs = table(spark, "api_requests", [
        req(1, "POST", '{"alert_type": "all", "email": "a@x"}'),
        req(2, "DELETE", '{"alert_type": "site_offline", "email": "b@x"}'),
        req(3, "POST", '{"alert_type": "site_offline", "email": "c@x"}'),
        req(4, "DELETE", '{"alert_type": "site_offline", "email": "c@x"}'),
        req(5, "POST", '{"alert_type": "", "email": "d@x"}')])
    out = registry.merge_subscribers(stored, registry.subscriber_changes(reqs))
    assert _collect(out, "alert_type", "email", "is_active") == [("all", "a@x", True), ("site_offline", "c@x", False)]


# ---------------------------------------------------------------- access

def test_no_credential_is_active_at_or_past_expiry(spark):
    creds = table(spark, "credentials", [
        # Made-up tokens for the test.
        {"id": 1, "kind": "api_key", "token": "k1", "is_active": True, "expires_at": None},
        {"id": 2, "kind": "access", "token": "a1", "revoked": False, "expires_at": ts("2025-03-30 00:00")},
        {"id": 3, "kind": "refresh", "token": "r1", "revoked": True, "expires_at": ts("2025-04-30 00:00")},
        {"id": 4, "kind": "device", "token": "d1", "expires_at": ts("2025-04-30 00:00")}])
    assert _collect(access.active_credentials(creds, "2025-03-30 00:00"), "id") == [(4,)]


def test_header_beats_cookie_and_expiry_is_checked_at_request_time(spark):
    creds = table(spark, "credentials", [
        # Made-up tokens for the test.
        {"id": 1, "kind": "api_key", "user_id": 7, "token": "key", "is_active": True, "expires_at": ts("2025-03-10 00:00")},
        {"id": 2, "kind": "access", "user_id": 8, "token": "acc", "revoked": False, "expires_at": ts("2025-03-10 00:00")}])
    def req(i, at, header=None, cookie=None):
        return {"request_id": i, "ts": ts(at), "method": "GET", "path": "/api/devices", "status_code": 200,
                "header_token": header, "cookie_token": cookie}
    reqs = table(spark, "api_requests", [req(1, "2025-03-05 00:00", "key", "acc"), req(2, "2025-03-05 00:00", "", "acc"),
                                         req(3, "2025-03-11 00:00", "key"), req(4, "2025-03-05 00:00"),
                                         req(5, "2025-03-05 00:00", "nope", "acc")])
    out = access.attribute_requests(reqs, creds)
    assert _collect(out, "request_id", "auth_status", "user_id", "credential_kind") == [
        (1, 200, 7, "api_key"), (2, 200, 8, "access"), (3, 403, None, None), (4, 401, None, None), (5, 403, None, None)]
    assert "token" not in out.columns and "header_token" not in out.columns


# ---------------------------------------------------------------- weekly reports

def test_weekly_metrics_of_the_worked_week(spark):
    sites = table(spark, "sites", [{"id": 1, "site_id": "S", "site_name": "S", "oem": "o"},
                                   {"id": 2, "site_id": "E", "site_name": "E", "oem": "o"}])
    devices = table(spark, "devices", [{"device_id": d, "site_id": "S", "oem": "o"} for d in ("a", "b", "c")])
    tel = table(spark, "telemetry", [reading(1, "a", "2024-01-07 00:00", current=2.0),
                                     reading(2, "a", "2024-01-13 23:30", current=4.0),
                                     reading(3, "a", "2024-01-14 00:00", current=100.0),
                                     reading(4, "b", "2024-01-10 12:00", current=None)])
    weeks = reports.Weeks(["2024-01-07"])

    def value(df, col):
        return {r["site_id"]: r[col] for r in df.collect()}

    assert value(reports.weekly_uptime(sites, devices, tel, weeks), "uptime_percentage")["S"] == pytest.approx(200 / 3)
    assert value(reports.weekly_energy(sites, devices, tel, weeks), "energy_produced_kwh")["S"] == pytest.approx(0.00004)
    assert value(reports.weekly_offline_hours(sites, devices, tel, weeks), "device_offline_hours")["S"] == 336.5
    assert value(reports.weekly_coverage(sites, devices, tel, weeks), "coverage_percentage")["S"] == pytest.approx(0.5952381)
    assert value(reports.weekly_energy_integrated(sites, devices, tel, weeks), "energy_kwh")["S"] == pytest.approx(0.0048)
    assert value(reports.weekly_gap_hours(sites, devices, tel, weeks), "gap_hours")["S"] == 503.5
    empty = value(reports.weekly_report(sites, devices, tel, table(spark, "device_alerts", []), weeks),
                  "device_offline_hours")
    assert empty["E"] == 0.0


def test_weeks_must_share_a_grid():
    with pytest.raises(ValueError):
        reports.Weeks(["2024-01-07", "2024-01-10"])


# ---------------------------------------------------------------- ordering

def test_number_rows_with_null_keys_and_a_hot_key(spark):
    rows = [("hot" if i % 3 else None, i % 7, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, v long, id long")
    out = number_rows(df, [F.col("v").desc(), F.col("id")], ["k"])
    from pyspark.sql import Window
    ref = df.withColumn("p", F.row_number().over(Window.partitionBy("k").orderBy(F.col("v").desc(), "id")))
    assert out.join(ref, "id").filter(F.col("position") != F.col("p")).count() == 0
    assert out.count() == 3000


def _sequential_replay(times: dict[str, list[int]], cooldown: int) -> set[tuple[str, int]]:
    fired = set()
    for device, ts_list in times.items():
        last = None
        for t in sorted(ts_list):
            if last is None or t - last >= cooldown:
                fired.add((device, t))
                last = t
    return fired


@pytest.mark.parametrize("max_fold", [1, 3, 4096])
def test_cooldown_replay_equals_sequential_replay(spark, max_fold):
    import random
    rnd = random.Random(7)
    base = ts("2025-03-02 00:00")
    times = {d: sorted(rnd.sample(range(0, 600), 80)) for d in ("A", "B", "C")}
    times["D"] = [0, 1, 2, 3, 200]
    rows = [(i, d, "S", "battery_critical", "critical", "m", base + dt.timedelta(minutes=m))
            for i, (d, m) in enumerate((d, m) for d, ms in times.items() for m in ms)]
    cands = spark.createDataFrame(rows, "reading_id long, device_id string, site_id string, alert_type string, "
                                        "severity string, message string, detected_at timestamp")
    fired = alerts.battery_alerts(cands, "30 minutes", max_fold=max_fold)
    got = {(r["device_id"], int((r["detected_at"].replace(tzinfo=UTC) - base).total_seconds() // 60))
           for r in fired.collect()}
    assert got == _sequential_replay(times, 30)


def test_cooldown_worked_case_by_pointer_doubling(spark):
    fired = alerts.battery_alerts(_candidates(spark, [0, 20, 30, 50, 61]), "30 minutes", max_fold=1)
    assert _minutes(fired) == [0, 30, 61]
    last = spark.createDataFrame([("D1", ts("2025-03-01 23:50"))], "device_id string, detected_at timestamp")
    fired = alerts.battery_alerts(_candidates(spark, [0, 20, 30, 50, 61]), "30 minutes", last_fired=last, max_fold=1)
    assert _minutes(fired) == [20, 50]


@pytest.mark.parametrize("max_fold", [1, 4096])
def test_cooldown_with_resolutions_equals_sequential_replay(spark, max_fold):
    import random
    rnd = random.Random(11)
    base = ts("2025-03-02 00:00")
    minutes = sorted(rnd.sample(range(0, 400), 60))
    # Every third candidate, if it fires, is resolved a few minutes after it.
    resolved_after = {i: rnd.randint(1, 40) for i in range(0, len(minutes), 3)}
    free, fired = None, set()
    for i, m in enumerate(minutes):
        if free is None or m >= free:
            fired.add(m)
            free = min(m + 30, m + resolved_after[i]) if i in resolved_after else m + 30
    rows = [(i, "D", "S", "battery_critical", "critical", "m", base + dt.timedelta(minutes=m))
            for i, m in enumerate(minutes)]
    cands = spark.createDataFrame(rows, "reading_id long, device_id string, site_id string, alert_type string, "
                                        "severity string, message string, detected_at timestamp")
    res = spark.createDataFrame([(i, base + dt.timedelta(minutes=minutes[i] + d)) for i, d in resolved_after.items()],
                                "alert_reading_id long, resolved_at timestamp")
    out = alerts.battery_alerts(cands, "30 minutes", resolutions=res, max_fold=max_fold)
    assert {int((r["detected_at"].replace(tzinfo=UTC) - base).total_seconds() // 60) for r in out.collect()} == fired
