"""Set-based merges equal applying the changes one at a time, on random small inputs."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest

from solarfleet.operators import registry
from solarfleet.sources.messages import decode_messages
from tests.rows import UTC, table, ts

BASE = ts("2025-03-02 00:00")


def _random_messages(rnd: random.Random, n: int):
    # Made-up device messages for the test, some deliberately corrupted.
    devices = ["D1", "D2", "D3", "N1"]
    rows = []
    for seq in range(1, n + 1):
        device = rnd.choice(devices)
        kind = rnd.choice(["telemetry", "telemetry", "status", "response"])
        payload: dict = {"device_id": device}
        if kind == "telemetry" and rnd.random() < 0.6:
            payload.update(site_id=rnd.choice(["S1", "S2", ""]), site_name=rnd.choice(["A", "B", ""]),
                           oem=rnd.choice(["acme", "Acme", "", None]))
        if kind == "status":
            payload.update(status=rnd.choice(["online", "offline", "maintenance", ""]), oem=rnd.choice(["x", "", None]))
        text = json.dumps(payload) if rnd.random() > 0.1 else "{bad"
        # Equal arrival times and out-of-order seqs on purpose.
        at = BASE + dt.timedelta(seconds=rnd.randint(0, n // 2))
        rows.append((seq, f"solar/{device}/{kind}", text, at))
    return rows


def _replay_devices(stored: dict, decoded: list[dict]) -> dict:
    state = {k: dict(v) for k, v in stored.items()}
    for m in sorted(decoded, key=lambda r: (r["received_at"], r["seq"])):
        if m["error_code"] is not None or m["kind"] not in ("telemetry", "status"):
            continue
        d = m["device_id"]
        full = m["kind"] == "telemetry" and all(m[c] not in (None, "") for c in ("site_id", "site_name", "oem"))
        if d not in state:
            oem = m["oem"] if m["oem"] not in (None, "") else "unknown"
            state[d] = {"site_id": None, "device_type": "inverter", "oem": oem, "model": None,
                        "created_at": m["received_at"]}
        state[d]["status"] = "online" if m["kind"] == "telemetry" else m["status"]
        state[d]["last_seen"] = m["received_at"]
        if full:
            state[d]["site_id"], state[d]["oem"] = m["site_id"], m["oem"]
    return state


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_merge_devices_equals_one_at_a_time_replay(spark, seed):
    rnd = random.Random(seed)
    msgs = spark.createDataFrame(_random_messages(rnd, 60), "seq long, topic string, payload string, received_at timestamp")
    stored_rows = [{"device_id": "D1", "site_id": "S0", "device_type": "meter", "oem": "old", "model": "m1",
                    "status": "offline", "last_seen": BASE - dt.timedelta(days=1), "created_at": BASE - dt.timedelta(days=9)},
                   {"device_id": "Z9", "site_id": None, "device_type": "battery", "oem": "z", "model": None,
                    "status": "maintenance", "last_seen": None, "created_at": BASE}]
    devices = table(spark, "devices", stored_rows)
    decoded = decode_messages(msgs)
    merged = {r["device_id"]: r.asDict() for r in registry.merge_devices(devices, decoded).collect()}
    expected = _replay_devices({r["device_id"]: {k: v for k, v in r.items() if k != "device_id"} for r in stored_rows},
                               [r.asDict() for r in decoded.collect()])
    assert set(merged) == set(expected)
    for d, want in expected.items():
        got = merged[d]
        for col, value in want.items():
            if isinstance(value, dt.datetime):
                value = value.replace(tzinfo=None) if value.tzinfo is None else value.astimezone(UTC).replace(tzinfo=None)
            assert got[col] == value, (d, col, got[col], value)


def _replay_subscribers(stored: list[tuple], changes: list[tuple]) -> dict:
    state: dict = {}
    for t, e, active in stored:
        state[(t, e)] = state.get((t, e), False) or bool(active)
    for _, _, method, t, e in sorted(changes):
        if not t or not e:
            continue
        if method == "POST":
            state[(t, e)] = True
        elif (t, e) in state:
            state[(t, e)] = False
    return state


@pytest.mark.parametrize("seed", [4, 5])
def test_merge_subscribers_equals_one_at_a_time_replay(spark, seed):
    rnd = random.Random(seed)
    # Made-up subscriptions and requests for the test.
    types, emails = ["all", "site_offline", "Site_Offline"], ["a@x", " a@x", "b@x", ""]
    stored = [(rnd.choice(types), rnd.choice(emails[:3]), rnd.choice([True, False, None])) for _ in range(5)]
    changes = [(BASE + dt.timedelta(minutes=rnd.randint(0, 5)), i, rnd.choice(["POST", "DELETE"]),
                rnd.choice(types), rnd.choice(emails)) for i in range(1, 25)]
    subs = table(spark, "alert_subscribers", [{"id": i, "alert_type": t, "email": e, "is_active": a}
                                              for i, (t, e, a) in enumerate(stored)])
    reqs = table(spark, "api_requests", [{"request_id": i, "ts": at, "method": m, "path": "/api/alerts/subscribers",
                                          "status_code": 200, "body": json.dumps({"alert_type": t, "email": e})}
                                         for at, i, m, t, e in changes])
    out = registry.merge_subscribers(subs, registry.subscriber_changes(reqs))
    got = {(r["alert_type"], r["email"]): r["is_active"] for r in out.collect()}
    assert got == _replay_subscribers(stored, changes)
