"""The message decoder against a plain-Python decoder of the same rules, on random
made-up payloads (odd numbers, wrong types, nesting, nulls, non-objects)."""

from __future__ import annotations

import datetime as dt
import json
import random
import re

import pytest

from solarfleet.sources.messages import MEASURES, decode_messages
from tests.rows import UTC

DECIMAL = re.compile(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")
NUMBER_TEXTS = ["24.5", " 2.5 ", "+3", "-0", ".5", "5.", "1e3", "1E-2", "n/a", "", "x1", "1,5", "0x10", "NaN"]
VALUES = [None, 0, 7, -3, 2.25, 19.0, 1e21, True, False, "", "abc", {"a": 1}, [1, 2], "12", "0"]


def _random_payload(rnd: random.Random, kind: str) -> str:
    # Made-up payloads for the test, some deliberately corrupted.
    if rnd.random() < 0.08:
        return rnd.choice(["{bad", "null", "[1]", "", "5", '"s"', "{'a': 1}"])
    obj: dict = {}
    for field in ("device_id", "site_id", "site_name", "oem", "status", "command_id", *MEASURES):
        roll = rnd.random()
        if roll < 0.3:
            continue
        if field in MEASURES and roll < 0.7:
            obj[field] = rnd.choice([rnd.choice(NUMBER_TEXTS), round(rnd.uniform(-5, 60), 3)])
        elif field == "device_id" and roll < 0.8:
            obj[field] = rnd.choice(["D1", "d1 ", "INV-ÄÖ"])
        else:
            obj[field] = rnd.choice(VALUES)
    return json.dumps(obj, ensure_ascii=rnd.random() < 0.5)


def _python_decode(seq, device, kind, payload, at):
    try:
        obj = json.loads(payload, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        obj = None

    def text(f):
        v = obj.get(f) if obj is not None else None
        return v if isinstance(v, str) else None

    def number(f):
        if obj is None or f not in obj or obj[f] is None:
            return None, False
        v = obj[f]
        if isinstance(v, bool):
            return None, True
        if isinstance(v, (int, float)):
            return float(v), False
        if isinstance(v, str) and DECIMAL.match(v):
            return float(v.strip()), False
        return None, True

    measures = {m: number(m) for m in MEASURES}
    telemetry = kind == "telemetry"
    pdev = text("device_id")
    if obj is None:
        error = "invalid_json"
    elif telemetry and not pdev:
        error = "missing_device_id"
    elif telemetry and any(bad for _, bad in measures.values()):
        error = "invalid_number"
    else:
        error = None
    cid = None
    if kind == "response" and obj is not None:
        v = obj.get("command_id")
        if isinstance(v, bool):
            cid = None
        elif isinstance(v, int):
            cid = v
        elif isinstance(v, float) and v.is_integer():
            cid = int(v)
        elif isinstance(v, str) and re.fullmatch(r"[0-9]+", v):
            cid = int(v)
        if cid is not None and not -(2 ** 63) <= cid < 2 ** 63:
            cid = None  # no stored command id can be that large

    oem = text("oem")
    status = text("status")
    return {
        "seq": seq, "device_id": device, "kind": kind, "payload_device_id": pdev,
        "site_id": text("site_id") if telemetry else None,
        "site_name": text("site_name") if telemetry else None,
        "oem": oem if telemetry else ((oem or "unknown") if kind == "status" and obj is not None else None),
        **{m: (measures[m][0] if telemetry else None) for m in MEASURES},
        "status": ((status or "online") if kind == "status" else (status or "completed")) if obj is not None and kind != "telemetry" else None,
        "command_id": cid, "error_code": error, "received_at": at,
    }


@pytest.mark.parametrize("seed", [2025, 7, 99])
def test_decoder_matches_the_rules_on_random_payloads(spark, seed):
    rnd = random.Random(seed)
    base = dt.datetime(2025, 3, 2, tzinfo=UTC)
    rows = []
    for seq in range(1, 401):
        kind = rnd.choice(["telemetry", "telemetry", "status", "response"])
        rows.append((seq, f"solar/D{seq % 5}/{kind}", _random_payload(rnd, kind), base + dt.timedelta(seconds=seq)))
    df = spark.createDataFrame(rows, "seq long, topic string, payload string, received_at timestamp")
    got = {r["seq"]: r.asDict() for r in decode_messages(df).collect()}
    for seq, topic, payload, at in rows:
        want = _python_decode(seq, topic.split("/")[1], topic.split("/")[2], payload, at.replace(tzinfo=None))
        have = got[seq]
        have["received_at"] = have["received_at"].replace(tzinfo=None)
        assert have == want, (payload, {k: (have[k], want[k]) for k in want if have[k] != want[k]})
