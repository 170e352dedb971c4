"""The late delivery of messages and alerts freed by resolutions, against plain replays."""

import json
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from solarfleet.functions.common import js_number_text
from solarfleet.functions.json import parse_object
from solarfleet.plans import jobs, views
from solarfleet.plans.fleet_tables import FleetTables
from solarfleet.sources.logs import parse_log_lines
from tests.conftest import data_dir

DECIMAL = re.compile(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", re.ASCII)


def _reading_device(payload):
    """The device of a valid telemetry payload, else None."""
    def refuse(name):
        raise ValueError(name)
    try:
        value = json.loads(payload, parse_constant=refuse)
    except ValueError:
        return None
    if not isinstance(value, dict) or not isinstance(value.get("device_id"), str):
        return None
    for name in ("pv_voltage", "battery_voltage", "current", "temperature"):
        m = value.get(name)
        number = isinstance(m, (int, float)) and not isinstance(m, bool)
        if m is not None and not number and not (isinstance(m, str) and DECIMAL.fullmatch(m)):
            return None
    return value["device_id"] or None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_late_delivery(spark, folder, tmp_path):
    t = FleetTables(spark, data_dir(folder))
    first, late = ({r.seq: r for r in d.collect()} for d in (t.messages, t.late_messages))
    gained, total = Counter(), Counter()
    for seq, r in (late | first).items():
        device = _reading_device(r.payload) if re.fullmatch(r"solar/[^/]+/telemetry", r.topic) else None
        if device:
            key = device, r.received_at.replace(minute=0, second=0, microsecond=0)
            total[key] += 1
            gained[key] += seq not in first
    expected = {k: (n, total[k]) for k, n in gained.items() if n}
    for _ in range(2):  # the same deliveries again change nothing
        rows = jobs.late_delivery_job(spark, data_dir(folder), out_root=str(tmp_path / "out")).collect()
        assert {(r.device_id, r.hour): (r.new_readings, r.record_count) for r in rows} == expected
        assert len(rows) == len(expected)
    assert spark.read.parquet(str(tmp_path / "out" / "telemetry")).count() == sum(total.values())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_resolutions_free_devices(spark, folder):
    root = data_dir(folder)
    candidates, resolved = defaultdict(list), defaultdict(list)
    for r in views.battery_alert_candidates(spark, root).filter("detected_at is not null").collect():
        candidates[r.device_id].append((r.detected_at, r.reading_id))
    for r in FleetTables(spark, root).device_alerts.filter("is_resolved and resolved_at is not null").collect():
        if r.alert_type == "battery_critical":
            resolved[r.device_id].append(r.resolved_at)
    fired = []
    for device, rows in candidates.items():
        last = None
        for at, reading in sorted(rows):
            if last is None or (at - last).total_seconds() >= 86400 or any(last < r <= at for r in resolved[device]):
                fired.append(reading)
                last = at
    assert sorted(r.reading_id for r in views.battery_alert_resolutions(spark, root).collect()) == sorted(fired)


def test_only_whole_objects_are_json_objects(spark):
    # Payloads made up for this test, some of them deliberately broken.
    texts = {'{"a":1}': 1, ' \n{"a":1} ': 1, '{"a":1,"a":2}': 2, '{"a":3,"b":[{"c":1}]}': 3, '{"a":1} x': None,
             '{"a":1}{"a":2}': None, '{"a":1},{}': None, '{"a":1},null': None, '{"a":1}] x': None, '{"a":1}} ]': None,
             '{"a":1,}': None, '{"a":NaN}': None, "[1]": None, "null": None, "": None}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    found = df.select("t", F.variant_get(parse_object(F.col("t")), "$.a", "int").alias("a")).collect()
    assert {r.t: r.a for r in found} == texts


def test_small_numbers_and_broken_log_lines(spark):
    df = spark.createDataFrame([(0.0005,), (19.0,), (12.5,), (2e7,), (None,)], "v double")
    assert [r[0] for r in df.select(js_number_text(F.col("v"))).collect()] == ["0.0005", "19", "12.5", "20000000", None]
    lines = spark.createDataFrame([("{broken",), ('{"request_id":1,"time":0}',)], "value string")
    assert [r.request_id for r in parse_log_lines(lines).collect()] == [1]
