"""Plan properties: no Python in query plans, shared scans, and results that do not
depend on how the input is partitioned."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F

from solarfleet.operators import fleet
from solarfleet.plans import views
from tests.compare import assert_same_rows, rows_of_spark
from tests.conftest import data_dir

SOURCE = data_dir("sf0.001")

READ_ONLY = [name for name in dir(views) if not name.startswith("_") and callable(getattr(views, name))
             and getattr(getattr(views, name), "__module__", "") == views.__name__]


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", sorted(READ_ONLY))
def test_no_python_in_query_plans(spark, name):
    plan = _plan(getattr(views, name)(spark, SOURCE))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan


@pytest.mark.parametrize("name", ["device_anomalies", "weekly_report_rows", "hourly_rollup", "fleet_stats"])
def test_telemetry_is_scanned_once(spark, name, monkeypatch):
    # Numbering stores its input, which would hide the scan from the plan.
    monkeypatch.setattr(fleet, "number_rows", lambda df, *_: df.withColumn("position", F.lit(1)))
    plan = _plan(getattr(views, name)(spark, SOURCE))
    assert plan.count("telemetry.parquet]") == 1


@pytest.mark.parametrize("name", ["merge_devices", "merge_sites"])
def test_messages_are_reduced_without_sorting_them(spark, name):
    plan = _plan(getattr(views, name)(spark, SOURCE))
    tree = plan[:plan.index("\n\n\n")].splitlines()
    decoding = next(i for i, line in enumerate(tree) if "Generate" in line)
    above = [line for line in tree[:decoding] if "Aggregate" in line or "Sort " in line]
    assert "HashAggregate" in above[-1]


@pytest.mark.parametrize("name", ["fleet_stats", "hourly_rollup", "battery_alerts", "site_offline_alerts",
                                  "weekly_gap_hours", "weekly_energy_integrated", "list_devices",
                                  "pending_commands", "merge_devices"])
def test_results_do_not_depend_on_partitioning(spark, name):
    query = getattr(views, name)
    _, first = rows_of_spark(query(spark, SOURCE))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        cols, second = rows_of_spark(query(spark, SOURCE))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert_same_rows(second, first, cols)


def test_positions_are_a_permutation(spark):
    df = views.list_devices(spark, SOURCE)
    n = df.count()
    assert df.agg(F.min("position"), F.max("position"), F.countDistinct("position")).first() == (1, n, n)
