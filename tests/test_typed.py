"""Rows of other systems take the declared types; what does not fit is recorded, not lost."""

from __future__ import annotations

import datetime as dt

import pytest

from solarfleet import schemas
from solarfleet.operators.typed import rejected_values, with_declared_types
from solarfleet.plans.jobs import load_files

LOADED = dt.datetime(2025, 3, 30)


def _load(spark, table, rows, schema):
    typed = with_declared_types(spark.createDataFrame(rows, schema), table, "2025-03-30 00:00:00")
    assert typed.drop("rejected").schema.simpleString() == schemas.TABLES[table].simpleString()
    bad = {(r["column_name"], r["row_key"], r["value"]) for r in rejected_values(typed, table).collect()}
    return typed.collect(), bad


def test_text_is_cast_and_what_fails_is_recorded(spark):
    # Made-up export rows, some deliberately broken.
    rows, bad = _load(spark, "telemetry", [
        ("1", "D1", " 24.5 ", "", "2025-03-02 10:00:00", "x"), ("2", "", "high", "1e1", "yesterday", None),
        ("three", None, None, None, None, None)],
        "ID string, device_id string, battery_voltage string, current string, ts string, comment string")
    assert [(r["id"], r["device_id"], r["battery_voltage"], r["current"], r["ts"]) for r in rows] == [
        (1, "D1", 24.5, None, dt.datetime(2025, 3, 2, 10)), (2, "", None, 10.0, None), (None, None, None, None, None)]
    assert bad == {("battery_voltage", "2", "high"), ("ts", "2", "yesterday"), ("id", "three", "three")}


def test_only_absent_columns_get_defaults(spark):
    rows, bad = _load(spark, "devices", [("D1", None)], "device_id string, status string")
    assert not bad
    assert (rows[0]["device_type"], rows[0]["status"], rows[0]["model"], rows[0]["created_at"]) == (
        "inverter", None, None, LOADED)


def test_fractions_do_not_become_whole_numbers(spark):
    rows, bad = _load(spark, "commands", [(7.0, "D1"), (7.5, "D2"), (1e30, "D3")], "id double, device_id string")
    assert [r["id"] for r in rows] == [7, None, None]
    assert {value for _, _, value in bad} == {"7.5", "1.0E30"}


@pytest.mark.parametrize("table", sorted(schemas.TABLES))
def test_every_table_loads_from_text(spark, table):
    columns = ", ".join(f"{c} string" for c in schemas.TABLES[table].fieldNames())
    rows, bad = _load(spark, table, [tuple("?" for _ in schemas.TABLES[table])], columns)
    texts = [f.name for f in schemas.TABLES[table] if f.dataType.simpleString() == "string"]
    assert all(rows[0][c] == "?" for c in texts)
    assert {column for column, _, _ in bad} == set(schemas.TABLES[table].fieldNames()) - set(texts)


def test_loading_the_same_files_again_adds_nothing(spark, tmp_path):
    source, out = str(tmp_path / "export"), str(tmp_path / "store")
    # A made-up site list with a capacity that is not a number.
    spark.createDataFrame([("S1", 'North "roof"', "12.5"), ("S2", "South", "twelve")],
                          "site_id string, site_name string, capacity_kw string").write.csv(source, header=True, escape='"')
    for _ in range(2):
        load_files(spark, source, "sites", "2025-03-30 00:00:00", out_root=out)
    stored = {r["site_id"]: (r["site_name"], r["capacity_kw"], r["status"]) for r in spark.read.parquet(f"{out}/sites").collect()}
    assert stored == {"S1": ('North "roof"', 12.5, "offline"), "S2": ("South", None, "offline")}
    assert spark.read.parquet(f"{out}/sites").count() == 2
    assert [tuple(r) for r in spark.read.parquet(f"{out}/rejected_values").collect()] == [("sites", "capacity_kw", "S2", "twelve")]
