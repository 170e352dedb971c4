"""Typed loading: rows of any source with the types and defaults of a stored table.

Exports from other systems come as text or with near-miss types. Every value is cast to
the declared type; one that cannot be is NULL in the row and kept, as text, in a record of
rejected values. No row is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from solarfleet import schemas
from solarfleet.functions.common import ts_lit
from solarfleet.operators.conform import ROW_KEYS

REJECTED_COLUMNS = ["table_name", "column_name", "row_key", "value"]

# Values of columns that a source does not have. Times of creation are the load's time.
DEFAULTS = {
    "sites": {"status": "offline"},
    "devices": {"device_type": "inverter", "status": "offline"},
    "device_battery_config": {"min_voltage": 18.0, "max_voltage": 28.8, "critical_percentage": 20.0,
                              "warning_percentage": 40.0},
    "commands": {"status": "pending"},
    "device_alerts": {"severity": "warning", "is_resolved": False},
    "alert_subscribers": {"is_active": True},
    "credentials": {"is_active": True, "revoked": False},
}
LOAD_TIMES = {
    "telemetry": ["ts"], "sites": ["created_at", "updated_at"], "devices": ["created_at"],
    "device_battery_config": ["created_at", "updated_at"], "commands": ["created_at"], "device_errors": ["ts"],
    "device_alerts": ["detected_at"], "alert_subscribers": ["created_at", "updated_at"], "credentials": ["created_at"],
}


def with_declared_types(df: DataFrame, table: str, loaded_at) -> DataFrame:
    """The rows of ``df`` with exactly the columns of ``table``, and ``rejected``.

    Columns are matched by name in any case; others are left out. A column that ``df`` lacks
    has its default, or NULL; a NULL that is there stays NULL. In text sources a blank value
    of a column that is not text is NULL. ``rejected`` lists (column_name, value) of what
    could not be cast, fractions for whole-number columns included; it is empty, never NULL.
    """
    given = {name.lower(): df[f"`{name}`"] for name in df.columns}
    types = {field.name.lower(): field.dataType for field in df.schema}
    columns, failures = [], []
    for field in schemas.TABLES[table]:
        if field.name not in given:
            columns.append(_default(table, field.name, loaded_at).cast(field.dataType).alias(field.name))
            continue
        value, source = given[field.name], types[field.name]
        if source == field.dataType:
            columns.append(value.alias(field.name))
            continue
        if isinstance(source, T.StringType):
            value = F.when(F.trim(value) != "", value)
        typed = _cast(value, source, field.dataType)
        columns.append(typed.alias(field.name))
        failures.append(F.when(value.isNotNull() & typed.isNull(), F.struct(
            F.lit(field.name).alias("column_name"), value.cast("string").alias("value"))))
    rejected = F.array_compact(F.array(*failures)) if failures else F.array()
    return df.select(*columns, rejected.cast("array<struct<column_name: string, value: string>>").alias("rejected"))


def _default(table: str, column: str, loaded_at) -> Column:
    if column in LOAD_TIMES.get(table, ()):
        return ts_lit(loaded_at)
    return F.lit(DEFAULTS.get(table, {}).get(column))


def _cast(value: Column, source: T.DataType, target: T.DataType) -> Column:
    if isinstance(target, T.MapType) and isinstance(source, T.StringType):
        return F.from_json(value, target)
    typed = value.try_cast(target)
    if isinstance(target, T.IntegralType) and isinstance(source, T.FractionalType):
        return F.when(typed.try_cast(source) == value, typed)
    return typed


def rejected_values(typed: DataFrame, table: str) -> DataFrame:
    """One row per rejected value: table, column, the row's key as text, and the value.

    A key that was rejected itself stands there as it came.
    """
    key = ROW_KEYS.get(table, schemas.TABLES[table].fieldNames()[0])
    own = F.filter("rejected", lambda r: r["column_name"] == key)
    row_key = F.coalesce(F.col(key).cast("string"), F.try_element_at(own, F.lit(1))["value"])
    each = typed.select(row_key.alias("row_key"), F.explode("rejected").alias("_r"))
    return each.select(F.lit(table).alias("table_name"), "_r.column_name", "row_key", "_r.value")
