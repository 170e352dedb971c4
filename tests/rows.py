"""Building small DataFrames of the fleet tables for unit tests."""

from __future__ import annotations

import datetime as dt

from solarfleet import schemas

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    """A UTC timestamp from 'YYYY-MM-DD HH:MM[:SS]'."""
    fmt = "%Y-%m-%d %H:%M:%S" if text.count(":") == 2 else "%Y-%m-%d %H:%M"
    return dt.datetime.strptime(text, fmt).replace(tzinfo=UTC)


def table(spark, name: str, rows: list[dict]):
    """A DataFrame of a stored table from dicts; missing columns are NULL."""
    schema = schemas.TABLES[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)


def reading(i, device, at, v=None, current=None, temperature=None, pv=None):
    return {"id": i, "device_id": device, "ts": ts(at) if isinstance(at, str) else at, "battery_voltage": v,
            "current": current, "temperature": temperature, "pv_voltage": pv}
