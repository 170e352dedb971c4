"""Small Column helpers: literals, time text, JavaScript-style number text, rounding."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = dt.timezone.utc

# Text layout of a timestamp in JSON documents: ISO-8601 in UTC with milliseconds.
ISO_MILLIS = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def to_datetime(value: str | dt.datetime) -> dt.datetime:
    """A UTC datetime from a datetime or from ISO text such as '2025-03-30 00:00:00'."""
    if isinstance(value, dt.datetime):
        return value if value.tzinfo else value.replace(tzinfo=UTC)
    parsed = dt.datetime.fromisoformat(str(value).replace("Z", "+00:00"))
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def ts_lit(value: str | dt.datetime) -> Column:
    """A timestamp literal for a UTC instant."""
    return F.lit(to_datetime(value))


def interval_micros(value: str | dt.timedelta | int | float) -> int:
    """Microseconds of a duration given as timedelta, seconds, or text like '30 minutes'."""
    if isinstance(value, dt.timedelta):
        return int(value / dt.timedelta(microseconds=1))
    if isinstance(value, (int, float)):
        return int(value * 1_000_000)
    amount, unit = str(value).split()
    unit = unit.lower().rstrip("s")
    seconds = {"microsecond": 1e-6, "millisecond": 1e-3, "second": 1, "minute": 60,
               "hour": 3600, "day": 86400, "week": 604800}[unit]
    return int(round(float(amount) * seconds * 1_000_000))


def iso_millis(col: Column) -> Column:
    """'YYYY-MM-DDTHH:MM:SS.mmmZ' with milliseconds truncated (session time zone is UTC)."""
    return F.date_format(col, ISO_MILLIS)


def js_number_text(col: Column) -> Column:
    """A double as the shortest decimal text that reads back to it, without a trailing '.0'.

    This is how JavaScript prints numbers in alert texts (19 rather than 19.0).
    """
    text = col.cast("string")
    written_out = F.regexp_replace(text.try_cast("decimal(38,20)").cast("string"), r"\.?0+$", "")
    return F.when(text.contains("E"), F.coalesce(written_out, text)).otherwise(F.regexp_replace(text, r"\.0$", ""))


def round_half_up(col: Column) -> Column:
    """Round to a whole number with halves toward positive infinity (Math.round)."""
    return F.floor(col + F.lit(0.5))


def week_start(col: Column) -> Column:
    """The Sunday (as a date) of the week holding a timestamp."""
    d = F.to_date(col)
    return F.date_sub(d, F.dayofweek(d) - 1)


def epoch_micros(col: Column) -> Column:
    return F.unix_micros(col)
