"""Time-series operators over stored readings: newest readings, ranges, statistics,
hourly rollups and anomaly checks, for every device at once.

Devices are grouped by their exact ``device_id`` text: a reading stored under another
spelling of an id is a different device here, as in the store.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from solarfleet.functions.common import interval_micros, to_datetime, ts_lit
from solarfleet.functions.ordering import top_n_per_key
from solarfleet.sources.tables import between_times

MEASURES = ("pv_voltage", "battery_voltage", "current", "temperature")
READING_COLUMNS = ["id", "device_id", *MEASURES, "ts"]
HOURLY_COLUMNS = ["device_id", "hour", "avg_pv_voltage", "avg_battery_voltage", "avg_current",
                  "avg_temperature", "record_count"]


def recent_telemetry(telemetry: DataFrame, n: int | None = 100) -> DataFrame:
    """The newest ``n`` readings of every device, ranked 1 = newest (NULL ts first)."""
    ranked = top_n_per_key(telemetry.select(*READING_COLUMNS), ["device_id"],
                           [F.col("ts").desc_nulls_first(), F.col("id").desc()], n, "rank")
    return ranked.select(*READING_COLUMNS, "rank")


def telemetry_range(telemetry: DataFrame, start, end, n: int | None = 1000) -> DataFrame:
    """Readings with ``start <= ts <= end``; per device the newest ``n`` are kept and
    numbered oldest first (``position`` 1 = oldest kept), as a chart wants them."""
    in_range = between_times(telemetry, "ts", start, end).select(*READING_COLUMNS)
    kept = top_n_per_key(in_range, ["device_id"], [F.col("ts").desc(), F.col("id").desc()], n, "_newest")
    # Per device at most n rows remain, so this second numbering is bounded per key.
    n_kept = F.count(F.lit(1)).over(Window.partitionBy("device_id"))
    return kept.withColumn("position", (n_kept - F.col("_newest") + 1).cast("int")).select(
        *READING_COLUMNS, "position")


def latest_reading(telemetry: DataFrame, as_of=None) -> DataFrame:
    """The whole newest row per device (greatest ts, then greatest id), ts <= as_of.

    NULL measures stay NULL; nothing is filled in from older readings.
    """
    df = telemetry.select(*READING_COLUMNS).filter(F.col("ts").isNotNull())
    if as_of is not None:
        df = df.filter(F.col("ts") <= ts_lit(as_of))
    top = top_n_per_key(df, ["device_id"], [F.col("ts").desc(), F.col("id").desc()], 1, "_r")
    return top.select("device_id", "id", *MEASURES, "ts")


def telemetry_stats(telemetry: DataFrame, start=None, end=None) -> DataFrame:
    """Per device: count, avg/min/max of each measure, first and last reading time.

    The inclusive ``[start, end]`` range applies only when both bounds are given.
    """
    df = telemetry
    if start is not None and end is not None:
        df = between_times(df, "ts", start, end)
    aggs = [F.count(F.lit(1)).alias("total_records")]
    for m in MEASURES:
        aggs += [F.avg(m).alias(f"avg_{m}"), F.min(m).alias(f"min_{m}"), F.max(m).alias(f"max_{m}")]
    aggs += [F.min("ts").alias("first_record"), F.max("ts").alias("last_record")]
    return df.groupBy("device_id").agg(*aggs)


def hourly_rollup(telemetry: DataFrame) -> DataFrame:
    """Per device and UTC clock hour: the four averages and the number of readings.

    ``record_count`` counts every reading of the hour, NULL measures included.
    """
    return (telemetry.filter(F.col("ts").isNotNull())
            .groupBy("device_id", F.date_trunc("hour", "ts").alias("hour"))
            .agg(*[F.avg(m).alias(f"avg_{m}") for m in MEASURES],
                 F.count(F.lit(1)).alias("record_count"))
            .select(*HOURLY_COLUMNS))


def refresh_window(as_of, lookback) -> tuple[dt.datetime, dt.datetime]:
    """The whole hours ``[hour(as_of - lookback), hour(as_of))`` that a refresh recomputes."""
    end = to_datetime(as_of)
    start = end - dt.timedelta(microseconds=interval_micros(lookback))
    return _hour_floor(start), _hour_floor(end)


def _hour_floor(t: dt.datetime) -> dt.datetime:
    return t.replace(minute=0, second=0, microsecond=0)


def refresh_hourly(hourly: DataFrame | None, telemetry: DataFrame, as_of,
                   lookback="1 hour") -> tuple[DataFrame, DataFrame]:
    """Recompute the closed hours of the refresh window and upsert them.

    Returns ``(recomputed, table)``: the rollup rows of the window, computed from all
    readings in those hours (late-stored ones included), and the stored rollup with
    every ``(device_id, hour)`` of the window replaced and other rows untouched.
    Running it again over the same readings gives the same table.
    """
    lo, hi = refresh_window(as_of, lookback)
    recent = between_times(telemetry, "ts", lo, hi, hi_inclusive=False)
    fresh = hourly_rollup(recent)
    if hourly is None:
        return fresh, fresh
    kept = hourly.filter((F.col("hour") < F.lit(lo)) | (F.col("hour") >= F.lit(hi)))
    return fresh, kept.select(*HOURLY_COLUMNS).unionByName(fresh)


def device_anomalies(telemetry: DataFrame, as_of, lookback="1 hour") -> DataFrame:
    """Devices whose readings in ``(as_of - lookback, as_of]`` run hot or low.

    One aggregate gives both checks: ``temperature_high`` when the maximum temperature
    is above 50, ``voltage_low`` when the minimum battery voltage is below 18 (a stored
    0 V counts). 0 to 2 rows per device; ``detected_at`` is ``as_of``.
    """
    end = to_datetime(as_of)
    hi = F.lit(end)
    stats = (between_times(telemetry, "ts", end - dt.timedelta(microseconds=interval_micros(lookback)), end,
                           lo_inclusive=False)
             .groupBy("device_id")
             .agg(F.max("temperature").alias("max_t"), F.min("battery_voltage").alias("min_v")))
    found = stats.select("device_id", F.inline(F.array(
        F.struct(F.lit("temperature_high").alias("anomaly_type"), F.col("max_t").alias("value"),
                 (F.col("max_t") > 50).alias("hit")),
        F.struct(F.lit("voltage_low").alias("anomaly_type"), F.col("min_v").alias("value"),
                 (F.col("min_v") < 18).alias("hit")))))
    return (found.filter(F.col("hit"))
            .select("device_id", "anomaly_type", "value", hi.alias("detected_at")))
