"""Battery enrichment of readings: effective limits, state of charge and status.

Limits are joined per device; Spark's adaptive execution broadcasts the settings
table when its measured size is small and splits a hot device's readings otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solarfleet.functions import battery as B

LIMIT_COLUMNS = ["min_voltage", "max_voltage", "critical_percentage", "warning_percentage"]
_DEFAULTS = {"min_voltage": B.DEFAULT_MIN_VOLTAGE, "max_voltage": B.DEFAULT_MAX_VOLTAGE,
             "critical_percentage": B.DEFAULT_CRITICAL_PERCENTAGE,
             "warning_percentage": B.DEFAULT_WARNING_PERCENTAGE}


def effective_limits(configs: DataFrame) -> DataFrame:
    """``device_id`` with the four limits, a NULL or 0 setting replaced by its default."""
    return configs.select(
        "device_id", "battery_type", "battery_capacity_kwh",
        *[B.setting_or_default(F.col(c), d).alias(c) for c, d in _DEFAULTS.items()])


def with_battery_config(devices: DataFrame, configs: DataFrame) -> DataFrame:
    """Effective battery limits for every registered device; devices without settings
    get all defaults, and type and capacity pass through as stored."""
    joined = devices.select("device_id").join(effective_limits(configs), "device_id", "left")
    return joined.select(
        "device_id", "battery_type", "battery_capacity_kwh",
        *[F.coalesce(F.col(c), F.lit(d)).alias(c) for c, d in _DEFAULTS.items()])


def with_limits(readings: DataFrame, configs: DataFrame) -> DataFrame:
    """Attach effective limits to readings by exact ``device_id`` (defaults when absent)."""
    limits = effective_limits(configs).select("device_id", *LIMIT_COLUMNS)
    joined = readings.join(limits, "device_id", "left")
    for c, d in _DEFAULTS.items():
        joined = joined.withColumn(c, F.coalesce(F.col(c), F.lit(d)))
    return joined


def percentage_column() -> F.Column:
    return B.battery_percentage(F.col("battery_voltage"), F.col("min_voltage"), F.col("max_voltage"))


def battery_percentage(telemetry: DataFrame, configs: DataFrame) -> DataFrame:
    """State of charge of every reading, in [0, 100], unrounded (NULL for NULL or 0 V)."""
    enriched = with_limits(telemetry.select("id", "device_id", "battery_voltage"), configs)
    return enriched.select("id", "device_id", percentage_column().alias("battery_percentage"))


def battery_status(telemetry: DataFrame, configs: DataFrame) -> DataFrame:
    """Every reading's battery as critical, warning or ok (a NULL percentage is ok)."""
    enriched = with_limits(telemetry.select("id", "device_id", "battery_voltage"), configs)
    pct = percentage_column()
    return enriched.select(
        "id", "device_id", pct.alias("battery_percentage"),
        B.battery_status(pct, F.col("critical_percentage"), F.col("warning_percentage"))
        .alias("battery_status"))
