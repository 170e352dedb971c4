"""Battery state-of-charge expressions.

A reading's percentage comes from its voltage and the device's effective limits. The
limits fall back to defaults when a setting is missing or 0, as the device firmware
treats 0 as "not configured".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default battery limits: minimum and maximum voltage, critical and warning percentage.
DEFAULT_MIN_VOLTAGE = 18.0
DEFAULT_MAX_VOLTAGE = 28.8
DEFAULT_CRITICAL_PERCENTAGE = 20.0
DEFAULT_WARNING_PERCENTAGE = 40.0


def setting_or_default(setting: Column, default: float) -> Column:
    """A stored setting, or the default when it is NULL or 0."""
    return F.coalesce(F.nullif(setting, F.lit(0.0)), F.lit(default))


def raw_percentage(voltage: Column, min_v: Column, max_v: Column) -> Column:
    """((v - min) / (max - min)) * 100, unclamped; NULL when max equals min."""
    return F.try_divide(voltage - min_v, max_v - min_v) * F.lit(100.0)


def battery_percentage(voltage: Column, min_v: Column, max_v: Column) -> Column:
    """State of charge in [0, 100], unrounded.

    NULL for a missing or 0 V reading. With equal limits: 100 above, 0 below and NULL
    at the limit. The guard comes first because least/greatest skip NULLs.
    """
    clamped = F.least(F.greatest(raw_percentage(voltage, min_v, max_v), F.lit(0.0)), F.lit(100.0))
    return (F.when(voltage.isNull() | (voltage == 0), F.lit(None).cast("double"))
            .when(max_v == min_v,
                  F.when(voltage > min_v, F.lit(100.0)).when(voltage < min_v, F.lit(0.0)))
            .otherwise(clamped))


def battery_status(percentage: Column, critical: Column, warning: Column) -> Column:
    """'critical' at or below the critical level, 'warning' at or below warning, else 'ok'."""
    return (F.when(percentage.isNull(), F.lit("ok"))
            .when(percentage <= critical, F.lit("critical"))
            .when(percentage <= warning, F.lit("warning"))
            .otherwise(F.lit("ok")))
