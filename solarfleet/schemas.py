"""Fixed schemas of the stored tables and of the landed message log.

Tables are always read with these schemas, never inferred, so a new or odd file can
not silently change a column's type.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _D, _L, _TS, _B, _I = (T.StringType(), T.DoubleType(), T.LongType(), T.TimestampType(),
                           T.BooleanType(), T.IntegerType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


MESSAGES = _schema(("seq", _L), ("topic", _S), ("payload", _S), ("received_at", _TS))

TELEMETRY = _schema(("id", _L), ("device_id", _S), ("pv_voltage", _D), ("battery_voltage", _D),
                    ("current", _D), ("temperature", _D), ("ts", _TS))

SITES = _schema(("id", _L), ("site_id", _S), ("site_name", _S), ("oem", _S), ("location", _S),
                ("capacity_kw", _D), ("status", _S), ("last_seen", _TS), ("created_at", _TS),
                ("updated_at", _TS))

DEVICES = _schema(("device_id", _S), ("site_id", _S), ("device_type", _S), ("oem", _S),
                  ("model", _S), ("status", _S), ("last_seen", _TS), ("created_at", _TS))

BATTERY_CONFIG = _schema(("device_id", _S), ("battery_type", _S), ("battery_capacity_kwh", _D),
                         ("min_voltage", _D), ("max_voltage", _D), ("critical_percentage", _D),
                         ("warning_percentage", _D), ("created_at", _TS), ("updated_at", _TS))

COMMANDS = _schema(("id", _L), ("device_id", _S), ("command", _S), ("parameters", _S),
                   ("status", _S), ("created_at", _TS), ("executed_at", _TS))

DEVICE_ERRORS = _schema(("id", _L), ("device_id", _S), ("error_type", _S),
                        ("error_message", _S), ("ts", _TS))

DEVICE_ALERTS = _schema(("id", _L), ("device_id", _S), ("site_id", _S), ("alert_type", _S),
                        ("severity", _S), ("message", _S), ("is_resolved", _B),
                        ("detected_at", _TS), ("resolved_at", _TS))

ALERT_SUBSCRIBERS = _schema(("id", _L), ("alert_type", _S), ("email", _S), ("is_active", _B),
                            ("created_at", _TS), ("updated_at", _TS))

CREDENTIALS = _schema(("id", _L), ("kind", _S), ("user_id", _L), ("device_id", _S),
                      ("token", _S), ("description", _S), ("is_active", _B), ("revoked", _B),
                      ("created_at", _TS), ("expires_at", _TS), ("last_used", _TS))

API_REQUESTS = _schema(("request_id", _L), ("ts", _TS), ("method", _S), ("path", _S),
                       ("status_code", _I), ("header_token", _S), ("cookie_token", _S),
                       ("body", _S))

METRICS = _schema(("metric", _S), ("series", _S),
                  ("labels", T.MapType(T.StringType(), T.StringType(), True)),
                  ("ts", _TS), ("value", _D))

WEEKLY_REPORTS = _schema(("site_id", _S), ("report_week", T.DateType()),
                         ("uptime_percentage", _D), ("energy_produced_kwh", _D),
                         ("battery_issues_count", _L), ("device_offline_hours", _D),
                         ("alerts_triggered_count", _L))

HOURLY = _schema(("device_id", _S), ("hour", _TS), ("avg_pv_voltage", _D),
                 ("avg_battery_voltage", _D), ("avg_current", _D), ("avg_temperature", _D),
                 ("record_count", _L))

TABLES: dict[str, T.StructType] = {
    "messages": MESSAGES,
    "late_messages": MESSAGES,
    "telemetry": TELEMETRY,
    "sites": SITES,
    "devices": DEVICES,
    "device_battery_config": BATTERY_CONFIG,
    "commands": COMMANDS,
    "device_errors": DEVICE_ERRORS,
    "device_alerts": DEVICE_ALERTS,
    "alert_subscribers": ALERT_SUBSCRIBERS,
    "credentials": CREDENTIALS,
    "api_requests": API_REQUESTS,
    "metrics": METRICS,
    "weekly_reports": WEEKLY_REPORTS,
    "telemetry_hourly": HOURLY,
}
