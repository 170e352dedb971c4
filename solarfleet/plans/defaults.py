"""Standard parameters of the fleet reports for the March 2025 reporting span.

Every query takes these as keyword arguments; they are defaults, not constants.
"""

# Evaluation time of point-in-time reports (the end of the span), UTC.
AS_OF = "2025-03-30 00:00:00"
# The span replayed by the offline sweep.
SPAN_START = "2025-03-02 00:00:00"
SPAN_END = "2025-03-30 00:00:00"
# Report weeks: Sundays 00:00 UTC.
WEEK_STARTS = ("2025-03-02", "2025-03-09", "2025-03-16", "2025-03-23")
# Chart range of the telemetry range query (both ends inclusive).
RANGE_START = "2025-03-10 00:00:00"
RANGE_END = "2025-03-16 23:59:59.999999"
# Retention cutoff of the telemetry archive.
ARCHIVE_CUTOFF = "2025-03-16 00:00:00"
# Look-back of anomaly checks, health cards and the hourly refresh.
LOOKBACK = "72 hours"
