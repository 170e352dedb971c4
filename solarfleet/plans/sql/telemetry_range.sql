-- Readings of 2025-03-10 to 2025-03-16 inclusive; the newest 1000 per device, oldest first.
WITH in_range AS (
    SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY ts DESC, id DESC) AS newest
    FROM telemetry
    WHERE ts >= TIMESTAMPTZ '2025-03-10 00:00:00+00' AND ts <= TIMESTAMPTZ '2025-03-16 23:59:59.999999+00'
)
SELECT id, device_id, pv_voltage, battery_voltage, "current", temperature, ts,
       CAST(row_number() OVER (PARTITION BY device_id ORDER BY ts, id) AS INTEGER) AS position
FROM in_range WHERE newest <= 1000
