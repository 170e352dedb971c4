-- The newest reading of each device at or before 2025-03-30.
SELECT device_id, id, pv_voltage, battery_voltage, "current", temperature, ts FROM (
    SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY ts DESC, id DESC) AS r
    FROM telemetry WHERE ts <= TIMESTAMPTZ '2025-03-30 00:00:00+00')
WHERE r = 1
