-- Devices running hot (max temperature > 50) or low (min battery voltage < 18) in the
-- 72 hours up to 2025-03-30.
WITH recent AS (
    SELECT device_id, max(temperature) AS max_t, min(battery_voltage) AS min_v
    FROM telemetry
    WHERE ts > TIMESTAMPTZ '2025-03-30 00:00:00+00' - INTERVAL 72 HOUR
      AND ts <= TIMESTAMPTZ '2025-03-30 00:00:00+00'
    GROUP BY device_id
)
SELECT device_id, 'temperature_high' AS anomaly_type, max_t AS value,
       TIMESTAMPTZ '2025-03-30 00:00:00+00' AS detected_at
FROM recent WHERE max_t > 50
UNION ALL
SELECT device_id, 'voltage_low', min_v, TIMESTAMPTZ '2025-03-30 00:00:00+00'
FROM recent WHERE min_v < 18
