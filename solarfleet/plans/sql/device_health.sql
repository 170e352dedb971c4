-- Per-device health cards at 2025-03-30 with a 72-hour look-back and 50 errors at most.
WITH recent AS (
    SELECT device_id, max(temperature) AS max_t, min(battery_voltage) AS min_v FROM telemetry
    WHERE ts > TIMESTAMPTZ '2025-03-30 00:00:00+00' - INTERVAL 72 HOUR AND ts <= TIMESTAMPTZ '2025-03-30 00:00:00+00'
    GROUP BY device_id
), anomalies AS (
    SELECT device_id, CAST(coalesce(max_t > 50, false)::INT + coalesce(min_v < 18, false)::INT AS INTEGER) AS n
    FROM recent
), latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY ts DESC, id DESC) AS r
                   FROM telemetry WHERE ts <= TIMESTAMPTZ '2025-03-30 00:00:00+00') WHERE r = 1
), errs AS (
    SELECT device_id, count(*) AS n FROM device_errors WHERE ts <= TIMESTAMPTZ '2025-03-30 00:00:00+00'
    GROUP BY device_id
)
SELECT d.device_id, CASE WHEN coalesce(a.n, 0) > 0 THEN 'warning' ELSE 'healthy' END AS status,
       l.ts AS last_reading, coalesce(a.n, 0) AS anomaly_count, least(coalesce(e.n, 0), 50) AS error_count,
       CASE WHEN l.device_id IS NULL THEN NULL
            ELSE {'pv_voltage': l.pv_voltage, 'battery_voltage': l.battery_voltage, 'current': l."current",
                  'temperature': l.temperature} END AS latest_data
FROM devices d LEFT JOIN anomalies a ON a.device_id = d.device_id LEFT JOIN latest l ON l.device_id = d.device_id
LEFT JOIN errs e ON e.device_id = d.device_id
