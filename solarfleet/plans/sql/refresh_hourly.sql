-- Hourly rollup rows of the closed hours of the 72-hour look-back before 2025-03-30.
SELECT device_id, date_trunc('hour', ts) AS hour,
       avg(pv_voltage) AS avg_pv_voltage, avg(battery_voltage) AS avg_battery_voltage,
       avg("current") AS avg_current, avg(temperature) AS avg_temperature, count(*) AS record_count
FROM telemetry
WHERE ts >= date_trunc('hour', TIMESTAMPTZ '2025-03-30 00:00:00+00' - INTERVAL 72 HOUR)
  AND ts < date_trunc('hour', TIMESTAMPTZ '2025-03-30 00:00:00+00')
GROUP BY device_id, date_trunc('hour', ts)
