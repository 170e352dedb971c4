-- Per device and UTC clock hour: averages of the four measures and the reading count.
SELECT device_id, date_trunc('hour', ts) AS hour,
       avg(pv_voltage) AS avg_pv_voltage, avg(battery_voltage) AS avg_battery_voltage,
       avg("current") AS avg_current, avg(temperature) AS avg_temperature, count(*) AS record_count
FROM telemetry WHERE ts IS NOT NULL
GROUP BY device_id, date_trunc('hour', ts)
