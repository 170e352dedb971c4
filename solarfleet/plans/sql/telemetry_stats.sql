-- Per-device count, averages, minima, maxima, first and last reading over all readings.
SELECT device_id, count(*) AS total_records,
       avg(pv_voltage) AS avg_pv_voltage, min(pv_voltage) AS min_pv_voltage, max(pv_voltage) AS max_pv_voltage,
       avg(battery_voltage) AS avg_battery_voltage, min(battery_voltage) AS min_battery_voltage,
       max(battery_voltage) AS max_battery_voltage,
       avg("current") AS avg_current, min("current") AS min_current, max("current") AS max_current,
       avg(temperature) AS avg_temperature, min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       min(ts) AS first_record, max(ts) AS last_record
FROM telemetry GROUP BY device_id
