-- Every registered device with reading statistics, most recently seen first.
WITH per_device AS (
    SELECT device_id, count(*) AS total_records,
           avg(pv_voltage) AS avg_pv_voltage, avg(battery_voltage) AS avg_battery_voltage,
           avg("current") AS avg_current, avg(temperature) AS avg_temperature, max(ts) AS last_record
    FROM telemetry GROUP BY device_id
)
SELECT CAST(row_number() OVER (ORDER BY d.last_seen DESC NULLS FIRST, d.device_id DESC) AS INTEGER) AS position,
       d.device_id, d.status, d.last_seen, coalesce(p.total_records, 0) AS total_records,
       p.avg_pv_voltage, p.avg_battery_voltage, p.avg_current, p.avg_temperature, p.last_record
FROM devices d LEFT JOIN per_device p ON p.device_id = d.device_id
