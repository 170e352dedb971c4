-- Hourly rollup of the readings that are not late in id order.
WITH kept_telemetry AS (
    SELECT * EXCLUDE (prior) FROM (
        SELECT *, max(ts) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM telemetry)
    WHERE prior IS NULL OR ts IS NULL OR ts >= prior - INTERVAL 10 MINUTE
)
SELECT device_id, date_trunc('hour', ts) AS hour,
       avg(pv_voltage) AS avg_pv_voltage, avg(battery_voltage) AS avg_battery_voltage,
       avg("current") AS avg_current, avg(temperature) AS avg_temperature, count(*) AS record_count
FROM kept_telemetry WHERE ts IS NOT NULL
GROUP BY device_id, date_trunc('hour', ts)
