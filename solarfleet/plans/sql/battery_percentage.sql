-- State of charge of every reading from its voltage and the device's effective limits.
WITH lim AS (
    SELECT t.id, t.device_id, t.battery_voltage AS v,
           CASE WHEN c.min_voltage IS NULL OR c.min_voltage = 0 THEN 18.0 ELSE c.min_voltage END AS lo,
           CASE WHEN c.max_voltage IS NULL OR c.max_voltage = 0 THEN 28.8 ELSE c.max_voltage END AS hi,
           CASE WHEN c.critical_percentage IS NULL OR c.critical_percentage = 0 THEN 20.0 ELSE c.critical_percentage END AS crit,
           CASE WHEN c.warning_percentage IS NULL OR c.warning_percentage = 0 THEN 40.0 ELSE c.warning_percentage END AS warn
    FROM telemetry t LEFT JOIN device_battery_config c ON c.device_id = t.device_id
)
SELECT id, device_id, CASE WHEN v IS NULL OR v = 0 THEN NULL
            WHEN hi = lo THEN CASE WHEN v > lo THEN 100.0 WHEN v < lo THEN 0.0 ELSE NULL END
            ELSE least(greatest((v - lo) / (hi - lo) * 100, 0.0), 100.0) END AS battery_percentage
FROM lim
