-- Critical readings of devices assigned to a site, worded as battery-critical alerts.
WITH lim AS (
    SELECT t.id AS reading_id, t.device_id, d.site_id, d.oem, t.battery_voltage AS v, t.ts,
           CASE WHEN c.min_voltage IS NULL OR c.min_voltage = 0 THEN 18.0 ELSE c.min_voltage END AS lo,
           CASE WHEN c.max_voltage IS NULL OR c.max_voltage = 0 THEN 28.8 ELSE c.max_voltage END AS hi,
           CASE WHEN c.critical_percentage IS NULL OR c.critical_percentage = 0 THEN 20.0 ELSE c.critical_percentage END AS crit,
           CASE WHEN c.warning_percentage IS NULL OR c.warning_percentage = 0 THEN 40.0 ELSE c.warning_percentage END AS warn
    FROM telemetry t
    JOIN devices d ON d.device_id = t.device_id AND d.site_id IS NOT NULL
    LEFT JOIN device_battery_config c ON c.device_id = t.device_id
), pct AS (
    SELECT *, CASE WHEN v IS NULL OR v = 0 THEN NULL
            WHEN hi = lo THEN CASE WHEN v > lo THEN 100.0 WHEN v < lo THEN 0.0 ELSE NULL END
            ELSE least(greatest((v - lo) / (hi - lo) * 100, 0.0), 100.0) END AS p FROM lim
), cands AS (
    SELECT pct.reading_id, pct.device_id, pct.site_id, s.site_name, pct.oem,
           'battery_critical' AS alert_type, 'critical' AS severity,
           'Battery critical: ' || CAST(CASE WHEN hi = lo THEN 0 ELSE floor((v - lo) / (hi - lo) * 100 + 0.5) END AS BIGINT)
               || '% (' || regexp_replace(CAST(v AS VARCHAR), '\.0$', '') || 'V)' AS message,
           pct.ts AS detected_at
    FROM pct LEFT JOIN sites s ON s.site_id = pct.site_id
    WHERE p IS NOT NULL AND p <= crit
)
SELECT * FROM cands
