-- Effective battery limits of every registered device (0 or NULL takes the default).
SELECT d.device_id, c.battery_type, c.battery_capacity_kwh,
       CASE WHEN c.min_voltage IS NULL OR c.min_voltage = 0 THEN 18.0 ELSE c.min_voltage END AS min_voltage,
       CASE WHEN c.max_voltage IS NULL OR c.max_voltage = 0 THEN 28.8 ELSE c.max_voltage END AS max_voltage,
       CASE WHEN c.critical_percentage IS NULL OR c.critical_percentage = 0 THEN 20.0
            ELSE c.critical_percentage END AS critical_percentage,
       CASE WHEN c.warning_percentage IS NULL OR c.warning_percentage = 0 THEN 40.0
            ELSE c.warning_percentage END AS warning_percentage
FROM devices d LEFT JOIN device_battery_config c ON c.device_id = d.device_id
