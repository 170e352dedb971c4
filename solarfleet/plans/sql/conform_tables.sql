-- Rows breaking a declared NOT NULL, unique or foreign-key constraint.
SELECT 'telemetry' AS table_name, 'device_id' AS column_name, 'not_null' AS rule, CAST(id AS VARCHAR) AS row_key FROM telemetry WHERE device_id IS NULL
UNION ALL SELECT 'sites', 'site_id', 'not_null', site_id FROM sites WHERE site_id IS NULL
UNION ALL SELECT 'sites', 'site_name', 'not_null', site_id FROM sites WHERE site_name IS NULL
UNION ALL SELECT 'sites', 'oem', 'not_null', site_id FROM sites WHERE oem IS NULL
UNION ALL SELECT 'devices', 'oem', 'not_null', device_id FROM devices WHERE oem IS NULL
UNION ALL SELECT 'commands', 'device_id', 'not_null', CAST(id AS VARCHAR) FROM commands WHERE device_id IS NULL
UNION ALL SELECT 'commands', 'command', 'not_null', CAST(id AS VARCHAR) FROM commands WHERE command IS NULL
UNION ALL SELECT 'device_errors', 'device_id', 'not_null', CAST(id AS VARCHAR) FROM device_errors WHERE device_id IS NULL
UNION ALL SELECT 'device_alerts', 'alert_type', 'not_null', CAST(id AS VARCHAR) FROM device_alerts WHERE alert_type IS NULL
UNION ALL SELECT 'telemetry', 'id', 'unique', CAST(id AS VARCHAR) FROM telemetry WHERE id IN (SELECT id FROM telemetry GROUP BY id HAVING count(*) > 1)
UNION ALL SELECT 'sites', 'site_id', 'unique', site_id FROM sites WHERE site_id IN (SELECT site_id FROM sites GROUP BY site_id HAVING count(*) > 1)
UNION ALL SELECT 'devices', 'device_id', 'unique', device_id FROM devices WHERE device_id IN (SELECT device_id FROM devices GROUP BY device_id HAVING count(*) > 1)
UNION ALL SELECT 'device_battery_config', 'device_id', 'unique', device_id FROM device_battery_config WHERE device_id IN (SELECT device_id FROM device_battery_config GROUP BY device_id HAVING count(*) > 1)
UNION ALL SELECT 'commands', 'id', 'unique', CAST(id AS VARCHAR) FROM commands WHERE id IN (SELECT id FROM commands GROUP BY id HAVING count(*) > 1)
UNION ALL SELECT 'device_errors', 'id', 'unique', CAST(id AS VARCHAR) FROM device_errors WHERE id IN (SELECT id FROM device_errors GROUP BY id HAVING count(*) > 1)
UNION ALL SELECT 'device_alerts', 'id', 'unique', CAST(id AS VARCHAR) FROM device_alerts WHERE id IN (SELECT id FROM device_alerts GROUP BY id HAVING count(*) > 1)
UNION ALL SELECT 'devices', 'site_id', 'foreign_key', device_id FROM devices WHERE site_id IS NOT NULL AND site_id NOT IN (SELECT site_id FROM sites WHERE site_id IS NOT NULL)
UNION ALL SELECT 'device_alerts', 'site_id', 'foreign_key', CAST(id AS VARCHAR) FROM device_alerts WHERE site_id IS NOT NULL AND site_id NOT IN (SELECT site_id FROM sites WHERE site_id IS NOT NULL)
UNION ALL SELECT 'device_battery_config', 'device_id', 'foreign_key', device_id FROM device_battery_config WHERE device_id IS NOT NULL AND device_id NOT IN (SELECT device_id FROM devices WHERE device_id IS NOT NULL)
UNION ALL SELECT 'device_alerts', 'device_id', 'foreign_key', CAST(id AS VARCHAR) FROM device_alerts WHERE device_id IS NOT NULL AND device_id NOT IN (SELECT device_id FROM devices WHERE device_id IS NOT NULL)
