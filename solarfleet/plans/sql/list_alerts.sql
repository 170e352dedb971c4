-- The newest 100 alerts with site name and registered device id.
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY a.detected_at DESC NULLS FIRST, a.id DESC) AS INTEGER) AS position,
           a.id, d.device_id, a.site_id, s.site_name, a.alert_type, a.severity, a.message, a.is_resolved,
           a.detected_at, a.resolved_at
    FROM device_alerts a
    LEFT JOIN (SELECT DISTINCT site_id, site_name FROM sites) s ON s.site_id = a.site_id
    LEFT JOIN (SELECT DISTINCT device_id FROM devices) d ON d.device_id = a.device_id)
WHERE position <= 100
