-- Number of alerts whose is_resolved is false.
SELECT count(*) FILTER (WHERE is_resolved = false) AS active_alerts FROM device_alerts
