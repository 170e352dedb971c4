-- Distinct trimmed recipients of every alert: active subscribers of its type or of all.
SELECT DISTINCT a.id AS alert_id, regexp_replace(s.email, '^\s+|\s+$', '', 'g') AS email
FROM device_alerts a JOIN alert_subscribers s ON s.is_active AND (s.alert_type = a.alert_type OR s.alert_type = 'all')
WHERE regexp_replace(s.email, '^\s+|\s+$', '', 'g') <> ''
