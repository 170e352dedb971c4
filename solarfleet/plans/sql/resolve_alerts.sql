-- Alerts after successful POST /api/alerts/<id>/resolve requests (latest time wins).
WITH res AS (
    SELECT TRY_CAST(regexp_extract(path, '^/api/alerts/([0-9]+)/resolve$', 1) AS BIGINT) AS alert_id, max(ts) AS at
    FROM api_requests
    WHERE method = 'POST' AND status_code = 200 AND regexp_matches(path, '^/api/alerts/[0-9]+/resolve$')
    GROUP BY 1
)
SELECT a.id, a.device_id, a.site_id, a.alert_type, a.severity, a.message,
       CASE WHEN r.alert_id IS NOT NULL THEN true ELSE a.is_resolved END AS is_resolved,
       a.detected_at,
       CASE WHEN r.alert_id IS NOT NULL THEN r.at ELSE a.resolved_at END AS resolved_at
FROM device_alerts a LEFT JOIN res r ON r.alert_id = a.id
