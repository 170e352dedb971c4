-- Subscriptions per (alert_type, email) after add (POST) and remove (DELETE) requests.
WITH changes AS (
    SELECT body ->> '$.alert_type' AS alert_type, body ->> '$.email' AS email, method = 'POST' AS is_add, ts, request_id
    FROM api_requests
    WHERE path = '/api/alerts/subscribers' AND method IN ('POST', 'DELETE') AND status_code IN (200, 201)
      AND json_valid(body) AND json_type(body) = 'OBJECT'
      AND json_type(body, '$.alert_type') = 'VARCHAR' AND body ->> '$.alert_type' <> ''
      AND json_type(body, '$.email') = 'VARCHAR' AND body ->> '$.email' <> ''
), last AS (
    SELECT DISTINCT ON (alert_type, email) alert_type, email, is_add FROM changes
    ORDER BY alert_type, email, ts DESC, request_id DESC
), stored AS (
    SELECT alert_type, email, bool_or(coalesce(is_active, false)) AS active FROM alert_subscribers GROUP BY 1, 2
), added AS (
    SELECT DISTINCT alert_type, email FROM changes WHERE is_add
)
SELECT k.alert_type, k.email, coalesce(l.is_add, s.active) AS is_active
FROM (SELECT alert_type, email FROM stored UNION SELECT alert_type, email FROM added) k
LEFT JOIN last l ON l.alert_type = k.alert_type AND l.email = k.email
LEFT JOIN stored s ON s.alert_type = k.alert_type AND s.email = k.email
