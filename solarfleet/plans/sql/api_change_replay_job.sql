-- One row per operator change request of the request log, with whether it applied.
WITH ok AS (
    SELECT *, json_valid(body) AND json_type(body) = 'OBJECT' AS is_object FROM api_requests WHERE status_code IN (200, 201)
)
SELECT request_id, 'sites' AS target,
       CASE WHEN is_object AND json_type(body, '$.site_id') = 'VARCHAR' THEN body ->> '$.site_id' END AS target_key,
       coalesce(is_object AND json_type(body, '$.site_id') = 'VARCHAR' AND body ->> '$.site_id' <> ''
           AND json_type(body, '$.site_name') = 'VARCHAR' AND body ->> '$.site_name' <> ''
           AND json_type(body, '$.oem') = 'VARCHAR' AND body ->> '$.oem' <> '', false) AS applied
FROM ok WHERE method = 'POST' AND path IN ('/api/sites', '/api/clients')
UNION ALL
SELECT request_id, 'device_battery_config', regexp_extract(path, '^/api/devices/([^/]+)/battery-config$', 1),
       coalesce(is_object, false) AND regexp_extract(path, '^/api/devices/([^/]+)/battery-config$', 1) IN (SELECT device_id FROM devices)
FROM ok WHERE method = 'POST' AND regexp_matches(path, '^/api/devices/[^/]+/battery-config$')
UNION ALL
SELECT request_id, 'alert_subscribers',
       CASE WHEN v THEN (body ->> '$.alert_type') || '|' || (body ->> '$.email') END, v
FROM (SELECT *, coalesce(is_object AND json_type(body, '$.alert_type') = 'VARCHAR' AND body ->> '$.alert_type' <> ''
                         AND json_type(body, '$.email') = 'VARCHAR' AND body ->> '$.email' <> '', false) AS v
      FROM ok WHERE path = '/api/alerts/subscribers' AND method IN ('POST', 'DELETE'))
UNION ALL
SELECT request_id, 'device_alerts', regexp_extract(path, '^/api/alerts/([0-9]+)/resolve$', 1),
       TRY_CAST(regexp_extract(path, '^/api/alerts/([0-9]+)/resolve$', 1) AS BIGINT) IN (SELECT id FROM device_alerts)
FROM ok WHERE method = 'POST' AND regexp_matches(path, '^/api/alerts/[0-9]+/resolve$')
