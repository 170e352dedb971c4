-- Battery settings after operator changes of registered devices; the last change replaces all six.
WITH changes AS (
    SELECT regexp_extract(path, '^/api/devices/([^/]+)/battery-config$', 1) AS device_id, ts, request_id, body
    FROM api_requests
    WHERE method = 'POST' AND status_code IN (200, 201) AND regexp_matches(path, '^/api/devices/[^/]+/battery-config$')
      AND json_valid(body) AND json_type(body) = 'OBJECT'
), last AS (
    SELECT DISTINCT ON (device_id) device_id, ts,
           CASE WHEN json_type(body, '$.battery_type') = 'VARCHAR' THEN body ->> '$.battery_type' END AS battery_type,
           CASE WHEN json_type(body, '$.battery_capacity_kwh') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(body ->> '$.battery_capacity_kwh' AS DOUBLE) END AS battery_capacity_kwh,
           CASE WHEN json_type(body, '$.min_voltage') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(body ->> '$.min_voltage' AS DOUBLE) END AS min_voltage,
           CASE WHEN json_type(body, '$.max_voltage') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(body ->> '$.max_voltage' AS DOUBLE) END AS max_voltage,
           CASE WHEN json_type(body, '$.critical_percentage') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(body ->> '$.critical_percentage' AS DOUBLE) END AS critical_percentage,
           CASE WHEN json_type(body, '$.warning_percentage') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(body ->> '$.warning_percentage' AS DOUBLE) END AS warning_percentage
    FROM changes WHERE device_id IN (SELECT device_id FROM devices)
    ORDER BY device_id, ts DESC, request_id DESC
), first_change AS (
    SELECT device_id, min(ts) AS first_ts FROM changes WHERE device_id IN (SELECT device_id FROM devices)
    GROUP BY device_id
)
SELECT coalesce(c.device_id, l.device_id) AS device_id,
       CASE WHEN l.device_id IS NULL THEN c.battery_type ELSE l.battery_type END AS battery_type,
       CASE WHEN l.device_id IS NULL THEN c.battery_capacity_kwh ELSE l.battery_capacity_kwh END AS battery_capacity_kwh,
       CASE WHEN l.device_id IS NULL THEN c.min_voltage ELSE l.min_voltage END AS min_voltage,
       CASE WHEN l.device_id IS NULL THEN c.max_voltage ELSE l.max_voltage END AS max_voltage,
       CASE WHEN l.device_id IS NULL THEN c.critical_percentage ELSE l.critical_percentage END AS critical_percentage,
       CASE WHEN l.device_id IS NULL THEN c.warning_percentage ELSE l.warning_percentage END AS warning_percentage,
       CASE WHEN c.device_id IS NOT NULL THEN c.created_at ELSE f.first_ts END AS created_at,
       CASE WHEN l.device_id IS NULL THEN c.updated_at ELSE l.ts END AS updated_at
FROM device_battery_config c FULL OUTER JOIN last l ON l.device_id = c.device_id
LEFT JOIN first_change f ON f.device_id = l.device_id
