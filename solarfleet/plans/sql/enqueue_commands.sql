-- Pending commands created by single and bulk command requests.
WITH ok AS (
    SELECT request_id, ts, path, body FROM api_requests
    WHERE method = 'POST' AND status_code IN (200, 201) AND json_valid(body) AND json_type(body) = 'OBJECT'
      AND json_type(body, '$.command') = 'VARCHAR' AND body ->> '$.command' <> ''
), single AS (
    SELECT request_id, 0 AS position, regexp_extract(path, '^/api/devices/([^/]+)/commands$', 1) AS device_id,
           body ->> '$.command' AS command,
           CASE WHEN json_type(body, '$.parameters') IS NULL OR json_type(body, '$.parameters') = 'NULL' THEN '{}'
                ELSE json(body -> '$.parameters') END AS parameters,
           ts
    FROM ok WHERE regexp_matches(path, '^/api/devices/[^/]+/commands$')
), bulk_lists AS (
    SELECT request_id, ts, body ->> '$.command' AS command, body -> '$.deviceIds' AS ids
    FROM ok WHERE path = '/api/devices/commands/bulk' AND json_type(body, '$.deviceIds') = 'ARRAY'
      AND json_array_length(body -> '$.deviceIds') > 0
), bulk AS (
    SELECT b.request_id, CAST(g.i AS INTEGER) AS position, json_extract_string(b.ids, '$[' || g.i || ']') AS device_id,
           b.command, '{}' AS parameters, b.ts,
           json_type(b.ids, '$[' || g.i || ']') AS t
    FROM bulk_lists b, LATERAL (SELECT unnest(range(CAST(json_array_length(b.ids) AS BIGINT))) AS i) g
)
SELECT request_id, CAST(position AS INTEGER) AS position, device_id, command, parameters, 'pending' AS status,
       ts AS created_at FROM single
UNION ALL
SELECT request_id, position, device_id, command, parameters, 'pending', ts FROM bulk WHERE t <> 'NULL'
