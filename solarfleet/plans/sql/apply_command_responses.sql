-- Commands after device responses: the last response per command id sets status and time.
WITH inbound AS (
    SELECT DISTINCT seq, topic, payload, received_at FROM messages
    WHERE regexp_matches(topic, '^solar/[^/]+/(telemetry|status|response)$')
), p AS (
    SELECT seq, received_at, split_part(topic, '/', 2) AS device_id, split_part(topic, '/', 3) AS kind,
           CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END AS j
    FROM inbound
), f AS (
    SELECT *,
           CASE WHEN json_type(j, '$.device_id') = 'VARCHAR' THEN j ->> '$.device_id' END AS pdev,
           CASE WHEN json_type(j, '$.site_id') = 'VARCHAR' THEN j ->> '$.site_id' END AS sid,
           CASE WHEN json_type(j, '$.site_name') = 'VARCHAR' THEN j ->> '$.site_name' END AS sname,
           CASE WHEN json_type(j, '$.oem') = 'VARCHAR' THEN j ->> '$.oem' END AS vendor,
           CASE WHEN json_type(j, '$.status') = 'VARCHAR' THEN j ->> '$.status' END AS st,
           json_type(j, '$.command_id') AS cid_t, j ->> '$.command_id' AS cid_s,
           json_type(j, '$.pv_voltage') AS pv_t, j ->> '$.pv_voltage' AS pv_s,
           json_type(j, '$.battery_voltage') AS bv_t, j ->> '$.battery_voltage' AS bv_s,
           json_type(j, '$.current') AS cu_t, j ->> '$.current' AS cu_s,
           json_type(j, '$.temperature') AS te_t, j ->> '$.temperature' AS te_s
    FROM p
), m AS (
    SELECT *,
           CASE WHEN pv_t IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(pv_s AS DOUBLE)
                WHEN pv_t = 'VARCHAR' AND regexp_matches(pv_s, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
                THEN CAST(trim(pv_s) AS DOUBLE) END AS pv,
           CASE WHEN bv_t IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(bv_s AS DOUBLE)
                WHEN bv_t = 'VARCHAR' AND regexp_matches(bv_s, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
                THEN CAST(trim(bv_s) AS DOUBLE) END AS bv,
           CASE WHEN cu_t IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(cu_s AS DOUBLE)
                WHEN cu_t = 'VARCHAR' AND regexp_matches(cu_s, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
                THEN CAST(trim(cu_s) AS DOUBLE) END AS cu,
           CASE WHEN te_t IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(te_s AS DOUBLE)
                WHEN te_t = 'VARCHAR' AND regexp_matches(te_s, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
                THEN CAST(trim(te_s) AS DOUBLE) END AS te
    FROM f
), decoded AS (
    SELECT seq, device_id, kind, pdev AS payload_device_id,
           CASE WHEN kind = 'telemetry' THEN sid END AS site_id,
           CASE WHEN kind = 'telemetry' THEN sname END AS site_name,
           CASE WHEN kind = 'telemetry' THEN vendor
                WHEN kind = 'status' AND j IS NOT NULL THEN CASE WHEN coalesce(vendor, '') = '' THEN 'unknown' ELSE vendor END
           END AS oem,
           CASE WHEN kind = 'telemetry' THEN pv END AS pv_voltage,
           CASE WHEN kind = 'telemetry' THEN bv END AS battery_voltage,
           CASE WHEN kind = 'telemetry' THEN cu END AS "current",
           CASE WHEN kind = 'telemetry' THEN te END AS temperature,
           CASE WHEN j IS NULL THEN NULL
                WHEN kind = 'status' THEN CASE WHEN coalesce(st, '') = '' THEN 'online' ELSE st END
                WHEN kind = 'response' THEN CASE WHEN coalesce(st, '') = '' THEN 'completed' ELSE st END
           END AS status,
           CASE WHEN kind <> 'response' THEN NULL
                WHEN cid_t IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(cid_s AS BIGINT)
                WHEN cid_t = 'DOUBLE' AND CAST(cid_s AS DOUBLE) = floor(CAST(cid_s AS DOUBLE)) THEN TRY_CAST(CAST(cid_s AS DOUBLE) AS BIGINT)
                WHEN cid_t = 'VARCHAR' AND regexp_matches(cid_s, '^[0-9]+$') THEN TRY_CAST(cid_s AS BIGINT)
           END AS command_id,
           CASE WHEN j IS NULL THEN 'invalid_json'
                WHEN kind = 'telemetry' AND coalesce(pdev, '') = '' THEN 'missing_device_id'
                WHEN kind = 'telemetry' AND (
                     (pv_t IS NOT NULL AND pv_t <> 'NULL' AND pv IS NULL) OR (bv_t IS NOT NULL AND bv_t <> 'NULL' AND bv IS NULL)
                  OR (cu_t IS NOT NULL AND cu_t <> 'NULL' AND cu IS NULL) OR (te_t IS NOT NULL AND te_t <> 'NULL' AND te IS NULL))
                THEN 'invalid_number'
           END AS error_code,
           received_at
    FROM m
),
resp AS (
    SELECT DISTINCT ON (command_id) command_id, status, received_at FROM decoded
    WHERE kind = 'response' AND error_code IS NULL AND command_id IS NOT NULL AND command_id <> 0
    ORDER BY command_id, received_at DESC, seq DESC
)
SELECT c.id, c.device_id, c.command, c.parameters, coalesce(r.status, c.status) AS status, c.created_at,
       CASE WHEN r.command_id IS NOT NULL THEN r.received_at ELSE c.executed_at END AS executed_at
FROM commands c LEFT JOIN resp r ON r.command_id = c.id
