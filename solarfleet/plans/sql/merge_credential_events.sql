-- Credentials after logouts, refresh rotation and API key use.
WITH attributed AS (
    SELECT r.request_id, r.ts, c.id AS cred_id,
           CASE WHEN coalesce(r.header_token, '') <> '' THEN r.header_token
                WHEN coalesce(r.cookie_token, '') <> '' THEN r.cookie_token END AS token,
           c.kind, c.user_id,
           (c.kind = 'api_key' AND c.is_active AND c.expires_at > r.ts)
             OR (c.kind = 'access' AND c.revoked = false AND c.expires_at > r.ts) AS ok
    FROM api_requests r
    LEFT JOIN credentials c ON c.token = CASE WHEN coalesce(r.header_token, '') <> '' THEN r.header_token
                                              WHEN coalesce(r.cookie_token, '') <> '' THEN r.cookie_token END
         AND c.kind IN ('api_key', 'access')
), labelled AS (
    SELECT request_id, ts, cred_id, kind, token,
           CASE WHEN coalesce(ok, false) THEN user_id END AS user_id,
           CAST(CASE WHEN token IS NULL THEN 401 WHEN coalesce(ok, false) THEN 200 ELSE 403 END AS INTEGER) AS auth_status,
           CASE WHEN coalesce(ok, false) THEN kind END AS credential_kind
    FROM attributed
),
logout AS (
    SELECT CASE WHEN coalesce(header_token, '') <> '' THEN header_token
                WHEN coalesce(cookie_token, '') <> '' THEN cookie_token END AS token
    FROM api_requests WHERE status_code = 200 AND method = 'POST' AND path = '/api/auth/logout'
), refresh AS (
    SELECT CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.refreshToken') = 'VARCHAR'
                THEN body ->> '$.refreshToken' END AS token
    FROM api_requests WHERE status_code = 200 AND method = 'POST' AND path = '/api/auth/refresh'
), used AS (
    SELECT cred_id, max(ts) AS at FROM labelled WHERE auth_status = 200 AND credential_kind = 'api_key' GROUP BY cred_id
)
SELECT c.id, c.kind, c.is_active,
       CASE WHEN (c.kind = 'access' AND c.token IN (SELECT token FROM logout WHERE token IS NOT NULL))
              OR (c.kind = 'refresh' AND c.token IN (SELECT token FROM refresh WHERE token IS NOT NULL))
            THEN true ELSE c.revoked END AS revoked,
       CASE WHEN c.kind = 'api_key' AND u.at IS NOT NULL THEN greatest(coalesce(c.last_used, u.at), u.at)
            ELSE c.last_used END AS last_used
FROM credentials c LEFT JOIN used u ON u.cred_id = c.id
