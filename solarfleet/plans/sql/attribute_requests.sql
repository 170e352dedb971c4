-- Every request labelled with its user or its auth failure.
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
)
SELECT request_id, user_id, auth_status, credential_kind FROM labelled
