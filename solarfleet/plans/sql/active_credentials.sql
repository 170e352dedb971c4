-- Credentials valid at 2025-03-30.
SELECT id, kind, user_id, device_id FROM credentials
WHERE expires_at > TIMESTAMPTZ '2025-03-30 00:00:00+00'
  AND ((kind = 'api_key' AND is_active) OR (kind IN ('access', 'refresh') AND revoked = false) OR kind = 'device')
