-- Devices silent for more than 2 minutes before 2025-03-30 become offline.
SELECT device_id, site_id, device_type, oem, model,
       CASE WHEN last_seen < TIMESTAMPTZ '2025-03-30 00:00:00+00' - INTERVAL 2 MINUTE THEN 'offline' ELSE status END AS status,
       last_seen, created_at
FROM devices
