-- The device registry by newest sighting, never seen first.
SELECT CAST(row_number() OVER (ORDER BY last_seen DESC NULLS FIRST, device_id DESC) AS INTEGER) AS position,
       device_id, site_id, device_type, oem, model, status, last_seen, created_at
FROM devices
