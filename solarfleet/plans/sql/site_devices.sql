-- Each site's devices in id order.
SELECT site_id, CAST(row_number() OVER (PARTITION BY site_id ORDER BY device_id) AS INTEGER) AS position,
       device_id, device_type, oem, model, status, last_seen
FROM devices WHERE site_id IS NOT NULL
