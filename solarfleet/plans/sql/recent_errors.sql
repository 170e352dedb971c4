-- The newest 50 errors of every device.
SELECT * FROM (
    SELECT id, device_id, error_type, error_message, ts,
           CAST(row_number() OVER (PARTITION BY device_id ORDER BY ts DESC NULLS FIRST, id DESC) AS INTEGER) AS rank
    FROM device_errors)
WHERE rank <= 50
