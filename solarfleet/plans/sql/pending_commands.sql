-- Each device's queue of pending commands, oldest first.
SELECT id, device_id, command, parameters, created_at,
       CAST(row_number() OVER (PARTITION BY device_id ORDER BY created_at ASC NULLS LAST, id) AS INTEGER) AS position
FROM commands WHERE status = 'pending'
