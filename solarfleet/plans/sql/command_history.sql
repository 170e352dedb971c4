-- The newest 100 commands of every device.
SELECT * FROM (
    SELECT id, device_id, command, parameters, status, created_at, executed_at,
           CAST(row_number() OVER (PARTITION BY device_id ORDER BY created_at DESC NULLS FIRST, id DESC) AS INTEGER)
               AS rank
    FROM commands)
WHERE rank <= 100
