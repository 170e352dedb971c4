-- Outbound messages of pending commands of registered devices, oldest first per device.
SELECT c.id, c.device_id, 'solar/' || c.device_id || '/commands' AS topic,
       json_object('command_id', c.id, 'command', c.command,
                   'parameters', CASE WHEN c.parameters IS NULL THEN NULL ELSE json(c.parameters) END) AS payload,
       CAST(row_number() OVER (PARTITION BY c.device_id ORDER BY c.created_at ASC NULLS LAST, c.id) AS INTEGER) AS position
FROM commands c WHERE c.status = 'pending' AND c.device_id IN (SELECT device_id FROM devices)
