-- Fleet size and online devices.
SELECT count(*) AS total, count(*) FILTER (WHERE status = 'online') AS online FROM devices
