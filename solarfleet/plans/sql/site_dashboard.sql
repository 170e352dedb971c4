-- Per-site dashboard cards.
WITH per_site AS (
    SELECT site_id, count(*) AS n, count(*) FILTER (WHERE status = 'online') AS online,
           max(last_seen) AS newest
    FROM devices WHERE site_id IS NOT NULL GROUP BY site_id
)
SELECT CAST(row_number() OVER (ORDER BY s.site_name, s.site_id) AS INTEGER) AS position,
       s.site_id, s.site_name, s.oem,
       coalesce(p.n, 0) AS device_count, coalesce(p.online, 0) AS online_devices,
       CASE WHEN coalesce(p.n, 0) = 0 THEN 0
            ELSE CAST(floor(p.online::DOUBLE / p.n * 100 + 0.5) AS BIGINT) END AS device_online_percentage,
       CASE WHEN s.status = 'offline' THEN 'Offline' WHEN s.status = 'ok' THEN 'OK' ELSE 'Warning' END
           AS health_status,
       coalesce(strftime(p.newest, '%Y-%m-%dT%H:%M:%S.') || lpad(CAST(millisecond(p.newest) % 1000 AS VARCHAR), 3, '0') || 'Z',
                'Never') AS last_activity
FROM sites s LEFT JOIN per_site p ON p.site_id = s.site_id
