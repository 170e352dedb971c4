-- Site status from its devices with a 4-hour timeout at 2025-03-30.
WITH per_site AS (
    SELECT site_id,
           bool_or(status = 'online' AND last_seen > TIMESTAMPTZ '2025-03-30 00:00:00+00' - INTERVAL 4 HOUR) AS fresh,
           bool_or(status = 'online') AS any_online, max(last_seen) AS seen
    FROM devices WHERE site_id IS NOT NULL GROUP BY site_id
)
SELECT s.site_id, s.site_name, s.oem,
       CASE WHEN p.site_id IS NULL THEN s.status
            WHEN coalesce(p.fresh, false) THEN 'ok' WHEN coalesce(p.any_online, false) THEN 'warning'
            ELSE 'offline' END AS status,
       CASE WHEN p.site_id IS NULL THEN s.last_seen ELSE p.seen END AS last_seen
FROM sites s LEFT JOIN per_site p ON p.site_id = s.site_id
