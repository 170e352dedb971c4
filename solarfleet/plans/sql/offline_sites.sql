-- Sites with no device sighting in the 240 minutes before 2025-03-30.
WITH newest AS (SELECT site_id, max(last_seen) AS seen FROM devices WHERE site_id IS NOT NULL GROUP BY site_id)
SELECT s.site_id, s.site_name, n.seen AS last_seen, s.oem
FROM sites s LEFT JOIN newest n ON n.site_id = s.site_id
WHERE n.seen IS NULL OR n.seen < TIMESTAMPTZ '2025-03-30 00:00:00+00' - INTERVAL 240 MINUTE
