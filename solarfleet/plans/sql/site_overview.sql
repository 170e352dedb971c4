-- Every site with its device count and newest device sighting, by name.
WITH per_site AS (
    SELECT site_id, count(*) AS device_count, max(last_seen) AS last_device_seen
    FROM devices WHERE site_id IS NOT NULL GROUP BY site_id
)
SELECT CAST(row_number() OVER (ORDER BY s.site_name, s.site_id) AS INTEGER) AS position,
       s.site_id, s.site_name, s.oem, s.location, s.capacity_kw, s.status, s.last_seen,
       coalesce(p.device_count, 0) AS device_count, p.last_device_seen
FROM sites s LEFT JOIN per_site p ON p.site_id = s.site_id
