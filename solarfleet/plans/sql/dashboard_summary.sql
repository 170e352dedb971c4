-- One-row fleet summary with the vendor distribution sorted by vendor.
WITH dist AS (SELECT oem, count(*) AS site_count FROM sites GROUP BY oem)
SELECT (SELECT count(*) FROM sites) AS total_sites,
       (SELECT count(*) FROM sites WHERE status = 'ok') AS online_sites,
       (SELECT count(*) FROM sites WHERE status = 'warning') AS warning_sites,
       (SELECT count(*) FROM sites WHERE status = 'offline') AS offline_sites,
       (SELECT count(*) FROM device_alerts WHERE is_resolved = false) AS active_alerts,
       (SELECT list({'oem': oem, 'site_count': site_count} ORDER BY oem) FROM dist) AS oem_distribution
