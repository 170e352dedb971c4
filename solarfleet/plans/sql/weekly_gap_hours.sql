-- Per site and week: total hours of gaps longer than 1 hour between a device's readings,
-- counting from week start and to week end; a silent device counts 168.
WITH weeks AS (
    SELECT CAST(w AS DATE) AS report_week, w AS ws, w + INTERVAL 7 DAY AS we
    FROM (VALUES (TIMESTAMPTZ '2025-03-02 00:00:00+00'), (TIMESTAMPTZ '2025-03-09 00:00:00+00'),
                 (TIMESTAMPTZ '2025-03-16 00:00:00+00'), (TIMESTAMPTZ '2025-03-23 00:00:00+00')) v(w)
), points AS (
    SELECT t.device_id, w.report_week, t.ts FROM telemetry t JOIN weeks w ON t.ts >= w.ws AND t.ts < w.we
    UNION ALL SELECT d.device_id, w.report_week, w.ws FROM devices d, weeks w
    UNION ALL SELECT d.device_id, w.report_week, w.we FROM devices d, weeks w
), steps AS (
    SELECT device_id, report_week, epoch(ts - lag(ts) OVER (PARTITION BY device_id, report_week ORDER BY ts)) AS s
    FROM points
), per_device AS (
    SELECT device_id, report_week, coalesce(sum(s) FILTER (WHERE s > 3600), 0) / 3600.0 AS gap FROM steps
    GROUP BY device_id, report_week
), per_site AS (
    SELECT d.site_id, p.report_week, sum(p.gap) AS gap_hours
    FROM per_device p JOIN devices d ON d.device_id = p.device_id AND d.site_id IS NOT NULL
    GROUP BY d.site_id, p.report_week
)
SELECT s.site_id, w.report_week, coalesce(p.gap_hours, 0.0) AS gap_hours
FROM (SELECT DISTINCT site_id FROM sites) s CROSS JOIN weeks w
LEFT JOIN per_site p ON p.site_id = s.site_id AND p.report_week = w.report_week
