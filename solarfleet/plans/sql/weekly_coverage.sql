-- Per site and week: average over devices of distinct clock hours with data / 168 x 100.
WITH weeks AS (
    SELECT CAST(w AS DATE) AS report_week, w AS ws, w + INTERVAL 7 DAY AS we
    FROM (VALUES (TIMESTAMPTZ '2025-03-02 00:00:00+00'), (TIMESTAMPTZ '2025-03-09 00:00:00+00'),
                 (TIMESTAMPTZ '2025-03-16 00:00:00+00'), (TIMESTAMPTZ '2025-03-23 00:00:00+00')) v(w)
), member AS (
    SELECT d.device_id, d.site_id, w.report_week, w.ws, w.we
    FROM devices d, weeks w WHERE d.site_id IS NOT NULL
), dw AS (
    SELECT m.site_id, m.device_id, m.report_week, m.ws, m.we,
           count(t.id) AS n, sum(t."current") AS cur, max(t.ts) AS last_ts,
           count(DISTINCT date_trunc('hour', t.ts)) AS hours
    FROM member m LEFT JOIN telemetry t ON t.device_id = m.device_id AND t.ts >= m.ws AND t.ts < m.we
    GROUP BY m.site_id, m.device_id, m.report_week, m.ws, m.we
), grid AS (
    SELECT s.site_id, w.report_week FROM (SELECT DISTINCT site_id FROM sites) s, weeks w
)
SELECT g.site_id, g.report_week, coalesce(avg(dw.hours / 168.0 * 100.0), 0.0) AS coverage_percentage
FROM grid g LEFT JOIN dw ON dw.site_id = g.site_id AND dw.report_week = g.report_week
GROUP BY g.site_id, g.report_week
