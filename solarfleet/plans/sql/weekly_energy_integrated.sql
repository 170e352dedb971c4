-- Per site and week: current x 24 V x held hours / 1000, a reading holding until the next
-- reading of its device, 2 minutes, or week end, whichever is first.
WITH weeks AS (
    SELECT CAST(w AS DATE) AS report_week, w AS ws, w + INTERVAL 7 DAY AS we
    FROM (VALUES (TIMESTAMPTZ '2025-03-02 00:00:00+00'), (TIMESTAMPTZ '2025-03-09 00:00:00+00'),
                 (TIMESTAMPTZ '2025-03-16 00:00:00+00'), (TIMESTAMPTZ '2025-03-23 00:00:00+00')) v(w)
), r AS (
    SELECT device_id, ts, "current", lead(ts) OVER (PARTITION BY device_id ORDER BY ts, id) AS nxt
    FROM telemetry WHERE ts IS NOT NULL
), held AS (
    SELECT r.device_id, w.report_week,
           coalesce(r."current", 0) * 24 *
           (epoch(least(coalesce(r.nxt, w.we), r.ts + INTERVAL 2 MINUTE, w.we) - r.ts) / 3600.0) / 1000.0 AS kwh
    FROM r JOIN weeks w ON r.ts >= w.ws AND r.ts < w.we
), per_site AS (
    SELECT d.site_id, h.report_week, sum(h.kwh) AS kwh
    FROM held h JOIN devices d ON d.device_id = h.device_id AND d.site_id IS NOT NULL
    GROUP BY d.site_id, h.report_week
)
SELECT s.site_id, w.report_week, coalesce(p.kwh, 0.0) AS energy_kwh
FROM (SELECT DISTINCT site_id FROM sites) s CROSS JOIN weeks w
LEFT JOIN per_site p ON p.site_id = s.site_id AND p.report_week = w.report_week
