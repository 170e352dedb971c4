-- The newest two weekly reports of each site with its name and vendor.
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
), acount AS (
    SELECT g.site_id, g.report_week,
           count(a.id) FILTER (WHERE a.alert_type = 'battery_critical') AS battery_issues_count,
           count(a.id) AS alerts_triggered_count
    FROM grid g JOIN weeks w USING (report_week)
    LEFT JOIN device_alerts a ON a.site_id = g.site_id AND a.detected_at >= w.ws AND a.detected_at < w.we
    GROUP BY g.site_id, g.report_week
), metric AS (
    SELECT g.site_id, g.report_week,
           coalesce(100.0 * count(*) FILTER (WHERE dw.n > 0) / nullif(count(dw.device_id), 0), 0.0) AS uptime_percentage,
           coalesce(sum(dw.cur), 0.0) * 1 / 3600.0 * 24 / 1000.0 AS energy_produced_kwh,
           coalesce(sum(CASE WHEN dw.device_id IS NULL THEN 0.0 WHEN dw.last_ts IS NULL OR dw.last_ts < dw.we - INTERVAL 1 HOUR THEN 168.0
                             ELSE epoch(dw.we - dw.last_ts) / 3600.0 END), 0.0) AS device_offline_hours
    FROM grid g LEFT JOIN dw ON dw.site_id = g.site_id AND dw.report_week = g.report_week
    GROUP BY g.site_id, g.report_week
), report AS (
    SELECT m.site_id, m.report_week, m.uptime_percentage, m.energy_produced_kwh, a.battery_issues_count,
           m.device_offline_hours, a.alerts_triggered_count
    FROM metric m JOIN acount a USING (site_id, report_week)
)
SELECT * FROM (
    SELECT r.site_id, r.report_week,
           CAST(row_number() OVER (PARTITION BY r.site_id ORDER BY r.report_week DESC) AS INTEGER) AS rank,
           s.site_name, s.oem, r.uptime_percentage, r.energy_produced_kwh, r.battery_issues_count,
           r.device_offline_hours, r.alerts_triggered_count
    FROM report r JOIN sites s ON s.site_id = r.site_id)
WHERE rank <= 2
