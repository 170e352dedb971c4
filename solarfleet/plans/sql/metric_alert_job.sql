-- Firing episodes of the stock gauge and counter rules.
WITH rules(rule_name, metric, op, threshold, hold_s, severity) AS (
    VALUES ('DeviceHighTemperature', 'device_temperature', '>', 50.0, 300, 'warning'),
           ('DeviceLowBatteryVoltage', 'battery_voltage', '<', 18.0, 300, 'critical'),
           ('DatabaseConnectionPoolExhausted', 'pg_stat_activity_count', '>', 25.0, 120, 'warning'),
           ('TelemetryQueueBacklog', 'mqtt_queue_length', '>', 10000.0, 300, 'warning')
), gauge AS (
    SELECT r.rule_name, m.series, m.ts, r.hold_s, r.severity,
           coalesce(CASE WHEN r.op = '>' THEN m.value > r.threshold ELSE m.value < r.threshold END, false) AS breach
    FROM metrics m JOIN rules r ON r.metric = m.metric
),
counters AS (
    SELECT metric, series, labels, ts, value, lag(value) OVER (PARTITION BY series ORDER BY ts) AS prev
    FROM metrics WHERE value IS NOT NULL AND metric IN ('http_requests_total', 'device_offline_duration_seconds')
), steps AS (
    SELECT metric, series, labels, ts, CASE WHEN prev IS NULL THEN 0 WHEN value >= prev THEN value - prev ELSE value END AS step
    FROM counters
), errors5xx AS (
    SELECT a.series, a.ts, sum(b.step) / 300.0 AS rate
    FROM steps a JOIN steps b ON b.series = a.series AND b.ts > a.ts - INTERVAL 5 MINUTE AND b.ts <= a.ts
    WHERE a.metric = 'http_requests_total' AND regexp_matches(coalesce(a.labels['status'], ''), '^5[0-9]{2}$')
    GROUP BY a.series, a.ts
), offline AS (
    SELECT a.series, a.ts, sum(b.step) AS increase
    FROM steps a JOIN steps b ON b.series = a.series AND b.ts > a.ts - INTERVAL 10 MINUTE AND b.ts <= a.ts
    WHERE a.metric = 'device_offline_duration_seconds'
    GROUP BY a.series, a.ts
), samples AS (
    SELECT rule_name, series, ts, hold_s, severity, breach FROM gauge
    UNION ALL SELECT 'APIHighErrorRate', series, ts, 120, 'critical', rate > 0.05 FROM errors5xx
    UNION ALL SELECT 'DeviceOffline', series, ts, 600, 'warning', increase > 600 FROM offline
),
marked AS (
    SELECT *, lag(breach) OVER w AS prev_breach, lag(ts) OVER w AS prev_ts FROM samples
    WINDOW w AS (PARTITION BY rule_name, series ORDER BY ts)
), runs AS (
    SELECT *, sum(CASE WHEN breach AND (prev_breach IS NULL OR NOT prev_breach OR ts - prev_ts > INTERVAL 5 MINUTE)
                       THEN 1 ELSE 0 END) OVER (PARTITION BY rule_name, series ORDER BY ts) AS run
    FROM marked
), episodes AS (
    SELECT rule_name, series, run, min(ts) AS start, max(ts) AS "end", any_value(severity) AS severity,
           any_value(hold_s) AS hold_s
    FROM runs WHERE breach GROUP BY rule_name, series, run
)
SELECT e.rule_name, e.series, e.start,
       (SELECT min(r.ts) FROM runs r WHERE r.rule_name = e.rule_name AND r.series = e.series AND r.run = e.run
            AND r.breach AND epoch(r.ts - e.start) >= e.hold_s) AS fired_at,
       e."end", e.severity
FROM episodes e WHERE epoch(e."end" - e.start) >= e.hold_s
