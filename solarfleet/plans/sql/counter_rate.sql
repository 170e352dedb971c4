-- Trailing 5-minute increase and per-second rate of every counter series, with resets.
WITH s AS (
    SELECT series, ts, value, lag(value) OVER (PARTITION BY series ORDER BY ts) AS prev
    FROM metrics
    WHERE metric IN ('http_requests_total', 'device_offline_duration_seconds') AND value IS NOT NULL
), steps AS (
    SELECT series, ts, CASE WHEN prev IS NULL THEN 0 WHEN value >= prev THEN value - prev ELSE value END AS step FROM s
)
SELECT a.series, a.ts, sum(b.step) AS increase, sum(b.step) / 300.0 AS rate
FROM steps a JOIN steps b ON b.series = a.series AND b.ts > a.ts - INTERVAL 5 MINUTE AND b.ts <= a.ts
GROUP BY a.series, a.ts
