-- The minute-by-minute offline sweep over the span, tick by tick.
WITH sight AS (
    SELECT d.site_id, t.ts FROM telemetry t JOIN devices d ON d.device_id = t.device_id
    WHERE d.site_id IS NOT NULL AND t.ts IS NOT NULL
), ticks AS (
    SELECT unnest(generate_series(TIMESTAMPTZ '2025-03-02 00:00:00+00', TIMESTAMPTZ '2025-03-30 00:00:00+00',
                                  INTERVAL 1 MINUTE)) AS t
), grid AS (
    SELECT s.site_id, k.t, CAST(epoch(k.t - TIMESTAMPTZ '2025-03-02 00:00:00+00') / 60 AS BIGINT) AS k
    FROM (SELECT DISTINCT site_id FROM sites) s, ticks k
), latest AS (
    SELECT g.site_id, g.t, g.k, x.ts AS last_seen
    FROM grid g ASOF LEFT JOIN sight x ON g.site_id = x.site_id AND g.t >= x.ts
), qualifying AS (
    SELECT *, k - row_number() OVER (PARTITION BY site_id ORDER BY k) AS island
    FROM latest WHERE last_seen IS NULL OR last_seen < t - INTERVAL 60 MINUTE
), runs AS (
    SELECT *, min(k) OVER (PARTITION BY site_id, island) AS run_start FROM qualifying
)
SELECT site_id, t AS fired_at, last_seen FROM runs WHERE (k - run_start) % 60 = 0
