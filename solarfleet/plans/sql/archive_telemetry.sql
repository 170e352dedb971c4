-- Every reading with whether it moves to the archive (before 2025-03-16) and its month.
SELECT id, coalesce(ts < TIMESTAMPTZ '2025-03-16 00:00:00+00', false) AS archived,
       CASE WHEN ts < TIMESTAMPTZ '2025-03-16 00:00:00+00' THEN strftime(ts, '%Y-%m') END AS month
FROM telemetry
