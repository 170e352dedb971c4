-- Inbound device messages of the landed log, one per seq.
SELECT DISTINCT seq, topic, payload, received_at FROM messages
WHERE regexp_matches(topic, '^solar/[^/]+/(telemetry|status|response)$')
