-- Active subscriptions of battery_critical or all.
SELECT id, alert_type, email FROM alert_subscribers
WHERE is_active AND alert_type IN ('battery_critical', 'all')
