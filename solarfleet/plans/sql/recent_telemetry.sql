-- The newest 100 readings of every device.
SELECT * FROM (
    SELECT id, device_id, pv_voltage, battery_voltage, "current", temperature, ts,
           CAST(row_number() OVER (PARTITION BY device_id ORDER BY ts DESC NULLS FIRST, id DESC) AS INTEGER) AS rank
    FROM telemetry)
WHERE rank <= 100
