-- Keyed JSON records of every reading (NULL fields left out, ts as ISO text).
SELECT id, device_id AS key,
       json_merge_patch(
           json_object('id', id, 'device_id', device_id),
           json_object('pv_voltage', pv_voltage, 'battery_voltage', battery_voltage, 'current', "current",
                       'temperature', temperature,
                       'ts', strftime(ts, '%Y-%m-%dT%H:%M:%S.') || lpad(CAST(millisecond(ts) % 1000 AS VARCHAR), 3, '0') || 'Z'))
           AS value
FROM telemetry
