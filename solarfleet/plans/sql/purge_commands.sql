-- Commands without any command of devices in maintenance.
SELECT * FROM commands WHERE device_id NOT IN (SELECT device_id FROM devices WHERE status = 'maintenance')
   OR device_id IS NULL
