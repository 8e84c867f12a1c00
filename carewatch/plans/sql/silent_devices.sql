-- needs: devices, device_activity
SELECT DISTINCT device_id, household, sensor_type
FROM devices
WHERE device_id NOT IN (SELECT device_id FROM device_activity)
