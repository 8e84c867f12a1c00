-- needs: devices
SELECT line_id, device_id, household, sensor_type FROM devices
