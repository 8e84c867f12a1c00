-- needs: device_activity
SELECT tick, device_id, n_messages FROM device_activity
