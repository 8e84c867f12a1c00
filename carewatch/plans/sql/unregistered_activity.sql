-- needs: device_activity, devices
SELECT device_id, CAST(sum(n_messages) AS BIGINT) AS n_messages, min(tick) AS first_tick, max(tick) AS last_tick
FROM device_activity
WHERE device_id NOT IN (SELECT device_id FROM devices)
GROUP BY device_id
