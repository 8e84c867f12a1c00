-- needs: device_activity, devices
hh_activity AS (
    SELECT a.tick, d.household, d.sensor_type, CAST(sum(a.n_messages) AS BIGINT) AS n_messages
    FROM device_activity a JOIN devices d ON d.device_id = a.device_id
    GROUP BY ALL
)
