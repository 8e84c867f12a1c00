-- needs: decoded, devices
SELECT device_id, count(*) AS n_low_battery,
       timezone('UTC', min(arrival_ts)::TIMESTAMPTZ) AS first_arrival,
       timezone('UTC', max(arrival_ts)::TIMESTAMPTZ) AS last_arrival,
       device_id IN (SELECT device_id FROM devices) AS registered
FROM decoded
WHERE app_id IN ('APP_DOOR', 'APP_MOTION') AND msg_type = '低电量'
GROUP BY device_id
