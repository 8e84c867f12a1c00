-- needs: decoded
SELECT app_id, CAST(timezone('UTC', arrival_ts::TIMESTAMPTZ) AS DATE) AS day,
       count(*) AS n_messages, count(DISTINCT device_id) AS n_devices
FROM decoded
GROUP BY ALL
