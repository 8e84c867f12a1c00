-- needs: decoded
-- Reader positioning messages with their device time checked.
positioning AS (
    SELECT *,
        CASE
            WHEN device_time IS NULL THEN 'missing'
            WHEN NOT regexp_full_match(device_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z') THEN 'format'
            WHEN try_strptime(device_time, '%Y-%m-%dT%H:%M:%S.%gZ') IS NULL THEN 'calendar'
        END AS time_reason,
        try_strptime(device_time, '%Y-%m-%dT%H:%M:%S.%gZ') AS device_ts
    FROM decoded
    WHERE app_id = 'APP_FENCE' AND msg_type = '定位'
)
