-- needs: decoded
device_activity AS (
    SELECT CAST(floor(epoch(arrival_ts) / 3600) AS BIGINT) AS tick, device_id, count(*) AS n_messages
    FROM decoded
    WHERE app_id IN ('APP_DOOR', 'APP_MOTION')
    GROUP BY ALL
)
