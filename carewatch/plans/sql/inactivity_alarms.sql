-- needs: active_ticks
SELECT household, tick, 2 AS event_type, 'tbd' AS older_id, CAST((tick + 1) * 3600000 AS BIGINT) AS alarm_time
FROM silent
WHERE tick % 3 = 0
