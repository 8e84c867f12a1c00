-- needs: active_ticks
SELECT CAST((tick + 1) * 3600000 AS BIGINT) AS alarm_time, 2 AS event_type,
       MAP(['address', 'older_id'], [household, 'tbd']) AS extend
FROM silent
WHERE tick % 3 = 0
