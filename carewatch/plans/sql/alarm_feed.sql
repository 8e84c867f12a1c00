-- needs: geo_alarms, active_ticks
SELECT alarm_time, event_type, MAP(['card_id', 'sensor_id', 'mode', 'ts'], [card_id, sensor_id, mode, ts]) AS extend
FROM geo_alarms
UNION ALL
SELECT CAST((tick + 1) * 3600000 AS BIGINT), 2, MAP(['address', 'older_id'], [household, 'tbd'])
FROM silent
WHERE tick % 3 = 0
