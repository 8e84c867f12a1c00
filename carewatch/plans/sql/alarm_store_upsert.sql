-- needs: geo_alarms, active_ticks
SELECT DISTINCT ON (alarm_key) alarm_key, alarm_time, event_type, extend
FROM (SELECT '1|' || card_id || '|' || block || '|' || batch_id || '|' || seq || '|' || mode AS alarm_key,
             alarm_time, event_type, MAP(['card_id', 'sensor_id', 'mode', 'ts'], [card_id, sensor_id, mode, ts]) AS extend
      FROM geo_alarms
      UNION ALL
      SELECT '2|' || household || '|' || tick, CAST((tick + 1) * 3600000 AS BIGINT), 2,
             MAP(['address', 'older_id'], [household, 'tbd'])
      FROM silent
      WHERE tick % 3 = 0)
ORDER BY alarm_key
