-- needs: geo_alarms
SELECT alarm_time, event_type,
       MAP(['card_id', 'sensor_id', 'mode', 'ts'], [card_id, sensor_id, mode, ts]) AS extend
FROM geo_alarms
