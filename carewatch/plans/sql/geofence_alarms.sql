-- needs: geo_alarms
SELECT batch_id, card_id, block, seq, event_ts, sensor_id, mode, ts, event_type, alarm_time FROM geo_alarms
