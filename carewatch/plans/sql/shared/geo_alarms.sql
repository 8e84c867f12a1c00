-- needs: bounds
geo_alarms AS (
    SELECT batch_id, card_id, block, seq, event_ts, sensor_id, mode,
           strftime(event_ts, '%Y-%m-%d %H:%M:%S') AS ts, 1 AS event_type,
           CAST((batch_id + 1) * 600000 AS BIGINT) AS alarm_time
    FROM (SELECT batch_id, card_id, block, last_seq AS seq, last_event_ts AS event_ts,
                 last_gateway_id AS sensor_id, last_mode AS mode FROM bounds
          UNION ALL
          SELECT batch_id, card_id, block, first_seq, first_event_ts, first_gateway_id, first_mode
          FROM bounds WHERE first_mode <> last_mode)
)
