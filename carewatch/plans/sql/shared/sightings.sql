-- needs: positioning
sightings AS (
    SELECT seq, arrival_ts, gateway_id, device_time, card_id, time_reason, device_ts
    FROM (SELECT seq, arrival_ts, device_id AS gateway_id, device_time, time_reason, device_ts,
                 unnest(card_ids) AS card_id
          FROM positioning)
    WHERE card_id IS NOT NULL
)
