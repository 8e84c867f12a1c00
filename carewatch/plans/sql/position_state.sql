-- needs: positions
SELECT seq, batch_id, card_id, block, gateway_id, zone, event_ts, prev_gateway_id, prev_zone, prev_event_ts
FROM positions
