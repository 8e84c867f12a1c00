-- needs: crossings
SELECT seq, batch_id, card_id, block, gateway_id, zone, prev_zone, event_ts, mode FROM crossings
