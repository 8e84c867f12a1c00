-- needs: observations
SELECT seq, batch_id, card_id, gateway_id, block, location, zone, event_ts FROM observations
