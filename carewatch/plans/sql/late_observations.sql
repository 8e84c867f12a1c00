-- needs: positions
SELECT seq, batch_id, card_id, block, gateway_id, zone, event_ts, newest_ts
FROM flagged
WHERE event_ts < newest_ts
