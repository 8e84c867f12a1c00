-- needs: bounds
SELECT batch_id, card_id, block, n_crossings, first_seq, first_event_ts, first_gateway_id, first_mode,
       last_seq, last_event_ts, last_gateway_id, last_mode
FROM bounds
