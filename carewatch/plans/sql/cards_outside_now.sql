-- needs: positions
SELECT card_id, block, seq AS last_seq, event_ts AS last_event_ts, gateway_id AS last_gateway_id
FROM (SELECT *, row_number() OVER (PARTITION BY card_id, block
                                   ORDER BY batch_id DESC, event_ts DESC, seq DESC, zone DESC,
                                            coalesce(prev_gateway_id = gateway_id AND prev_zone = zone
                                                     AND prev_event_ts = event_ts, false) DESC) AS rn
      FROM positions)
WHERE rn = 1 AND zone = 1
