-- needs: crossings
SELECT card_id, block, seq AS leave_seq, event_ts AS left_ts, gateway_id,
       CAST(floor((SELECT epoch(max(arrival_ts)) FROM uplinks) - epoch(event_ts)) AS BIGINT) AS out_s
FROM (SELECT * FROM crossings
      QUALIFY row_number() OVER (PARTITION BY card_id, block
                                 ORDER BY batch_id DESC, event_ts DESC, seq DESC, zone DESC) = 1)
WHERE mode = 'Leave'
