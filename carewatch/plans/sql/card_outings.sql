-- needs: crossings
SELECT card_id, block, seq AS leave_seq, event_ts AS left_ts, return_seq, returned_ts,
       CAST(epoch(returned_ts) - epoch(event_ts) AS BIGINT) AS duration_s
FROM (SELECT *, lead(seq) OVER w AS return_seq, lead(event_ts) OVER w AS returned_ts
      FROM crossings
      WINDOW w AS (PARTITION BY card_id, block ORDER BY batch_id, event_ts, seq, zone))
WHERE mode = 'Leave'
