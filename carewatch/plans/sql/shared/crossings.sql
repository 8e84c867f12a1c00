-- needs: positions
crossings AS (
    SELECT seq, batch_id, card_id, block, gateway_id, zone, prev_zone, event_ts,
           CASE WHEN zone = 1 THEN 'Leave' ELSE 'Enter' END AS mode
    FROM positions
    WHERE prev_zone IS NOT NULL AND xor(zone, prev_zone) = 1
)
