-- needs: observations
-- Late rows by the running maximum of earlier rows, then predecessors among
-- accepted rows, both over one window per card and block.
flagged AS (
    SELECT *, max(event_ts) OVER (PARTITION BY card_id, block ORDER BY batch_id, event_ts, seq, zone
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_ts
    FROM observations
),
positions AS (
    SELECT seq, batch_id, card_id, block, gateway_id, zone, event_ts,
           lag(gateway_id) OVER w AS prev_gateway_id, lag(zone) OVER w AS prev_zone,
           lag(event_ts) OVER w AS prev_event_ts
    FROM flagged
    WHERE newest_ts IS NULL OR event_ts >= newest_ts
    WINDOW w AS (PARTITION BY card_id, block ORDER BY batch_id, event_ts, seq, zone)
)
