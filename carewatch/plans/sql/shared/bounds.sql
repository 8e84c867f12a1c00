-- needs: crossings
ranked_crossings AS (
    SELECT *,
        row_number() OVER (PARTITION BY batch_id, card_id, block ORDER BY event_ts, seq, zone) AS rn_first,
        row_number() OVER (PARTITION BY batch_id, card_id, block ORDER BY event_ts DESC, seq DESC, zone DESC) AS rn_last,
        count(*) OVER (PARTITION BY batch_id, card_id, block) AS n_in_batch
    FROM crossings
),
bounds AS (
    SELECT f.batch_id, f.card_id, f.block, f.n_in_batch AS n_crossings,
           f.seq AS first_seq, f.event_ts AS first_event_ts, f.gateway_id AS first_gateway_id, f.mode AS first_mode,
           l.seq AS last_seq, l.event_ts AS last_event_ts, l.gateway_id AS last_gateway_id, l.mode AS last_mode
    FROM ranked_crossings f
    JOIN ranked_crossings l ON l.batch_id = f.batch_id AND l.card_id = f.card_id AND l.block = f.block
    WHERE f.rn_first = 1 AND l.rn_last = 1
)
