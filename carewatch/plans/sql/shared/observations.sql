-- needs: sightings, cards, gateways
observations AS (
    SELECT s.seq, CAST(floor(epoch(s.arrival_ts) / 600) AS BIGINT) AS batch_id, s.card_id, s.gateway_id,
           g.block, g.location, g.zone, date_trunc('second', s.device_ts) AS event_ts
    FROM sightings s
    JOIN cards c ON c.card_id = s.card_id AND c.card_class = 0
    JOIN gateways g ON g.gateway_id = s.gateway_id
    WHERE s.time_reason IS NULL
)
