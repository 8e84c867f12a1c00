-- needs: sightings, cards
SELECT card_id, count(*) AS n_sightings, count(DISTINCT gateway_id) AS n_gateways,
       timezone('UTC', min(arrival_ts)::TIMESTAMPTZ) AS first_arrival, timezone('UTC', max(arrival_ts)::TIMESTAMPTZ) AS last_arrival
FROM sightings
WHERE card_id NOT IN (SELECT card_id FROM cards)
GROUP BY card_id
