-- needs: observations
SELECT c.card_id, (SELECT count(*) FROM sightings s WHERE s.card_id = c.card_id) AS n_sightings
FROM (SELECT DISTINCT card_id FROM cards WHERE card_class = 0) c
WHERE c.card_id NOT IN (SELECT card_id FROM observations)
