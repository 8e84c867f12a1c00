-- needs: geo_alarms
SELECT block, CAST(event_ts AS DATE) AS day, mode, count(*) AS n_alarms, count(DISTINCT card_id) AS n_cards
FROM geo_alarms
GROUP BY ALL
