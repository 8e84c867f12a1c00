-- needs: devices, cards, gateways
SELECT 'device' AS registry, device_id AS id, count(*) AS n_rows,
       count(DISTINCT {'h': household, 't': sensor_type}) AS n_variants
FROM devices GROUP BY device_id HAVING count(*) >= 2
UNION ALL
SELECT 'card', card_id, count(*), count(DISTINCT card_class) FROM cards GROUP BY card_id HAVING count(*) >= 2
UNION ALL
SELECT 'gateway', gateway_id, count(*), count(DISTINCT {'b': block, 'l': location, 'z': zone})
FROM gateways GROUP BY gateway_id HAVING count(*) >= 2
