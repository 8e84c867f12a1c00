-- needs: devices, cards, gateways
SELECT 'device' AS registry, (SELECT count(*) FROM device_lines) AS n_lines, count(*) AS n_kept,
       (SELECT count(*) FROM device_lines) - count(*) AS n_rejected, count(DISTINCT device_id) AS n_keys
FROM devices
UNION ALL
SELECT 'card', (SELECT count(*) FROM card_lines), count(*), (SELECT count(*) FROM card_lines) - count(*),
       count(DISTINCT card_id)
FROM cards
UNION ALL
SELECT 'gateway', (SELECT count(*) FROM gateway_lines), count(*), (SELECT count(*) FROM gateway_lines) - count(*),
       count(DISTINCT gateway_id)
FROM gateways
