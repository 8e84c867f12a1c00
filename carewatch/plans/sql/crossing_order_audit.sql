-- needs: crossings
WITH replayed AS (
    SELECT * FROM (SELECT *, lag(zone) OVER (PARTITION BY card_id, block ORDER BY event_ts, seq, zone) AS before
                   FROM observations)
    WHERE xor(zone, before) = 1
),
findings AS (
    SELECT 'missed' AS finding, card_id, block, seq, zone, gateway_id, event_ts
    FROM replayed ANTI JOIN crossings USING (card_id, block, event_ts, zone)
    UNION ALL
    SELECT 'spurious', card_id, block, seq, zone, gateway_id, event_ts
    FROM crossings ANTI JOIN replayed USING (card_id, block, event_ts, zone)
)
SELECT *, CASE WHEN zone = 1 THEN 'Leave' ELSE 'Enter' END AS mode FROM findings
