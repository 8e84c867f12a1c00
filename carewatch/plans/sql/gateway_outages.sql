-- needs: decoded, gateways
WITH missing AS (
    SELECT g.gateway_id, t.tick
    FROM (SELECT DISTINCT gateway_id, unnest(range(492336, 493008)) AS tick FROM gateways) t
    JOIN (SELECT DISTINCT gateway_id FROM gateways) g USING (gateway_id)
    ANTI JOIN (SELECT device_id AS gateway_id, CAST(floor(epoch(arrival_ts) / 3600) AS BIGINT) AS tick
               FROM decoded WHERE app_id = 'APP_FENCE') h ON h.gateway_id = g.gateway_id AND h.tick = t.tick
)
SELECT gateway_id, min(tick) AS first_tick, max(tick) AS last_tick, count(*) AS n_ticks
FROM (SELECT *, tick - row_number() OVER (PARTITION BY gateway_id ORDER BY tick) AS run FROM missing)
GROUP BY gateway_id, run
