-- needs: positioning, gateways
SELECT device_id AS gateway_id, count(*) AS n_messages,
       timezone('UTC', min(arrival_ts)::TIMESTAMPTZ) AS first_arrival, timezone('UTC', max(arrival_ts)::TIMESTAMPTZ) AS last_arrival
FROM positioning
WHERE device_id NOT IN (SELECT gateway_id FROM gateways)
GROUP BY device_id
