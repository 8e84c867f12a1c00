-- needs: decoded, gateways
SELECT device_id AS gateway_id, CAST(timezone('UTC', arrival_ts::TIMESTAMPTZ) AS DATE) AS day,
       count(*) AS n_messages,
       count(*) FILTER (WHERE msg_type = '定位') AS n_positioning,
       CAST(coalesce(sum(CASE WHEN msg_type = '定位'
                              THEN len(list_filter(coalesce(card_ids, []), lambda x: x IS NOT NULL)) ELSE 0 END), 0) AS BIGINT) AS n_card_ids,
       device_id IN (SELECT gateway_id FROM gateways) AS registered
FROM decoded
WHERE app_id = 'APP_FENCE'
GROUP BY ALL
