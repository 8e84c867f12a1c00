-- needs: geo_alarms
SELECT card_id, count(*) FILTER (WHERE mode = 'Leave') AS n_leave, count(*) FILTER (WHERE mode = 'Enter') AS n_enter,
       count(DISTINCT block) AS n_blocks, max(event_ts) AS last_event_ts
FROM geo_alarms
GROUP BY card_id
