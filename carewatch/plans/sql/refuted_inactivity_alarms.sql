-- needs: active_ticks
WITH sent AS (
    SELECT DISTINCT d.household, try_strptime(m.device_time, '%Y-%m-%dT%H:%M:%S.%gZ') AS sent_ts,
           floor(epoch(m.arrival_ts) / 3600) AS arrived
    FROM decoded m JOIN devices d ON d.device_id = m.device_id
    WHERE m.app_id IN ('APP_DOOR', 'APP_MOTION')
      AND regexp_full_match(m.device_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z')
)
SELECT s.household, s.tick, max(m.sent_ts) IS NOT NULL AS refuted, max(m.sent_ts) AS activity_ts
FROM silent s
LEFT JOIN sent m ON m.household = s.household AND m.arrived > s.tick
    AND floor(epoch(m.sent_ts) / 3600) BETWEEN s.tick - 24 AND s.tick
WHERE s.tick % 3 = 0
GROUP BY s.household, s.tick
