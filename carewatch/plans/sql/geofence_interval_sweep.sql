-- needs: sightings, cards, gateways
WITH swept_observations AS (
    SELECT interval_s, seq, CAST(floor(epoch(arrival_ts) / interval_s) AS BIGINT) AS batch_id,
           card_id, block, zone, event_ts
    FROM (SELECT s.seq, s.arrival_ts, s.card_id, g.block, g.zone, date_trunc('second', s.device_ts) AS event_ts,
                 unnest([60, 600, 3600, 86400]) AS interval_s
          FROM sightings s
          JOIN cards c ON c.card_id = s.card_id AND c.card_class = 0
          JOIN gateways g ON g.gateway_id = s.gateway_id
          WHERE s.time_reason IS NULL)
),
swept_flagged AS (
    SELECT *, max(event_ts) OVER (PARTITION BY interval_s, card_id, block ORDER BY batch_id, event_ts, seq, zone
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_ts
    FROM swept_observations
),
swept_positions AS (
    SELECT *, lag(zone) OVER (PARTITION BY interval_s, card_id, block ORDER BY batch_id, event_ts, seq, zone) AS prev_zone
    FROM swept_flagged
    WHERE newest_ts IS NULL OR event_ts >= newest_ts
),
swept_crossings AS (
    SELECT *, CASE WHEN zone = 1 THEN 'Leave' ELSE 'Enter' END AS mode,
           row_number() OVER (PARTITION BY interval_s, batch_id, card_id, block ORDER BY event_ts, seq, zone) AS rn_first,
           row_number() OVER (PARTITION BY interval_s, batch_id, card_id, block
                              ORDER BY event_ts DESC, seq DESC, zone DESC) AS rn_last
    FROM swept_positions
    WHERE prev_zone IS NOT NULL AND xor(zone, prev_zone) = 1
),
swept_alarms AS (
    SELECT f.interval_s, CASE WHEN f.mode = l.mode THEN 1 ELSE 2 END AS n
    FROM swept_crossings f
    JOIN swept_crossings l USING (interval_s, batch_id, card_id, block)
    WHERE f.rn_first = 1 AND l.rn_last = 1
)
SELECT k.interval_s,
       (SELECT count(*) FROM swept_flagged x WHERE x.interval_s = k.interval_s AND x.event_ts < x.newest_ts) AS n_late,
       (SELECT count(*) FROM swept_crossings x WHERE x.interval_s = k.interval_s) AS n_crossings,
       CAST((SELECT coalesce(sum(n), 0) FROM swept_alarms x WHERE x.interval_s = k.interval_s) AS BIGINT) AS n_alarms
FROM (VALUES (60), (600), (3600), (86400)) k(interval_s)
