-- needs: crossings
WITH outings AS (
    SELECT card_id, block, mode, event_ts AS left_ts,
           lead(event_ts) OVER (PARTITION BY card_id, block ORDER BY batch_id, event_ts, seq, zone) AS returned_ts
    FROM crossings
),
closed AS (
    SELECT card_id, block, left_ts, returned_ts
    FROM outings
    WHERE mode = 'Leave' AND returned_ts IS NOT NULL AND returned_ts >= left_ts
),
pieces AS (
    SELECT card_id, block, left_ts, returned_ts,
           CAST(unnest(generate_series(CAST(left_ts AS DATE), CAST(returned_ts AS DATE), INTERVAL 1 DAY)) AS DATE) AS day
    FROM closed
)
SELECT card_id, block, day, count(*) AS n_outings,
       CAST(sum(epoch(least(returned_ts, CAST(day AS TIMESTAMP) + INTERVAL 1 DAY))
                - epoch(greatest(left_ts, CAST(day AS TIMESTAMP)))) AS BIGINT) AS seconds_outside
FROM pieces
GROUP BY card_id, block, day
