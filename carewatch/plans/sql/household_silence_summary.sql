-- needs: active_ticks
WITH runs AS (
    SELECT household, count(*) AS n_ticks
    FROM (SELECT household, tick, tick - row_number() OVER (PARTITION BY household ORDER BY tick) AS run FROM silent)
    GROUP BY household, run
)
SELECT r.household,
       (SELECT count(*) FROM runs x WHERE x.household = r.household) AS n_silences,
       CAST((SELECT coalesce(sum(n_ticks), 0) FROM runs x WHERE x.household = r.household) AS BIGINT) AS silent_ticks,
       CAST((SELECT coalesce(max(n_ticks), 0) FROM runs x WHERE x.household = r.household) AS BIGINT) AS longest_silence,
       (SELECT count(*) FROM silent s WHERE s.household = r.household AND s.tick % 3 = 0) AS n_alarms
FROM roster r
