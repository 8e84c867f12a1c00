-- needs: active_ticks
SELECT household, min(tick) AS first_silent_tick, max(tick) AS last_silent_tick, count(*) AS n_ticks
FROM (SELECT household, tick, tick - row_number() OVER (PARTITION BY household ORDER BY tick) AS run FROM silent)
GROUP BY household, run
