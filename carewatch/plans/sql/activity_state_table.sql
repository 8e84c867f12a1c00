-- needs: sessions
SELECT household, tick AS last_active_tick, session_start, mc_total, hw_total, 493007 - tick > 24 AS silent_at_end
FROM (SELECT *, row_number() OVER (PARTITION BY household ORDER BY tick DESC) AS rn FROM counters)
WHERE rn = 1
