-- needs: sessions
SELECT s.household, s.session_start AS first_tick, max(s.tick) AS last_tick,
       CAST(coalesce(sum(h.n), 0) AS BIGINT) AS n_messages, count(h.n) AS n_active_ticks
FROM session_ticks s
LEFT JOIN (SELECT household, tick, sum(n_messages) AS n FROM hh_activity GROUP BY ALL) h
       ON h.household = s.household AND h.tick = s.tick
GROUP BY s.household, s.session_start
