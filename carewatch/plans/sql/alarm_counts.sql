-- needs: active_ticks
SELECT t.tick, count(s.household) FILTER (WHERE s.tick % 3 = 0) AS n_alarms
FROM all_ticks t LEFT JOIN silent s ON s.tick = t.tick
GROUP BY t.tick
