-- needs: sessions
SELECT household, tick, session_start, mc_total, hw_total
FROM counters
WHERE (household, tick) IN (SELECT household, tick FROM hh_activity)
