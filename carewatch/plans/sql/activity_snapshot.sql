-- needs: sessions
SELECT l.tick, l.household, l.p AS last_active_tick, c.session_start, c.mc_total, c.hw_total
FROM last_active l
JOIN counters c ON c.household = l.household AND c.tick = l.p
WHERE l.tick - l.p <= 24
