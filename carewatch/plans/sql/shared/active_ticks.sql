-- needs: hh_activity, roster
-- Active ticks per household: the seed at the first tick and every tick with activity.
active_ticks AS (
    SELECT household, tick FROM hh_activity
    UNION
    SELECT household, 492336 AS tick FROM roster
),
all_ticks AS (
    SELECT range AS tick FROM range(492336, 493008)
),
-- At each tick, the latest active tick not after it: tick b falls in the
-- span from an active tick p up to the household's next active tick.
active_spans AS (
    SELECT household, tick AS p,
           coalesce(lead(tick) OVER (PARTITION BY household ORDER BY tick), 493008) AS next_p
    FROM active_ticks
),
last_active AS (
    SELECT s.household, t.tick, s.p
    FROM active_spans s
    JOIN all_ticks t ON t.tick >= s.p AND t.tick < s.next_p
),
silent AS (
    SELECT household, tick FROM last_active WHERE tick - p > 24
)
