-- needs: active_ticks
WITH swept AS (
    SELECT k.timeout_hours, k.household, k.tick
    FROM (SELECT *, unnest([6, 12, 24, 48]) AS timeout_hours FROM last_active) k
    WHERE k.tick - k.p > k.timeout_hours
)
SELECT timeout_hours, count(*) AS silent_ticks,
       count(DISTINCT (household, run)) AS silences,
       count(*) FILTER (WHERE tick % 3 = 0) AS alarms
FROM (SELECT *, tick - row_number() OVER (PARTITION BY timeout_hours, household ORDER BY tick) AS run FROM swept)
GROUP BY timeout_hours
