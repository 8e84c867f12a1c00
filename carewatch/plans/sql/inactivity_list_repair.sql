-- needs: active_ticks
WITH lists AS (
    SELECT 'now' AS run, device_id, household FROM devices
    UNION ALL
    SELECT 'repaired', lower(device_id), trim(translate(household, '０１２３４５６７８９', '0123456789'), ' ') FROM devices
),
active AS (
    SELECT l.run, l.household, a.tick FROM lists l JOIN device_activity a USING (device_id)
    UNION
    SELECT run, household, 492336 FROM lists
),
spans AS (
    SELECT run, household, tick AS p,
           coalesce(lead(tick) OVER (PARTITION BY run, household ORDER BY tick), 493008) AS next_p
    FROM active
),
-- Each run's alarms, tick by tick: silent for more than 24 ticks, at every third tick.
counts AS (
    SELECT run, household, CAST(sum(len(list_filter(range(p + 25, next_p), lambda t: t % 3 = 0))) AS BIGINT) AS n_alarms
    FROM spans GROUP BY ALL
),
before AS (
    SELECT trim(translate(household, '０１２３４５６７８９', '0123456789'), ' ') AS household,
           count(*) AS n_spellings, CAST(sum(n_alarms) AS BIGINT) AS alarms_now
    FROM counts WHERE run = 'now' GROUP BY ALL
)
SELECT b.household, n_spellings, alarms_now, c.n_alarms AS alarms_repaired
FROM before b JOIN counts c ON c.run = 'repaired' AND c.household = b.household
