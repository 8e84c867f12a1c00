-- needs: hh_activity, roster
SELECT household, CAST(tick % 24 AS INTEGER) AS hour, count(*) AS silent_days
FROM (SELECT household, unnest(range(492336, 493008)) AS tick FROM roster)
ANTI JOIN hh_activity USING (household, tick)
GROUP BY ALL
HAVING count(*) >= 15
