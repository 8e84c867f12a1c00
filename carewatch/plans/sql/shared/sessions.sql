-- needs: active_ticks
session_marks AS (
    SELECT household, tick,
           CASE WHEN tick - lag(tick) OVER (PARTITION BY household ORDER BY tick) <= 25 THEN 0 ELSE 1 END AS is_new
    FROM active_ticks
),
session_ticks AS (
    SELECT household, tick,
           min(tick) OVER (PARTITION BY household, sno) AS session_start
    FROM (SELECT *, sum(is_new) OVER (PARTITION BY household ORDER BY tick ROWS UNBOUNDED PRECEDING) AS sno
          FROM session_marks)
),
counters AS (
    SELECT s.household, s.tick, s.session_start,
           CAST((SELECT coalesce(sum(h.n_messages), 0) FROM hh_activity h
                 WHERE h.household = s.household AND h.sensor_type = 'mc'
                   AND h.tick BETWEEN s.session_start AND s.tick) AS BIGINT) AS mc_total,
           CAST((SELECT coalesce(sum(h.n_messages), 0) FROM hh_activity h
                 WHERE h.household = s.household AND h.sensor_type = 'hw'
                   AND h.tick BETWEEN s.session_start AND s.tick) AS BIGINT) AS hw_total
    FROM session_ticks s
)
