-- needs: hh_activity
SELECT household, CAST(to_timestamp(tick * 3600) AT TIME ZONE 'UTC' AS DATE) AS day,
       CAST(coalesce(sum(n_messages) FILTER (WHERE sensor_type = 'mc'), 0) AS BIGINT) AS mc_messages,
       CAST(coalesce(sum(n_messages) FILTER (WHERE sensor_type = 'hw'), 0) AS BIGINT) AS hw_messages
FROM hh_activity
GROUP BY ALL
