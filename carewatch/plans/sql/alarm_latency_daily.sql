-- needs: geo_alarms
SELECT block, CAST(event_ts AS DATE) AS day, count(*) AS n_alarms,
       avg(alarm_time / 1000.0 - epoch(event_ts)) AS mean_latency_s,
       max(alarm_time / 1000.0 - epoch(event_ts)) AS max_latency_s
FROM geo_alarms
GROUP BY ALL
