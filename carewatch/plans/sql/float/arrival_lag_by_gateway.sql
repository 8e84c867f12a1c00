-- needs: positioning
SELECT device_id AS gateway_id, count(*) AS n_messages,
       count(*) FILTER (WHERE lag_s > 60) AS n_late_60s,
       max(lag_s) AS max_lag_s, avg(lag_s) AS mean_lag_s
FROM (SELECT device_id,
             (epoch_us(arrival_ts) - epoch_us(timezone('UTC', device_ts))) / 1000000.0 AS lag_s
      FROM positioning
      WHERE time_reason IS NULL)
GROUP BY device_id
