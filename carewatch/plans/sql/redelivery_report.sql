-- needs: log_positions
SELECT day, CAST(sum(copies) AS BIGINT) AS n_rows, count(*) AS n_messages,
       CAST(sum(copies) - count(*) AS BIGINT) AS n_replayed,
       count(*) FILTER (WHERE value IS NOT NULL AND seq > first_seq) AS n_resent
FROM (SELECT seq, copies, value, CAST(timezone('UTC', arrival_ts::TIMESTAMPTZ) AS DATE) AS day,
             min(seq) OVER (PARTITION BY value) AS first_seq
      FROM log_positions)
GROUP BY day
