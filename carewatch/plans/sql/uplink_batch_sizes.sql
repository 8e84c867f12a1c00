-- needs: classified, decoded
SELECT CAST(floor(epoch(c.arrival_ts) / 600) AS BIGINT) AS batch_id,
       CAST(sum(p.copies) AS BIGINT) AS n_rows,
       count(*) AS n_messages,
       count(*) FILTER (WHERE c.reason IS NULL) AS n_decoded,
       count(*) FILTER (WHERE d.app_id = 'APP_FENCE' AND d.msg_type = '定位') AS n_positioning
FROM classified c
JOIN log_positions p USING (seq)
LEFT JOIN decoded d USING (seq)
GROUP BY 1
