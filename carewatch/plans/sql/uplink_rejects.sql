-- needs: classified
SELECT seq, timezone('UTC', arrival_ts::TIMESTAMPTZ) AS arrival_ts, reason, value
FROM classified
WHERE reason IS NOT NULL
