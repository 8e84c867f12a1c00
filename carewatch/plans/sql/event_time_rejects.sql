-- needs: positioning
SELECT seq, device_id AS gateway_id, device_time, time_reason AS reason
FROM positioning
WHERE time_reason IS NOT NULL
