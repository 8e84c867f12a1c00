-- needs: decoded
SELECT seq, timezone('UTC', arrival_ts::TIMESTAMPTZ) AS arrival_ts, device_id, app_id, msg_type, device_time, card_ids
FROM decoded
