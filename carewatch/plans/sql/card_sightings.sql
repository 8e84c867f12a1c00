-- needs: sightings
SELECT seq, timezone('UTC', arrival_ts::TIMESTAMPTZ) AS arrival_ts, gateway_id, device_time, card_id FROM sightings
