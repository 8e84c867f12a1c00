-- needs: observations
SELECT seq, card_id,
       strftime(event_ts, '%Y-%m-%d %H:%M:%S') || ' ' || location || ' ' || gateway_id || ' ' || CAST(zone AS VARCHAR) AS line
FROM observations
