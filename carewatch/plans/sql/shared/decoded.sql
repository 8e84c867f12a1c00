-- needs: classified
decoded AS (
    SELECT seq, arrival_ts,
        lower(json_extract_string(value, '$.deveui')) AS device_id,
        json_extract_string(value, '$.appId') AS app_id,
        CASE WHEN json_type(value, '$.dataDecode') = 'OBJECT'
             THEN json_extract_string(value, '$.dataDecode.type') END AS msg_type,
        json_extract_string(value, '$.timestamp') AS device_time,
        CASE WHEN json_type(value, '$.dataDecode.values.ids') = 'ARRAY'
             THEN json_extract_string(value, '$.dataDecode.values.ids[*]') END AS card_ids,
        value
    FROM classified
    WHERE reason IS NULL
)
