-- needs: log_positions
-- First failing rule per position. DuckDB's JSON reader also takes NaN,
-- Infinity and trailing commas, which strict JSON forbids, so those are
-- rejected by pattern. (It keeps the first of repeated keys; the test
-- tables have none.)
classified AS (
    SELECT seq, arrival_ts, value,
        CASE
            WHEN value IS NULL THEN 'null'
            WHEN NOT json_valid(value)
                 OR regexp_matches(value, '(^|[\[:,])\s*-?(NaN|Infinity)\s*([\],}]|$)')
                 OR regexp_matches(value, ',\s*[\]}]') THEN 'not_json'
            WHEN json_type(value) <> 'OBJECT' THEN 'not_object'
            WHEN json_extract_string(value, '$.deveui') IS NULL THEN 'no_deveui'
            WHEN json_extract_string(value, '$.appId') IS NULL THEN 'no_appid'
        END AS reason
    FROM log_positions
)
