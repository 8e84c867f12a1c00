-- needs:
gateways AS (
    SELECT line_id, f[1] AS gateway_id, f[2] AS block, f[3] AS location, TRY_CAST(f[4] AS INTEGER) AS zone
    FROM (SELECT line_id, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM gateway_lines)
    WHERE len(f) >= 4 AND regexp_full_match(f[4], '[+-]?[0-9]+') AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL
)
