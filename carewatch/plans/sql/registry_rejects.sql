-- needs:
WITH split AS (
    SELECT 'device' AS registry, line_id, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f, 2 AS need, NULL::INTEGER AS int_at FROM device_lines
    UNION ALL
    SELECT 'card', line_id, line, string_split(regexp_replace(line, ',+$', ''), ','), 2, 2 FROM card_lines
    UNION ALL
    SELECT 'gateway', line_id, line, string_split(regexp_replace(line, ',+$', ''), ','), 4, 4 FROM gateway_lines
)
SELECT registry, line_id, line,
       CASE WHEN len(f) < need OR (len(f) = 1 AND f[1] = '') THEN 'too_few_fields' ELSE 'bad_integer' END AS reason
FROM split
WHERE len(f) < need
   OR (int_at IS NOT NULL AND NOT (regexp_full_match(f[int_at], '[+-]?[0-9]+')
                                   AND TRY_CAST(f[int_at] AS INTEGER) IS NOT NULL))
