-- needs:
cards AS (
    SELECT line_id, f[1] AS card_id, TRY_CAST(f[2] AS INTEGER) AS card_class
    FROM (SELECT line_id, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM card_lines)
    WHERE len(f) >= 2 AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL
)
