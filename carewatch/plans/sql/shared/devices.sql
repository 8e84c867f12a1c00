-- needs:
devices AS (
    SELECT line_id, f[1] AS device_id, f[2] AS household, list_name AS sensor_type
    FROM (SELECT line_id, list_name, string_split(regexp_replace(line, ',+$', ''), ',') AS f
          FROM device_lines)
    WHERE len(f) >= 2
)
