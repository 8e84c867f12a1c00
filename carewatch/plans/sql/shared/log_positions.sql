-- needs:
-- One row per log position; copies of a position are equal in every column.
log_positions AS (
    SELECT seq, min(arrival_ts) AS arrival_ts, min(value) AS value, count(*) AS copies
    FROM uplinks
    GROUP BY seq
)
