WITH located AS (
    SELECT p.*, coalesce(time_zone, 'UTC') AS zone_name
    FROM {{ timesheet_pieces }} p LEFT JOIN sites USING (site_id)
), offsets AS (
    -- The zone's offsets a day before and a day after each clock reading.
    SELECT zone_name, reading,
        timezone(zone_name, timezone('UTC', reading - INTERVAL 1 DAY))
            - (reading - INTERVAL 1 DAY) AS old_offset,
        timezone(zone_name, timezone('UTC', reading + INTERVAL 1 DAY))
            - (reading + INTERVAL 1 DAY) AS new_offset
    FROM (SELECT DISTINCT zone_name, unnest([piece_start, piece_end]) AS reading FROM located)
), instants AS (
    -- The new offset applies only where it fits the reading and the old one does not.
    SELECT zone_name, reading,
        reading - if(
            timezone(zone_name, timezone('UTC', reading - new_offset)) = reading
                AND timezone(zone_name, timezone('UTC', reading - old_offset)) <> reading,
            new_offset, old_offset
        ) AS instant
    FROM offsets
), pieces AS (
    SELECT p.* REPLACE (
            if(piece_end > piece_start, greatest(date_diff('minute', s.instant, e.instant), 0), 0)
                // 15 AS piece_q
        ),
        p.piece_q AS clock_q, false AS corrected
    FROM located p
    JOIN instants s ON s.zone_name = p.zone_name AND s.reading = piece_start
    JOIN instants e ON e.zone_name = p.zone_name AND e.reading = piece_end
), changes AS (
    SELECT person_id, person_name,
        count(DISTINCT entry_id) FILTER (piece_q <> clock_q) AS changed_shifts
    FROM pieces
    GROUP BY ALL
)
SELECT a.person_id, a.person_name,
    round(sum(total_pay), 2)::DECIMAL(18, 2) AS salary,
    round(sum(evening_pay), 2)::DECIMAL(18, 2) AS evening_part,
    round(sum(overtime_pay), 2)::DECIMAL(18, 2) AS overtime_part,
    changed_shifts
FROM {{ days_from_pieces }} a
JOIN changes b ON a.person_id IS NOT DISTINCT FROM b.person_id
    AND a.person_name IS NOT DISTINCT FROM b.person_name
GROUP BY ALL
