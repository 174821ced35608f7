WITH claims AS (
    SELECT entry_id, person_id, site_id,
        unnest(['in', 'out']) AS side, unnest([start_ts, end_ts]) AS claimed_at
    FROM {{ timesheet_shifts }}
    WHERE site_id IN (SELECT site_id FROM sites WHERE has_clock)
), nearest AS (
    SELECT entry_id, side, punch_id, epoch_us(punched_at) - epoch_us(claimed_at) AS offset_us
    FROM claims c
    LEFT JOIN clock_punches p
        ON p.person_id = c.person_id AND p.site_id = c.site_id AND direction = side
        AND punched_at BETWEEN claimed_at - INTERVAL 2 HOUR AND claimed_at + INTERVAL 2 HOUR
    QUALIFY 1 = row_number() OVER (
        PARTITION BY entry_id, side ORDER BY abs(offset_us), punched_at, punch_id
    )
)
SELECT entry_id,
    min(punch_id) FILTER (side = 'in') AS in_punch_id,
    min(trunc(offset_us / 1000000)::BIGINT) FILTER (side = 'in') AS in_offset_seconds,
    min(punch_id) FILTER (side = 'out') AS out_punch_id,
    min(trunc(offset_us / 1000000)::BIGINT) FILTER (side = 'out') AS out_offset_seconds
FROM nearest
GROUP BY ALL
