WITH shifts AS {{ timesheet_shifts }},
meetings AS (
    SELECT a.entry_id, a.person_id, a.person_name, a.start_ts, a.end_ts,
        greatest(a.start_ts, b.start_ts) AS shared_from, least(a.end_ts, b.end_ts) AS shared_to,
        max(shared_to) OVER (
            PARTITION BY a.entry_id ORDER BY shared_from
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS counted_to
    FROM shifts a
    JOIN shifts b ON a.entry_id <> b.entry_id AND a.start_ts < b.end_ts AND b.start_ts < a.end_ts
        AND a.person_id IS NOT DISTINCT FROM b.person_id
        AND a.person_name IS NOT DISTINCT FROM b.person_name
)
SELECT entry_id, person_id, person_name, start_ts, end_ts,
    count(*) AS other_shifts,
    sum(greatest(date_diff('minute', greatest(shared_from, counted_to), shared_to), 0))::BIGINT
        AS shared_minutes
FROM meetings
GROUP BY ALL
