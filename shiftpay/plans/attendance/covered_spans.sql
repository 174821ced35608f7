-- Each row of `spans` with its length, and the part of it within timesheet shifts of its ID.
WITH meetings AS (
    SELECT p.*, entry_id,
        epoch_us(greatest(p.start_ts, s.start_ts)) AS shared_from,
        epoch_us(least(p.end_ts, s.end_ts)) AS shared_to,
        max(shared_to) OVER (
            PARTITION BY span_id ORDER BY shared_from
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS counted_to
    FROM spans p
    LEFT JOIN {{ timesheet_shifts }} s
        ON s.person_id = p.person_id AND s.start_ts < p.end_ts AND p.start_ts < s.end_ts
)
SELECT span_id, person_id, start_ts, end_ts,
    epoch_us(end_ts) - epoch_us(start_ts) AS length_us,
    sum(if(entry_id IS NULL, 0, greatest(shared_to - greatest(shared_from, counted_to), 0)))::BIGINT
        AS covered_us
FROM meetings
GROUP BY ALL
