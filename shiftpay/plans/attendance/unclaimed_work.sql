WITH punches AS (SELECT * FROM clock_punches),
spans AS (
    SELECT punch_id AS span_id, person_id, punched_at AS start_ts, out_at AS end_ts
    FROM {{ paired_punches }}
    WHERE status = 'shift'
)
SELECT span_id AS punch_id, person_id, start_ts, end_ts,
    length_us // 60000000 AS punched_minutes,
    (length_us - covered_us) // 60000000 AS unclaimed_minutes
FROM {{ covered_spans }}
WHERE unclaimed_minutes >= 60
