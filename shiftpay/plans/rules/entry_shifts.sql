-- The readable rows of `entries` as shifts.
SELECT *, date_diff('minute', start_ts, end_ts) AS minutes
FROM (
    SELECT * REPLACE (
            nullif(trim(person_id, ' '), '') AS person_id,
            nullif(trim(person_name, ' '), '') AS person_name
        ),
        date_trunc('month', work_date)::DATE AS pay_month,
        work_date + start_clock AS start_ts,
        work_date + if(end_clock > start_clock, 0, 1) + end_clock AS end_ts
    FROM {{ checked_entries }}
    WHERE reason IS NULL
)
