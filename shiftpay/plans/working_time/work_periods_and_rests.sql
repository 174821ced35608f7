-- A period starts where a shift starts that no earlier shift of the person reaches.
WITH shifts AS (
    SELECT *, dense_rank() OVER (ORDER BY person_id, person_name) AS person
    FROM {{ timesheet_shifts }}
), starts AS (
    SELECT DISTINCT a.person, a.start_ts AS period_start
    FROM shifts a
    ANTI JOIN shifts b ON a.person = b.person AND b.start_ts < a.start_ts AND a.start_ts <= b.end_ts
), periods AS (
    SELECT person_id, person_name, period_start,
        max(end_ts) AS period_end, count(*) AS shifts, sum(minutes)::BIGINT AS claimed
    FROM shifts a ASOF JOIN starts b ON a.person = b.person AND a.start_ts >= b.period_start
    GROUP BY ALL
)
SELECT * EXCLUDE (claimed),
    claimed - date_diff('minute', period_start, period_end) AS excess_minutes,
    date_diff(
        'minute',
        lag(period_end) OVER (PARTITION BY person_id, person_name ORDER BY period_start),
        period_start
    ) AS rest_minutes
FROM periods
