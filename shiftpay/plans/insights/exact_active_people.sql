-- The true numbers that the estimates of active people stand for.
WITH attendance AS (
    SELECT site_id, work_date, person_id, count(*) AS shifts
    FROM {{ timesheet_shifts }}
    WHERE person_id IS NOT NULL
    GROUP BY ALL
), days AS (
    SELECT site_id, work_date, sum(shifts)::BIGINT AS shifts FROM attendance GROUP BY ALL
)
SELECT d.*, count(DISTINCT person_id) AS active_people
FROM days d
JOIN attendance a ON a.site_id IS NOT DISTINCT FROM d.site_id
    AND a.work_date BETWEEN d.work_date - 27 AND d.work_date
GROUP BY ALL
