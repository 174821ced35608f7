-- A streak starts on each work date that follows a day off.
WITH days AS (
    SELECT *, dense_rank() OVER (ORDER BY person_id, person_name) AS person
    FROM {{ timesheet_days }}
), starts AS (
    SELECT a.person, a.work_date AS first_date
    FROM days a ANTI JOIN days b ON a.person = b.person AND b.work_date = a.work_date - 1
)
SELECT person_id, person_name, first_date,
    max(work_date) AS last_date,
    count(*) AS days,
    count(*) FILTER (overtime_pay > 0) AS overtime_days,
    sum(total_pay)::DECIMAL(18, 6) AS total_pay
FROM days a ASOF JOIN starts b ON a.person = b.person AND a.work_date >= b.first_date
GROUP BY ALL
