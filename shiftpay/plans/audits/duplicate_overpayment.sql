WITH claimed AS (
    SELECT person_id, person_name, work_date, start_ts, end_ts FROM {{ timesheet_shifts }}
), shifts AS (
    SELECT *, 'all' AS pay_run FROM claimed
    UNION ALL
    SELECT DISTINCT *, 'once' FROM claimed
)
SELECT person_id, person_name,
    sum(if(pay_run = 'all', shifts, -shifts))::BIGINT AS surplus_shifts,
    round(sum(total_pay) FILTER (pay_run = 'all'), 2)::DECIMAL(18, 2) AS salary,
    round(sum(total_pay) FILTER (pay_run = 'once'), 2)::DECIMAL(18, 2) AS salary_once,
    (salary - salary_once)::DECIMAL(18, 2) AS overpaid
FROM {{ standard_days }}
GROUP BY person_id, person_name
HAVING surplus_shifts > 0
