WITH judged AS (
    SELECT d.*,
        CASE WHEN d.person_id IS NULL THEN 'no_id'
             WHEN e.person_id IS NULL THEN 'unknown_id'
             WHEN work_date < hired_on THEN 'before_hire'
             WHEN work_date > left_on THEN 'after_leaving'
        END AS reason
    FROM {{ timesheet_days }} d LEFT JOIN employees e ON e.person_id = d.person_id
)
SELECT person_id, person_name, reason, count(*) AS days,
    min(work_date) AS first_date, max(work_date) AS last_date,
    sum(total_pay)::DECIMAL(18, 6) AS total_pay
FROM judged
WHERE reason IS NOT NULL
GROUP BY ALL
