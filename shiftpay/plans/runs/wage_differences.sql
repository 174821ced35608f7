-- The person-months whose rounded wages differ between the timesheet and `new_days`.
WITH sides AS (
    SELECT sign, person_id, person_name, pay_month,
        round(sum(total_pay), 2) AS salary,
        round(sum(evening_pay), 2) AS evening_part,
        round(sum(overtime_pay), 2) AS overtime_part
    FROM (
        SELECT *, -1 AS sign FROM {{ timesheet_days }}
        UNION ALL
        SELECT *, 1 FROM new_days
    )
    GROUP BY ALL
)
SELECT person_id, person_name, pay_month,
    sum(if(sign = -1, salary, 0))::DECIMAL(18, 2) AS old_salary,
    sum(if(sign = 1, salary, 0))::DECIMAL(18, 2) AS new_salary,
    sum(sign * salary)::DECIMAL(18, 2) AS salary_change,
    sum(sign * evening_part)::DECIMAL(18, 2) AS evening_change,
    sum(sign * overtime_part)::DECIMAL(18, 2) AS overtime_change
FROM sides
GROUP BY ALL
HAVING salary_change <> 0 OR evening_change <> 0 OR overtime_change <> 0
