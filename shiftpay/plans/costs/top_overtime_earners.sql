WITH months AS (
    SELECT pay_month, person_id, person_name,
        count(*) FILTER (is_overtime) AS overtime_days,
        sum(overtime_pay)::DECIMAL(18, 6) AS earned
    FROM {{ timesheet_days }}
    GROUP BY ALL
    HAVING earned > 0
)
SELECT pay_month, person_id, person_name,
    (rank() OVER (PARTITION BY pay_month ORDER BY earned DESC))::INTEGER AS place,
    overtime_days,
    earned AS overtime_pay,
    earned / sum(earned) OVER (PARTITION BY pay_month) AS overtime_share
FROM months
QUALIFY place <= 20
