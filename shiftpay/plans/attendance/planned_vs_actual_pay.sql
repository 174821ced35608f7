WITH shifts AS (
    SELECT *, 'planned' AS pay_run FROM {{ valid_plans }}
    UNION ALL BY NAME
    SELECT *, 'actual' AS pay_run FROM {{ timesheet_shifts }}
)
SELECT person_id, pay_month,
    sum(if(pay_run = 'planned', total_pay, 0))::DECIMAL(18, 6) AS planned_pay,
    sum(if(pay_run = 'planned', overtime_pay, 0))::DECIMAL(18, 6) AS planned_overtime,
    sum(if(pay_run = 'actual', total_pay, 0))::DECIMAL(18, 6) AS actual_pay,
    sum(if(pay_run = 'actual', overtime_pay, 0))::DECIMAL(18, 6) AS actual_overtime,
    (actual_pay - planned_pay)::DECIMAL(18, 6) AS overrun
FROM {{ standard_days }}
GROUP BY person_id, pay_month
HAVING bool_or(pay_run = 'planned')
