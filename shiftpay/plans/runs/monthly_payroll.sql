SELECT person_id, person_name, pay_month, count(*) AS days,
    round(sum(total_pay), 2)::DECIMAL(18, 2) AS salary,
    round(sum(evening_pay), 2)::DECIMAL(18, 2) AS evening_part,
    round(sum(overtime_pay), 2)::DECIMAL(18, 2) AS overtime_part
FROM {{ timesheet_days }}
GROUP BY ALL
